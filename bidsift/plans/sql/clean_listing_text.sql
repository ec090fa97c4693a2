-- Title, buyer name and link of every listing, without scraping debris.
SELECT feed, internal_id, cleaned[1] AS title, cleaned[2] AS org_name_raw,
       replace(detail_url, 'A13h1', '/') AS source_url
FROM (
    SELECT feed, internal_id, detail_url,
           [nullif(trim(regexp_replace(piece, '(&[a-z]*amp[a-z]*#?x?[0-9a-fA-F]*;?|[ \t\n\f\r])+', ' ', 'g'), ' '), '')
            FOR piece IN [title, org_name]] AS cleaned
    FROM (SELECT 'award' AS feed, internal_id, detail_url, title, org_name FROM award_listings
          UNION ALL
          SELECT 'notice', internal_id, detail_url, title, organisation_name FROM notice_listings)
)
