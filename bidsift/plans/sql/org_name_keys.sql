-- Every distinct buyer name with its top body, key and id.
-- needs: clean_listing_text, state_spellings
SELECT org_name_raw, top_name, lower(ifnull(new_name, top_name)) AS name_norm, md5(name_norm) AS org_id, n_listings
FROM (SELECT org_name_raw, trim(string_split(org_name_raw, '||')[1], ' ') AS top_name, count(*) AS n_listings
      FROM clean_listing_text WHERE org_name_raw IS NOT NULL GROUP BY ALL)
LEFT JOIN state_spellings ON old_name = lower(top_name)
