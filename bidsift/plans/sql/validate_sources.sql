-- Every problem of every raw row.
-- needs: clean_listing_text, valid_pages, field_readings
WITH award_fields AS (
    SELECT internal_id, entry.key AS label, unnest(entry.value)
    FROM (SELECT internal_id, unnest(map_entries(field)) AS entry FROM field_readings WHERE feed = 'award')
    WHERE trim(entry.value.raw, ' ') <> ''
)
SELECT feed || '_listings' AS source_table, internal_id, 'no_detail' AS problem
FROM clean_listing_text ANTI JOIN valid_pages USING (feed, internal_id)
UNION SELECT feed || '_listings', internal_id, 'no_org' FROM clean_listing_text WHERE org_name_raw IS NULL
UNION SELECT feed || '_details', internal_id, 'no_listing'
      FROM valid_pages ANTI JOIN clean_listing_text USING (feed, internal_id)
UNION SELECT feed || '_details', internal_id, 'invalid_json' FROM valid_pages WHERE page IS NULL
UNION SELECT 'award_details', internal_id, 'bad_value' FROM award_fields
      WHERE label = 'Contract Value' AND rupees IS NULL
UNION SELECT 'award_details', internal_id, 'bad_bids'
      FROM award_fields WHERE label = 'Number of bids received' AND number IS NULL
UNION SELECT 'award_details', internal_id, 'bad_date'
      FROM award_fields WHERE label IN ('Published Date', 'Contract Date') AND moment IS NULL
