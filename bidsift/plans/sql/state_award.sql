-- State and procuring unit of every state-portal capture with a page.
-- needs: field_readings, state_spellings
SELECT internal_id, ifnull(new_name, org_name) AS state,
       nullif(array_to_string(regexp_extract_all(field['Organisation Name'].raw, '[^ \t\n\f\r]+'), ' '), '') AS unit
FROM award_listings
JOIN award_details USING (internal_id)
JOIN field_readings USING (internal_id)
LEFT JOIN state_spellings ON old_name = lower(trim(org_name, ' '))
WHERE feed = 'award' AND portal_type = 'state'
