-- Validity, bid count and times of every award page.
-- needs: valid_pages, field_readings
SELECT internal_id, page IS NOT NULL AS is_valid, field['Number of bids received'].number AS bids_received,
       field['Published Date'].moment AS published_at, field['Contract Date'].moment AS contract_at
FROM valid_pages LEFT JOIN field_readings USING (feed, internal_id)
WHERE feed = 'award'
