-- The contract value of every award page, in the first tier whose test it meets.
-- needs: valid_pages, field_readings
WITH stated AS (
    SELECT internal_id, field['Contract Value'].raw AS raw, field['Contract Value'].rupees AS rupees,
           regexp_extract_all(split_part(raw, '.', 1), '[0-9]') AS digits
    FROM valid_pages LEFT JOIN field_readings USING (feed, internal_id)
    WHERE feed = 'award'
)
SELECT internal_id, raw AS contract_value_raw, rupees AS contract_value_inr,
       coalesce(if(rupees IS NULL, 'missing', NULL),
                if(rupees < 100, 'too_small', NULL),
                if(rupees > 100_000_000_000, 'junk_magnitude', NULL),
                if(contains(raw, '1234567'), 'junk_sequence', NULL),
                if(rupees > 10_000_000_000, 'review', NULL),
                if(array_to_string(digits, '') IN ('123456', '1123456')
                   OR len(digits) >= 6 AND list_unique(digits) = 1, 'suspect_placeholder', 'clean')) AS value_quality,
       value_quality NOT IN ('review', 'suspect_placeholder', 'clean') AS value_is_suspect
FROM stated
