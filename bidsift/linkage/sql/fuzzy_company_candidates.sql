-- Companies within one or two edits of an unmatched vendor, found by comparing all keys of about the same length.
-- needs: dim_vendor, firm_match_keys, company_match_keys
WITH unmatched AS (
    SELECT vendor_id, match_key AS vendor_match_key, length(match_key) + unnest([-2, -1, 0, 1, 2]) AS wanted_length
    FROM dim_vendor JOIN firm_match_keys ON firm = name_raw ANTI JOIN company_match_keys USING (match_key)
)
SELECT vendor_id, match_key, vendor_match_key, cin, namesakes,
       levenshtein(match_key, vendor_match_key)::INTEGER AS distance
FROM unmatched JOIN company_match_keys ON length(match_key) = wanted_length
WHERE distance <= least(2, greatest(length(match_key), length(vendor_match_key)) // 10)
