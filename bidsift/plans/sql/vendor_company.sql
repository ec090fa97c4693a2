-- The vendors that have a company of the same match key.
-- needs: dim_vendor, firm_match_keys, company_match_keys
SELECT vendor_id, name_raw, company_match_keys.* EXCLUDE (match_key), 'exact' AS match_type
FROM dim_vendor JOIN firm_match_keys ON firm = name_raw JOIN company_match_keys USING (match_key)
