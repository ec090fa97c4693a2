-- Every award listing with the typed fields of its page.
-- needs: clean_listing_text, field_readings, parse_award_details
SELECT internal_id, tender_id, source_url, portal_type, listing_year AS award_year, cleaned.title, org_name_raw,
       field['Tender Description'].cleaned AS description, field['Tender Type'].raw AS tender_type_raw,
       field['Contract Value'].raw AS contract_value_raw, bids_received,
       field['Name of the selected bidder(s)'].cleaned AS winner_name_raw,
       field['Address of the selected bidder(s)'].cleaned AS winner_addr_raw,
       field['Organisation Name'].cleaned AS org_name_detail,
       nullif(trim(ifnull(field['Tender Ref. No.'].raw, ref_no), ' '), '') AS ref_no,
       published_at, contract_at, field['closing_date'].moment AS closing_at, scraped_at,
       is_valid IS NOT NULL AS has_detail, details_json AS raw_json
FROM clean_listing_text AS cleaned
JOIN field_readings USING (feed, internal_id)
JOIN award_listings USING (internal_id)
LEFT JOIN award_details USING (internal_id)
LEFT JOIN parse_award_details USING (internal_id)
WHERE feed = 'award'
