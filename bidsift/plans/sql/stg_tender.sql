-- Every notice listing with the typed fields of its page.
-- needs: clean_listing_text, field_readings
SELECT internal_id, tender_id, source_url, status, portal_type, cleaned.title, org_name_raw,
       field['corrigendum_url'].cleaned IS NOT NULL AS has_corrigendum,
       field['Work Description'].cleaned AS work_description, field['Tender Category'].raw AS tender_category,
       field['Tender Type'].raw AS tender_type_raw, field['Organisation Type'].raw AS org_type_raw,
       field['Product Category'].cleaned AS product_category, field['Product Sub-Category'].cleaned AS product_subcat,
       field['Location'].cleaned AS location, field['EMD'].rupees AS emd_inr,
       field['Tender Fee'].rupees AS tender_fee_inr,
       ifnull(field['ePublished Date'].moment, field['e_published_date'].moment) AS epublished_at,
       ifnull(field['Bid Opening Date'].moment, field['tender_opening_date'].moment) AS bid_open_at,
       field['Bid Submission Start Date'].moment AS bid_start_at,
       ifnull(field['Bid Submission End Date'].moment, field['bid_submission_closing_date'].moment) AS bid_end_at,
       field['Document Download Start Date'].moment AS doc_dl_start_at,
       field['Document Download End Date'].moment AS doc_dl_end_at,
       scraped_at, internal_id IN (SELECT internal_id FROM notice_details) AS has_detail, details_json AS raw_json
FROM clean_listing_text AS cleaned
LEFT JOIN field_readings USING (feed, internal_id)
JOIN notice_listings USING (internal_id)
LEFT JOIN notice_details USING (internal_id)
WHERE feed = 'notice'
