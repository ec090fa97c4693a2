-- One row per distinct award.
-- needs: stg_award, award_dedup, org_name_keys, winner_keys, contract_value_tiers
WITH kept AS (
    SELECT *, tender_id SIMILAR TO '(?s)(19|20)\d\d_[A-Za-z].*' AS is_standard,
           nullif(trim(tender_type_raw, ' '), '') AS stated_type,
           ifnull(stated_type SIMILAR TO '\d+', false) AS is_number
    FROM stg_award WHERE internal_id IN (SELECT kept_id FROM award_dedup)
)
SELECT internal_id, tender_id, ref_no, if(is_standard, tender_id, ref_no) AS portal_id,
       if(is_standard, 'Tender ID', if(ref_no IS NULL, 'none', 'Reference Number')) AS portal_id_kind,
       source_url, portal_type, org_id, vendor_id, title, description,
       if(is_number, NULL, ifnull(known_type, stated_type)) AS tender_type, is_number AS misaligned_scrape,
       kept.contract_value_raw, contract_value_inr, ifnull(value_quality, 'missing') AS value_quality, bids_received,
       published_at, contract_at, closing_at, award_year, scraped_at, has_detail,
       ifnull(value_is_suspect, true) AS value_is_suspect, kept.winner_name_raw, kept.winner_addr_raw
FROM kept
LEFT JOIN org_name_keys USING (org_name_raw)
LEFT JOIN winner_keys USING (internal_id)
LEFT JOIN contract_value_tiers USING (internal_id)
LEFT JOIN unnest(['Works', 'Goods', 'Services', 'Limited', 'Open']) AS types(known_type)
       ON lower(known_type) = lower(stated_type)
