-- One notice per tender id.
-- needs: fact_tender
SELECT DISTINCT ON (tender_id) tender_id, internal_id, bid_window_days, emd_inr, tender_fee_inr, has_corrigendum
FROM fact_tender
WHERE length(tender_id) > 0
ORDER BY NOT has_detail, epublished_at NULLS LAST, internal_id
