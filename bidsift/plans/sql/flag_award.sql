-- The red flags and the risk score of every award.
-- needs: fact_award, notice_collapse
SELECT fact_award.internal_id, tender_id, org_id, vendor_id,
       bids_received = 1 AS f_single_bid, bids_received = 0 AS f_zero_bid, value_is_suspect AS f_value_suspect,
       (bid_window_days < 7) IS TRUE AS f_short_window,
       if(emd_inr IS NULL, false,
          contract_value_inr > 1_000_000 AND emd_inr < 0.005 * contract_value_inr::DECIMAL(30, 2)) AS f_low_emd,
       tender_fee_inr > 10_000 AS f_high_fee, has_corrigendum IS TRUE AS f_corrigendum,
       if(f_single_bid, 3, 0) + if(f_zero_bid, 2, 0) + if(f_short_window, 2, 0) + if(f_low_emd, 2, 0)
           + if(f_high_fee, 1, 0) + if(f_corrigendum, 1, 0) AS risk_score
FROM fact_award LEFT JOIN notice_collapse USING (tender_id)
