-- Each award's fitting notice, found by pairing all that fit.
-- needs: fact_award, fact_tender, flag_award, notice_collapse
WITH fits AS (
    SELECT a.internal_id, n.internal_id AS notice_id, nullif(n.tender_id, '') AS notice_tender_id,
           (notice_tender_id = a.tender_id) IS TRUE AS same_id, n.has_detail, n.epublished_at
    FROM fact_award AS a JOIN fact_tender AS n ON a.org_id = n.org_id AND lower(a.title) = lower(n.title)
    WHERE (a.published_at::DATE = n.epublished_at::DATE OR a.closing_at::DATE = n.bid_end_at::DATE)
      AND (a.portal_id_kind = 'Tender ID' AND regexp_matches(n.tender_id, '^(19|20)[0-9]{2}_[A-Za-z]')
           AND a.tender_id <> n.tender_id) IS NOT TRUE
), links AS (
    SELECT internal_id,
           if(bool_or(same_id), 'confirmed',
              if(count(DISTINCT notice_tender_id) > 1, 'ambiguous', 'recovered')) AS state,
           if(state = 'ambiguous', NULL,
              first(notice_id ORDER BY NOT same_id, NOT has_detail, epublished_at NULLS LAST, notice_id)) AS notice_id
    FROM fits GROUP BY internal_id
)
SELECT a.internal_id, ifnull(state, 'none') AS link_state, notice_id,
       (a.tender_id IN (SELECT tender_id FROM notice_collapse)) IS TRUE AS id_linked, risk_score,
       if(f_single_bid, 3, 0) + if(f_zero_bid, 2, 0) + if(bid_window_days < 7, 2, 0)
           + if(contract_value_inr > 1_000_000 AND emd_inr < 0.005 * contract_value_inr::DECIMAL(30, 2), 2, 0)
           + if(tender_fee_inr > 10_000, 1, 0) + if(has_corrigendum, 1, 0) AS linked_risk_score
FROM fact_award AS a
JOIN flag_award USING (internal_id)
LEFT JOIN links USING (internal_id)
LEFT JOIN fact_tender AS n ON n.internal_id = notice_id
