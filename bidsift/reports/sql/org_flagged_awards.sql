-- Every organisation's 300 riskiest flagged awards.
-- needs: listed_awards
SELECT org_id,
       (row_number() OVER (PARTITION BY org_id ORDER BY risk_score DESC, contract_value_inr DESC, internal_id))::INTEGER
           AS rank_no,
       internal_id, title, value_cr, bids, risk_score,
       contract_value_inr = greatest(round(contract_value_inr::DECIMAL(30, 2), -5), 100_000) AS round_number,
       contract_at AS award_date, portal_type AS portal, portal_id
FROM listed_awards WHERE org_id IS NOT NULL AND risk_score > 0
QUALIFY rank_no <= 300
