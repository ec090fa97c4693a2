-- The 500 riskiest single-bid awards of 2020 to 2026.
-- needs: listed_awards
SELECT (row_number() OVER (ORDER BY risk_score DESC, contract_value_inr DESC, internal_id))::INTEGER AS rank_no,
       internal_id, award_year, title, organisation, winner, value_cr, bids, risk_score, portal_id,
       false AS partial_view
FROM listed_awards WHERE award_year IN range(2020, 2027) AND bids = 1
QUALIFY rank_no <= 500
