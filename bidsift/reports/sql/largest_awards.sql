-- The 300 largest awards of all buyers.
-- needs: listed_awards
SELECT (row_number() OVER (ORDER BY contract_value_inr DESC, internal_id))::INTEGER AS rank_no,
       internal_id, award_year, title, winner, value_cr, bids, risk_score, portal_id
FROM listed_awards QUALIFY rank_no <= 300
