-- The 300 largest awards of every state and of every unit in it.
-- needs: listed_awards, state_award
SELECT internal_id, state, unit,
       nullif(least(row_number() OVER (PARTITION BY state ORDER BY contract_value_inr DESC, internal_id), 301),
           301)::INTEGER
           AS rank_in_state,
       nullif(least(row_number() OVER (PARTITION BY state, unit ORDER BY contract_value_inr DESC, internal_id)
                    + if(unit IS NULL, 300, 0), 301), 301)::INTEGER AS rank_in_unit,
       award_year, title, winner, value_cr, bids, risk_score, portal_id
FROM listed_awards JOIN state_award USING (internal_id) WHERE state IS NOT NULL
QUALIFY coalesce(rank_in_state, rank_in_unit) IS NOT NULL
