-- The 300 largest awards of every central body and of every sub-unit in it.
-- needs: listed_awards, central_award, sum_central
SELECT internal_id, org_id, sub_unit,
       nullif(least(row_number() OVER (PARTITION BY org_id ORDER BY contract_value_inr DESC, internal_id), 301),
           301)::INTEGER
           AS rank_in_org,
       nullif(least(row_number() OVER (PARTITION BY org_id, sub_unit ORDER BY contract_value_inr DESC, internal_id)
                    + if(sub_unit IS NULL, 300, 0), 301), 301)::INTEGER AS rank_in_unit,
       award_year, title, winner, value_cr, bids, risk_score, portal_id
FROM listed_awards LEFT JOIN central_award USING (internal_id) WHERE org_id IN (SELECT org_id FROM sum_central)
QUALIFY coalesce(rank_in_org, rank_in_unit) IS NOT NULL
