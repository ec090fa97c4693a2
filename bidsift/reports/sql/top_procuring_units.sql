-- The 500 busiest offices of every state and every central body.
-- needs: sum_state_unit, sum_central_unit
SELECT portal, parent, (row_number() OVER (PARTITION BY portal, parent ORDER BY awards DESC, unit))::INTEGER AS rank_no,
       unit, awards, round(total_value, -5) / 1e7 AS value_cr, single_bid_pct, n_vendors
FROM (SELECT 'state' AS portal, state AS parent, * FROM sum_state_unit WHERE state IS NOT NULL
      UNION ALL BY NAME
      SELECT 'central' AS portal, org_id AS parent, sub_unit AS unit, * FROM sum_central_unit)
QUALIFY rank_no <= 500
