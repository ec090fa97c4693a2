-- Totals per procuring unit of a state.
-- needs: counted_awards, state_award
SELECT state, unit, count() AS awards, sum(disclosed) AS total_value,
       round(1000 * sum(single) / awards) / 10 AS single_bid_pct, count(DISTINCT vendor_id) AS n_vendors
FROM counted_awards JOIN state_award USING (internal_id)
GROUP BY state, unit HAVING unit IS NOT NULL
