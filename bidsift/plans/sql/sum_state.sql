-- Totals per state.
-- needs: counted_awards, state_award
SELECT state, count() AS awards, round(1000 * count(disclosed) / awards) / 10 AS value_disclosed_pct,
       sum(disclosed) AS total_value, sum(single)::BIGINT AS n_single_bid,
       round(1000 * n_single_bid / awards) / 10 AS single_bid_pct,
       count(DISTINCT unit) AS n_units, count(DISTINCT vendor_id) AS n_vendors
FROM counted_awards JOIN state_award USING (internal_id)
GROUP BY state
