-- All states by each of four measures.
-- needs: sum_state
SELECT rank_by, (row_number() OVER (PARTITION BY rank_by ORDER BY figure DESC, state))::INTEGER AS rank_no,
       state, awards, value_disclosed_pct, round(total_value, -5) / 1e7 AS total_value_cr, single_bid_pct, n_units,
       n_vendors, rank_no <= 15 AND figure IS NOT NULL AS in_top_15
FROM (SELECT *, unnest(['single_bid_pct', 'awards', 'total_value', 'n_vendors']) AS rank_by,
             unnest([single_bid_pct, awards, total_value, n_vendors]) AS figure
      FROM sum_state)
