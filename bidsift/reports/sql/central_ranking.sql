-- The top 400 central bodies by each of four measures.
-- needs: sum_central
SELECT rank_by, (row_number() OVER (PARTITION BY rank_by ORDER BY figure DESC, org_id))::INTEGER AS rank_no,
       org_id, org_name, ifnull(org_type, 'Unknown') AS org_type, awards, value_disclosed_pct,
       round(total_value, -5) / 1e7 AS total_value_cr, value_disclosed_pct > 50 AS value_shown, single_bid_pct,
       n_units, n_vendors
FROM (SELECT *, unnest(['single_bid_pct', 'awards', 'total_value', 'n_vendors']) AS rank_by,
             unnest([single_bid_pct, awards, total_value, n_vendors]) AS figure
      FROM sum_central)
QUALIFY rank_no <= 400
