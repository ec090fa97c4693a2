-- The top 300 vendors with at least 50 awards, by each of three measures.
-- needs: sum_vendor
SELECT rank_by, (row_number() OVER (PARTITION BY rank_by ORDER BY figure DESC, vendor_id))::INTEGER AS rank_no,
       vendor_id, vendor_name, n_awards, n_single_bid, single_bid_pct, round(total_value, -5) / 1e7 AS total_value_cr,
       n_orgs
FROM (SELECT *, unnest(['single_bid_pct', 'n_awards', 'total_value']) AS rank_by,
             unnest([single_bid_pct, n_awards, total_value]) AS figure
      FROM sum_vendor WHERE n_awards >= 50)
QUALIFY rank_no <= 300
