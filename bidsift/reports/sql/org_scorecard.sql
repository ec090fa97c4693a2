-- The top 300 organisations with at least 200 awards, by each of five measures.
-- needs: sum_org, org_concentration
SELECT rank_by, (row_number() OVER (PARTITION BY rank_by ORDER BY figure DESC, org_id))::INTEGER AS rank_no,
       org_id, org_name, govt_level, n_awards, single_bid_pct, org.hhi_count, org.hhi_value,
       band_count AS concentration,
       value_disclosed_pct, round(total_value, -5) / 1e7 AS total_value_cr, n_vendors
FROM (SELECT *, unnest(['single_bid_pct', 'hhi_count', 'hhi_value', 'n_awards', 'total_value']) AS rank_by,
             unnest([single_bid_pct, hhi_count, hhi_value, n_awards, total_value]) AS figure
      FROM sum_org WHERE n_awards >= 200) AS org
LEFT JOIN org_concentration USING (org_id)
QUALIFY rank_no <= 300
