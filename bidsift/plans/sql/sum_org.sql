-- The scorecard of every organisation that has awards.
-- needs: counted_awards, dim_org, org_concentration
SELECT org_id, org_name_raw AS org_name, govt_level, totals.* EXCLUDE (org_id), hhi_count, hhi_value
FROM (SELECT org_id, count() AS n_awards, sum(disclosed) AS total_value,
             round(1000 * count(disclosed) / n_awards) / 10 AS value_disclosed_pct, sum(single)::BIGINT AS n_single_bid,
             round(1000 * n_single_bid / n_awards) / 10 AS single_bid_pct, count(DISTINCT vendor_id) AS n_vendors
      FROM counted_awards GROUP BY org_id) AS totals
JOIN dim_org USING (org_id)
LEFT JOIN org_concentration USING (org_id)
