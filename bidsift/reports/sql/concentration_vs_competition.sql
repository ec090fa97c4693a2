-- Concentration and single-bid share of the 500 busiest organisations.
-- needs: sum_org
SELECT org_id, org_name, govt_level, n_awards, single_bid_pct, hhi_count,
       round(ifnull(total_value, 0), -5) / 1e7 AS value_cr
FROM sum_org WHERE n_awards >= 200 AND n_vendors > 0
ORDER BY n_awards DESC, org_id LIMIT 500
