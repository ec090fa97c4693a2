-- The 50 organisations with the shortest names that hold "power".
-- needs: dim_org, sum_org
SELECT (row_number() OVER (ORDER BY length(org_name_raw), org_id))::INTEGER AS rank_no,
       org_id, org_name_raw, dim_org.govt_level, n_awards, total_value, single_bid_pct, n_vendors, hhi_count
FROM dim_org LEFT JOIN sum_org USING (org_id) WHERE contains(lower(org_name_raw), 'power')
QUALIFY rank_no <= 50
