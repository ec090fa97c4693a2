-- The 50 vendors with the shortest names that hold "infra".
-- needs: dim_vendor, sum_vendor
SELECT (row_number() OVER (ORDER BY length(name_raw), vendor_id))::INTEGER AS rank_no,
       vendor_id, name_raw, address_raw, n_awards, total_value, single_bid_pct, n_orgs
FROM dim_vendor LEFT JOIN sum_vendor USING (vendor_id) WHERE contains(lower(name_raw), 'infra')
QUALIFY rank_no <= 50
