-- Totals per vendor.
-- needs: counted_awards, dim_vendor
SELECT vendor_id, name_raw AS vendor_name, count() AS n_awards, sum(disclosed) AS total_value,
       sum(single)::BIGINT AS n_single_bid, round(1000 * n_single_bid / n_awards) / 10 AS single_bid_pct,
       count(DISTINCT org_id) AS n_orgs
FROM counted_awards JOIN dim_vendor USING (vendor_id)
GROUP BY vendor_id, name_raw
