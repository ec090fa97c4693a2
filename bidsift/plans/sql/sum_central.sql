-- Totals per body on the central portal.
-- needs: counted_awards, central_award, dim_org
SELECT org_id, org_name_raw AS org_name, org_type, count() AS awards,
       round(1000 * count(disclosed) / awards) / 10 AS value_disclosed_pct, sum(disclosed) AS total_value,
       sum(single)::BIGINT AS n_single_bid, round(1000 * n_single_bid / awards) / 10 AS single_bid_pct,
       count(DISTINCT sub_unit) AS n_units, count(DISTINCT vendor_id) AS n_vendors
FROM counted_awards JOIN central_award USING (internal_id) JOIN dim_org USING (org_id)
GROUP BY org_id, org_name_raw, org_type
