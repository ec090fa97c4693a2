-- Totals per sub-unit of a central body.
-- needs: counted_awards, central_award, dim_org
SELECT org_id, org_name_raw AS org_name, sub_unit, count() AS awards, sum(disclosed) AS total_value,
       round(1000 * sum(single) / awards) / 10 AS single_bid_pct, count(DISTINCT vendor_id) AS n_vendors
FROM counted_awards JOIN central_award USING (internal_id) JOIN dim_org USING (org_id)
GROUP BY org_id, org_name_raw, sub_unit HAVING sub_unit IS NOT NULL
