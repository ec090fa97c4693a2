-- How completely each organisation's awards are known.
-- needs: counted_awards, dim_org, notice_collapse
SELECT org_id, org_name_raw AS org_name, count() AS n_awards,
       round(1000 * countif(has_detail) / n_awards) / 10 AS page_pct,
       round(1000 * count(bids_received) / n_awards) / 10 AS bids_pct,
       round(1000 * count(disclosed) / n_awards) / 10 AS value_pct,
       round(1000 * count(vendor_id) / n_awards) / 10 AS vendor_pct,
       round(1000 * count(contract_at) / n_awards) / 10 AS date_pct,
       round(1000 * count(portal_id) / n_awards) / 10 AS portal_id_pct,
       round(1000 * count(notice_collapse.internal_id) / n_awards) / 10 AS notice_pct
FROM counted_awards JOIN dim_org USING (org_id) LEFT JOIN notice_collapse USING (tender_id)
GROUP BY org_id, org_name_raw
