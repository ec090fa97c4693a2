-- Every vendor's 50 most frequent buyers.
-- needs: trading_pairs, dim_org
SELECT vendor_id, (row_number() OVER (PARTITION BY vendor_id ORDER BY awards DESC, org_id))::INTEGER AS rank_no,
       org_id, org_name_raw AS organisation, awards, value_cr, disclosed_cr
FROM trading_pairs LEFT JOIN dim_org USING (org_id)
QUALIFY rank_no <= 50
