-- Every award with its flags, names and units.
-- needs: fact_award, flag_award, dim_org, dim_vendor, state_award, central_award
SELECT internal_id, org_id, org_name_raw AS org_name, vendor_id, name_raw AS vendor_name, state, unit, sub_unit,
       portal_type, portal_id, award_year, title, winner_name_raw, contract_at, contract_value_inr, value_is_suspect,
       bids_received, flags.* EXCLUDE (internal_id)
FROM fact_award
JOIN (SELECT * EXCLUDE (tender_id, org_id, vendor_id) FROM flag_award) AS flags USING (internal_id)
LEFT JOIN dim_org USING (org_id)
LEFT JOIN dim_vendor USING (vendor_id)
LEFT JOIN state_award USING (internal_id)
LEFT JOIN central_award USING (internal_id)
