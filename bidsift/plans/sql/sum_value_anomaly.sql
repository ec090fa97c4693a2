-- The awards with an implausible or placeholder value.
-- needs: fact_award, dim_org
SELECT internal_id, value_quality, portal_id, contract_value_raw, contract_value_inr, org_name_raw AS org_name,
       winner_name_raw AS winner, contract_at, award_year, contains(contract_value_raw, '1234567') AS seq_signature
FROM fact_award LEFT JOIN dim_org USING (org_id)
WHERE value_quality NOT IN ('missing', 'too_small', 'clean')
