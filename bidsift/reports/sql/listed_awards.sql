-- The award fact with its score and the short names under which lists show it.
-- needs: fact_award, flag_award, dim_org
SELECT fact_award.*, risk_score, org_name_raw AS organisation, winner_name_raw AS winner, bids_received AS bids,
       round(contract_value_inr::DECIMAL(30, 2), -4)::HUGEINT // 10_000 / 1000 AS value_cr
FROM fact_award JOIN flag_award USING (internal_id) LEFT JOIN dim_org ON dim_org.org_id = fact_award.org_id
