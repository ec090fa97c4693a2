-- The exported list of implausible values.
-- needs: sum_value_anomaly
SELECT internal_id, value_quality, portal_id, contract_value_raw AS raw_value,
       round(contract_value_inr::DECIMAL(30, 2), -4)::HUGEINT // 10_000 / 1000 AS parsed_value_cr, seq_signature,
       NOT value_quality ^@ 'junk_' AS in_totals, org_name, winner, contract_at AS award_date, award_year
FROM sum_value_anomaly
