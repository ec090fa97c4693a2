-- Every small award with the small awards between the same office and vendor in its 30 days, found by pairing them.
-- needs: fact_award, state_award, central_award
WITH small AS (
    SELECT internal_id, org_id, vendor_id, ifnull(unit, sub_unit) AS office, contract_at::DATE AS day, portal_id,
           contract_value_inr
    FROM fact_award LEFT JOIN state_award USING (internal_id) LEFT JOIN central_award USING (internal_id)
    WHERE NOT value_is_suspect AND contract_value_inr <= 1_000_000
)
SELECT own.internal_id, org_id, vendor_id, own.office, count() AS window_awards,
       sum(other.contract_value_inr) AS window_value, count(DISTINCT other.portal_id) AS window_tenders,
       window_tenders >= 2 AND window_value > 1_000_000 AS is_candidate
FROM small AS own JOIN small AS other USING (org_id, vendor_id)
WHERE own.office IS NOT DISTINCT FROM other.office AND own.day - other.day BETWEEN 0 AND 29
GROUP BY own.internal_id, org_id, vendor_id, own.office
