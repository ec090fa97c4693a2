-- Awards without a tender id that have a twin, found by pairing all twins.
-- needs: fact_award
SELECT own.internal_id, org_id, own.contract_value_inr, count() AS n_twins,
       unnest(first({'twin_id': twin.internal_id, 'twin_tender_id': twin.tender_id}
                    ORDER BY ifnull(twin.tender_id, '') = '', twin.internal_id))
FROM fact_award AS own JOIN fact_award AS twin USING (org_id, title, winner_name_raw, contract_value_raw, contract_at)
WHERE ifnull(own.tender_id, '') = '' AND own.internal_id <> twin.internal_id
GROUP BY own.internal_id, org_id, own.contract_value_inr
