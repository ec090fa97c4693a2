-- Totals per vendor and buyer. A vendor's awards without a buyer form a pair too.
-- needs: counted_awards
SELECT vendor_id, org_id, count() AS awards, sum(single)::BIGINT AS n_single_bid, sum(disclosed) AS total_value,
       round(sum(contract_value_inr), -5)::HUGEINT // 100_000 / 100 AS value_cr,
       round(total_value, -5) / 1e7 AS disclosed_cr
FROM counted_awards WHERE vendor_id IS NOT NULL GROUP BY vendor_id, org_id
