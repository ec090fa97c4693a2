-- Awards before incorporation and in the 365 days after it.
-- needs: vendor_company, fact_award
SELECT vendor_id, cin, reg_date, count() FILTER (contract_at < reg_date) AS before_incorp,
       count() FILTER (contract_at < reg_date + 365) - before_incorp AS within_1yr,
       if(before_incorp > 0, 'before_incorporation', if(within_1yr > 0, 'within_first_year', NULL)) AS timing_note
FROM vendor_company LEFT JOIN fact_award USING (vendor_id)
WHERE namesakes = 1 AND reg_date IS NOT NULL
GROUP BY vendor_id, cin, reg_date
