-- Awards per month of the contract date.
-- needs: fact_award
SELECT year(first_day)::INTEGER AS award_year, month(first_day)::INTEGER AS award_month, n_awards
FROM (SELECT date_trunc('month', contract_at) AS first_day, count(contract_at) AS n_awards FROM fact_award GROUP BY ALL)
WHERE n_awards > 0
