-- Awards and their stated value per tier.
-- needs: fact_award
SELECT value_quality, count() AS n, sum(contract_value_inr) AS sum_value FROM fact_award GROUP BY ALL
