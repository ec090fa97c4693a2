-- The tiers of the risk index: awards by score and by the order of magnitude of their stated value.
-- needs: fact_award, flag_award
SELECT risk_score,
       ifnull(list_max([bound FOR bound IN [100_000, 1_000_000, 10_000_000, 100_000_000] IF contract_value_inr >= bound]),
              0)::BIGINT AS least_value,
       count() AS n_awards, min(award_year) AS first_year, max(award_year) AS last_year
FROM fact_award JOIN flag_award USING (internal_id)
GROUP BY ALL
