-- The plausible contract years that have awards.
-- needs: sum_month
SELECT award_year, sum(n_awards)::BIGINT AS n_awards, count() AS n_months
FROM sum_month WHERE award_year IN range(2010, 2027) GROUP BY award_year
