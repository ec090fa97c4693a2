-- Totals per listing year.
-- needs: counted_awards
SELECT award_year, count() AS n_awards, sum(disclosed) AS total_value, sum(single)::BIGINT AS n_single_bid
FROM counted_awards GROUP BY award_year HAVING award_year IS NOT NULL
