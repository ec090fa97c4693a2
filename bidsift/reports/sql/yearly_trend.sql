-- The plausible listing years with their single-bid share and value in crore.
-- needs: sum_year
SELECT award_year, n_awards, n_single_bid, round(1000 * n_single_bid / n_awards) / 10 AS single_bid_pct,
       round(total_value, -5) / 1e7 AS value_cr
FROM sum_year WHERE award_year IN range(2010, 2027)
