-- Awards per calendar month, for all years and for each plausible one.
-- needs: sum_month
SELECT ifnull(award_year::VARCHAR, 'All years') AS scope, award_month,
       strftime(make_date(2000, award_month, 1), '%b') AS month_name,
       if(award_month <= 3, 'Jan to Mar (year-end)', 'Apr to Dec') AS period, sum(n_awards)::BIGINT AS n_awards
FROM sum_month
GROUP BY award_month, ROLLUP (award_year)
HAVING award_year IS NULL OR award_year IN range(2010, 2027)
