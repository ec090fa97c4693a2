-- The shares of March and of January to March, against an even spread.
-- needs: month_distribution
SELECT scope, total AS n_awards, round(1000 * march / total) / 10 AS march_pct,
       round(1000 * quarter / total) / 10 AS q4_pct,
       round(1000 * (12 * march - total) / (12 * total)) / 10 AS march_vs_even,
       round((1000 * quarter - 250 * total) / total) / 10 AS q4_vs_even
FROM (SELECT scope, sum(n_awards)::BIGINT AS total, sum(if(month_name = 'Mar', n_awards, 0)) AS march,
             sum(if(period = 'Apr to Dec', 0, n_awards)) AS quarter
      FROM month_distribution GROUP BY scope)
