-- How many values are junk, under review, or placeholders.
-- needs: fact_award
SELECT count() AS total_awards, count() FILTER (value_quality ^@ 'junk_') AS n_excluded,
       count() FILTER (value_quality = 'review') AS n_review,
       count() FILTER (value_quality = 'suspect_placeholder') AS n_suspect,
       round(100_000 * n_excluded / nullif(total_awards, 0)) / 1000 AS excluded_pct
FROM fact_award
