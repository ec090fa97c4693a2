-- Awards and single-bid share per type of central body.
-- needs: sum_central
SELECT ifnull(org_type, 'Unknown') AS org_type, sum(awards)::BIGINT AS awards,
       round(sum(round(10 * single_bid_pct) * awards) / sum(awards)) / 10 AS single_bid_pct
FROM sum_central GROUP BY ALL
