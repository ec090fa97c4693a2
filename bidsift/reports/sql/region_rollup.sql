-- State figures per map region.
-- needs: state_regions
WITH totals AS (
    SELECT region, sum(awards)::BIGINT AS awards, sum(round(ifnull(total_value, 0), -5)) / 1e7 AS total_value_cr,
           round(sum(round(10 * single_bid_pct) * awards) / sum(awards)) / 10 AS single_bid_pct,
           round(sum(round(10 * value_disclosed_pct) * awards) / sum(awards)) / 10 AS value_disclosed_pct
    FROM state_regions GROUP BY region
), drawn AS (
    SELECT DISTINCT try(feature_json ->> '$.properties.ST_NM') AS region FROM map_regions WHERE region IS NOT NULL
)
SELECT region, drawn.region IS NOT NULL AS on_map, awards, total_value_cr, single_bid_pct, value_disclosed_pct
FROM totals FULL JOIN drawn USING (region)
