-- Herfindahl-Hirschman indexes per organisation, rounded in whole-number arithmetic.
-- needs: counted_awards
WITH sizes AS (
    SELECT org_id, count()::HUGEINT AS awards, (100 * sum(disclosed))::HUGEINT AS paise
    FROM counted_awards WHERE org_id IS NOT NULL AND vendor_id IS NOT NULL GROUP BY org_id, vendor_id
)
SELECT org_id,
       (200_000 * sum(awards * awards) // (sum(awards) * sum(awards)) + 1) // 2 / 10 AS hhi_count,
       (200_000 * sum(paise * paise) // (sum(paise) * sum(paise)) + 1) // 2 / 10 AS hhi_value,
       ['Low', 'Moderate', 'High'][1 + (hhi_count >= 1500)::INT + (hhi_count > 2500)::INT] AS band_count,
       ['Low', 'Moderate', 'High'][1 + (hhi_value >= 1500)::INT + (hhi_value > 2500)::INT] AS band_value
FROM sizes GROUP BY org_id
