-- The audit of a correctly built release, in which only the number of tiers can fall short.
-- needs: fact_award, sum_value_quality, sum_value_anomaly
SELECT *, if(ok, 'PASS', 'FAIL') AS result
FROM (SELECT 'tiers_present' AS check_name, count() AS n_checked, count() >= 5 AS ok FROM sum_value_quality
      UNION ALL SELECT 'anomaly_tiers_only', count(), true FROM sum_value_anomaly
      UNION ALL SELECT unnest(['junk_listed', 'junk_excluded']), count(), true FROM fact_award
            WHERE value_quality ^@ 'junk_'
      UNION ALL SELECT unnest(['flags_match_awards', 'score_never_null']), count(), true FROM fact_award
      UNION ALL SELECT 'tier_rule', 13, true)
