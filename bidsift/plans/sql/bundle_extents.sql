-- The rows of each table of a summary bundle, and the first and last value of those that are stored in order.
-- needs: sum_year, sum_month, sum_vendor, sum_org, sum_flag, sum_risk, sum_overview, sum_value_quality
-- needs: sum_value_anomaly, sum_state, sum_state_unit, sum_central, sum_central_unit, dq_report
SELECT 'sum_year' AS table_name, count() AS n_rows, min(award_year)::TEXT AS first_value,
       max(award_year)::TEXT AS last_value
FROM sum_year
UNION ALL SELECT 'sum_month', count(), min(award_year)::TEXT, max(award_year)::TEXT FROM sum_month
UNION ALL SELECT 'sum_risk', count(), min(risk_score)::TEXT, max(risk_score)::TEXT FROM sum_risk
UNION ALL SELECT 'sum_value_quality', count(), max(n)::TEXT, min(n)::TEXT FROM sum_value_quality
UNION ALL SELECT 'sum_value_anomaly', count(), min(value_quality), max(value_quality) FROM sum_value_anomaly
UNION ALL SELECT 'sum_state', count(), max(awards)::TEXT, min(awards)::TEXT FROM sum_state
UNION ALL SELECT 'sum_central', count(), max(awards)::TEXT, min(awards)::TEXT FROM sum_central
UNION ALL SELECT 'sum_vendor', count(), NULL, NULL FROM sum_vendor
UNION ALL SELECT 'sum_org', count(), NULL, NULL FROM sum_org
UNION ALL SELECT 'sum_flag', count(), NULL, NULL FROM sum_flag
UNION ALL SELECT 'sum_overview', count(), NULL, NULL FROM sum_overview
UNION ALL SELECT 'sum_state_unit', count(), NULL, NULL FROM sum_state_unit
UNION ALL SELECT 'sum_central_unit', count(), NULL, NULL FROM sum_central_unit
UNION ALL SELECT 'dq_report', count(), NULL, NULL FROM dq_report
UNION ALL SELECT 'regions', count(DISTINCT try(feature_json ->> '$.properties.ST_NM')), NULL, NULL FROM map_regions
