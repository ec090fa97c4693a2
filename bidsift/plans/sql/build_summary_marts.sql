-- Rows and control total of each summary mart.
-- needs: sum_year, sum_month, sum_vendor, sum_org, sum_flag, sum_risk, sum_overview, sum_value_quality
-- needs: sum_value_anomaly
SELECT mart, n_rows, ifnull(total, 0)::BIGINT AS control_total
FROM (SELECT 'sum_year' AS mart, count() AS n_rows, sum(n_awards) AS total FROM sum_year
      UNION ALL SELECT 'sum_month', count(), sum(n_awards) FROM sum_month
      UNION ALL SELECT 'sum_vendor', count(), sum(n_awards) FROM sum_vendor
      UNION ALL SELECT 'sum_org', count(), sum(n_awards) FROM sum_org
      UNION ALL SELECT 'sum_flag', count(), sum(n) FROM sum_flag
      UNION ALL SELECT 'sum_risk', count(), sum(n_awards) FROM sum_risk
      UNION ALL SELECT 'sum_overview', count(), sum(total_awards) FROM sum_overview
      UNION ALL SELECT 'sum_value_quality', count(), sum(n) FROM sum_value_quality
      UNION ALL SELECT 'sum_value_anomaly', count(), countif(seq_signature) FROM sum_value_anomaly)
