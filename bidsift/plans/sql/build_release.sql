-- Every table of a release with its stage and rows.
-- needs: dq_report, build_summary_marts, state_award, sum_state, sum_state_unit, central_award, sum_central
-- needs: sum_central_unit, vendor_company
SELECT tbl AS table_name, 'core' AS stage, v AS n_rows FROM dq_report WHERE metric = 'rows'
UNION ALL SELECT mart, 'marts', n_rows FROM build_summary_marts
UNION ALL SELECT 'dq_report', 'quality', count() FROM dq_report
UNION ALL SELECT 'state_award', 'state', count() FROM state_award
UNION ALL SELECT 'sum_state', 'state', count() FROM sum_state
UNION ALL SELECT 'sum_state_unit', 'state', count() FROM sum_state_unit
UNION ALL SELECT 'central_award', 'central', count() FROM central_award
UNION ALL SELECT 'sum_central', 'central', count() FROM sum_central
UNION ALL SELECT 'sum_central_unit', 'central', count() FROM sum_central_unit
UNION ALL SELECT 'vendor_company', 'register', count() FROM vendor_company
