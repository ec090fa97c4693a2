-- The short quality report that ends the core build.
-- needs: model_counts
SELECT * FROM model_counts
WHERE NOT (metric ^@ 'vq_' OR metric IN ('value_excluded', 'matched_to_notice'))
  AND (tbl <> 'flag_award' OR metric = 'single_bid')
