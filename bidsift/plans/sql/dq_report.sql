-- The full quality report.
-- needs: model_counts
SELECT * FROM model_counts WHERE metric <> 'value_suspect'
