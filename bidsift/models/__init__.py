"""Models that score awards or impute missing values. Their estimates are never included in published totals."""
