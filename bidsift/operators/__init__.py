"""Table transformations that take and return DataFrames."""
