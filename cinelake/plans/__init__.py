"""Table builders and analytical plans, as functions from DataFrames to DataFrames."""
