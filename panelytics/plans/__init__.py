"""The analyses, written as functions from DataFrames to DataFrames."""
