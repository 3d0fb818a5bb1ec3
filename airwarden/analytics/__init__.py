"""Batch analyses. Each function takes DataFrames in the archive's schemas and returns a DataFrame."""
