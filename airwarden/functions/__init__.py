"""Column expressions and row-wise projections. All are shuffle-free and support streaming DataFrames."""
