"""The analyses, one function per result table, each from DataFrames to a DataFrame."""
