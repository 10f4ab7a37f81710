"""Transformations and reports that take DataFrames and return DataFrames."""
