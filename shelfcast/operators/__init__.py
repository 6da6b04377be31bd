"""Transformations from panels and DataFrames to DataFrames."""
