"""Transformations from DataFrames to DataFrames, usable with ``DataFrame.transform``."""
