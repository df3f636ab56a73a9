"""Transformations and estimators that operate on DataFrames, independent of where tables are stored."""
