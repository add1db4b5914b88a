"""Operators that transform DataFrames or fit MLlib models, parameterized by column name."""
