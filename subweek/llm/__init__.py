"""Operators for preparing language-model training data, all on Spark DataFrames."""
