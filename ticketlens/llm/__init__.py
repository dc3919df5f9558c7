"""Operators for preparing text corpora for language models, each a Spark job over DataFrames."""
