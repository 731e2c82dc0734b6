"""Preparation of language-model training data on Spark.

Each module holds one operator with a general interface: it takes DataFrames
and column names and returns DataFrames.  ``queries`` applies the operators to
a folder of corpus tables.
"""
