"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function of DataFrames with its own
parameters, and a ``run_*`` query that applies it to a whole table. Nothing else
in the library imports this package.
"""
