"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator that works on DataFrames; ``queries`` applies
them to the tables of a folder. Nothing outside this package imports it.
"""
