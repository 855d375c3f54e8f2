"""Operators that prepare text corpora for training language models.

Each module holds one operator on Spark DataFrames; ``jobs`` applies them to a folder of
stored tables.  Nothing else in the library imports this subpackage.
"""
