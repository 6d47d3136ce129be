"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames and the report built on it. Nothing else in
the library imports this package.
"""
