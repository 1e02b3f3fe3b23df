"""Operators that prepare text corpora for language-model training.

Each module holds one operator (or a helper several of them share); ``jobs`` applies the
operators to the landed tables.  Nothing outside this package imports it.
"""
