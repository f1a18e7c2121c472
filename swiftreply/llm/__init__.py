"""Preparing text corpora for language-model training: cleaning, deduplication, mixing, encoding and sharding.

Nothing else in the library imports this subpackage.  Each module holds one
operator with a general interface over DataFrames; ``jobs`` applies them to the
tables of a data folder.
"""
