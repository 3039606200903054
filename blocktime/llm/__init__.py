"""Operators that prepare text corpora for training language models. Nothing else in the library imports them.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Null text is always treated as an empty string.
"""
