"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. All operators treat
null text as empty, return an empty result for an empty corpus, and produce the same result
regardless of partitioning. Nothing else in the library depends on this subpackage.
"""
