"""Prepare text corpora for language model training.

Operators take documents with `doc_id` (long) and `text` columns. They select the columns they need first,
so extra columns cannot cause name collisions. Null text is always treated as an empty string.
"""
