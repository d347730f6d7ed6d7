"""Prepare language model training data from web pages and documents.

Operators read only their documented columns, usually `doc_id` and `text`, and ignore all others
regardless of name. Nothing else in the library depends on this package.
"""
