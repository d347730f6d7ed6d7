"""Skew-aware window functions, joins and rankings that stay parallel on hot keys.

A shared account, a hub page or a popular path can account for a third of all rows. Aggregations
tolerate this because Spark partially aggregates before the shuffle. Windows and joins do not, so
the analyses use these helpers. Small or unskewed inputs fall back to standard Spark operations.
"""
