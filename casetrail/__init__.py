"""Clickstream path analytics for self-service support sites, on Apache Spark."""

__version__ = "0.1.0"
