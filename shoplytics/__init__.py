"""Spark analytics for an online shop's sessions, pageviews, orders and refunds.

Every analysis is a function from DataFrames to a lazy DataFrame, written with
Spark's built-in expressions so that Catalyst can push filters into the scans,
prune columns and plan partial aggregation before each shuffle.
"""

__version__ = "0.1.0"
