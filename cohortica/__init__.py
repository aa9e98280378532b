"""Campaign and customer analytics on Spark DataFrames.

Every analysis is a function from DataFrames (plus a frozen request) to a
DataFrame, built only from Spark's own expressions so Catalyst can push
filters to the scan, prune columns and plan the shuffles.
"""

__all__ = ["session", "config", "schemas"]
