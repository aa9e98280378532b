"""Building blocks: filters, period tagging, joins, aggregates and windows.

Each takes and returns DataFrames; none collects data to the driver.
"""
