"""orderstar: a two-channel sales warehouse built on Spark DataFrames.

Source order lines of consumer (Internet) and reseller orders are landed raw,
conformed into typed trusted tables, merged into one sales fact and published
as a star schema with ABC, seasonality and KPI reports.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
