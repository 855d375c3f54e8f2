"""Seasonal retail-demand analytics on Spark.

The package lands a monthly statistical series and scraped market pages, cleans the
series, builds a star schema with month-over-month and year-over-year growth, checks
it, and answers the seasonality questions a demand planner asks.  Every operator is a
lazy ``DataFrame -> DataFrame`` function; the jobs in :mod:`demandmart.plans` compose
them over stored tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
