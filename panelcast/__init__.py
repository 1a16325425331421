"""panelcast: forecasting and diagnostics for large panels of daily sales series on Apache Spark.

A panel is a long table of ``(id, date, country, store, product, num_sold)`` rows; a series is one
``(country, store, product)``. Everything here is expressed with DataFrames, Spark SQL functions,
``pyspark.ml`` and Structured Streaming, so the same code runs on a laptop and on a cluster.
"""

KEYS = ["country", "store", "product"]
"""Columns that identify one series of the panel."""

__all__ = ["KEYS"]
