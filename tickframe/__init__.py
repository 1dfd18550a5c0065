"""tickframe: market-data analytics on Spark.

Composable DataFrame -> DataFrame functions that normalise exchange feeds,
build bars and VWAP, derive risk indicators, replay API usage and archive
day-partitioned time series. Batch and Structured Streaming share the same
transforms.
"""

__version__ = "0.1.0"
