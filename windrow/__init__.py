"""Event-time analytics for partitioned message logs, on Spark DataFrames and streams."""

__version__ = "0.1.0"
