"""Batch jobs over DataFrames of page views, rankings, ticks, timed events and text."""
