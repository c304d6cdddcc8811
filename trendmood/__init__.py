"""Sentiment analytics for trending topics, on Spark tables and streams."""

__version__ = "0.1.0"
