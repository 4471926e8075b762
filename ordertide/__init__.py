"""Spark jobs over order and change-data-capture message logs, for live streams and replay."""

__version__ = "0.1.0"
