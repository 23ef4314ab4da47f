"""Incremental bronze, silver and gold tables over a JSON record feed, on stock Apache Spark."""

__version__ = "0.1.0"
