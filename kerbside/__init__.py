"""Kerbside: municipal waste analytics on Spark, from open data to a daily parish fact table."""

__version__ = "0.1.0"
