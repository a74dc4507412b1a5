"""Cleaning, warehousing and analytics for online-marketplace data on Apache Spark."""

__version__ = "0.1.0"
