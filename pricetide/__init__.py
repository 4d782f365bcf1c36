"""Load, validate, export and analyse crawled web-shop prices with Apache Spark."""

__version__ = "0.1.0"
