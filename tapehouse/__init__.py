"""A market-intelligence lakehouse on Spark: prices, companies, macro data, news and reports."""

__version__ = "0.1.0"
