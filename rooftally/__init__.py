"""Rooftally: ETL, warehousing and market analytics for property listings on Apache Spark."""

__version__ = "0.1.0"
