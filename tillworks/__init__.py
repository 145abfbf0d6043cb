"""Retail sales on Spark: ingestion, cleaning, streaming, customer analytics and recommendations."""

__version__ = "0.2.0"
