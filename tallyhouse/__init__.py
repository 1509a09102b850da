"""Marketplace analytics on Spark: loaders, a star schema, marts, reports, data quality checks, streaming and models."""

__version__ = "0.1.0"
