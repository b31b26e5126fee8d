"""Radio schedule monitoring on Spark: ingestion, live views and analytics."""

__version__ = "0.1.0"
