"""News article ingestion, sentiment scoring and analytics on Apache Spark."""

__version__ = "0.1.0"
