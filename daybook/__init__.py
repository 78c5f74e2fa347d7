"""A bank ledger warehouse on Spark: file ingestion, daily marts, Form 101 and data quality checks."""

__version__ = "0.1.0"
