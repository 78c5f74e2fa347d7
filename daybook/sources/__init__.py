"""Warehouse sources and sinks: file ingestion, CSV exports and relational databases."""
