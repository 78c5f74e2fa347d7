"""Parquet tables on shared storage with atomic commits."""
