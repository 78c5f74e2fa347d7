"""Read corpus tables from a Parquet directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
