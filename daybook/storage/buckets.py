"""Spark bucketing for a single write, so downstream steps can read by key without a shuffle."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


class BucketedTable:
    """Bucketed files registered as a table until ``close``, since only the catalog stores bucket metadata."""

    def __init__(self, spark: SparkSession, key: str, count: int) -> None:
        self.key, self.count = key, count
        self._spark = spark
        self._name = f"daybook_{uuid4().hex}"

    def save(self, writer: DataFrameWriter, path: str) -> None:
        writer.bucketBy(self.count, self.key).saveAsTable(self._name, path=path)

    def read(self) -> DataFrame:
        return self._spark.table(self._name)

    def close(self) -> None:
        """Drop the catalog entry. The table is external, so its files are not deleted."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")
