"""The six detail tables that every mart and report is computed from."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.schemas import TableSpec


def table_path(data_dir: str, spec: TableSpec) -> str:
    """Return the table's Parquet path under ``data_dir``."""
    return f"{data_dir}/{spec.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with its declared schema."""
    return spark.read.schema(spec.ddl).parquet(table_path(data_dir, spec))


class Ledger:
    """The detail tables as DataFrames, each loaded lazily on first access."""

    def __init__(self, load_table: Callable[[TableSpec], DataFrame]) -> None:
        self.table = cache(load_table)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Ledger:
        """Create a ledger from ``<table>.parquet`` files, where postings include their arrival timestamp."""
        read = partial(read_table, spark, data_dir)
        return cls(
            lambda spec: read(
                schemas.RECEIVED_POSTINGS if spec == schemas.POSTINGS else spec
            )
        )

    def with_table(self, spec: TableSpec, df: DataFrame) -> Ledger:
        """Return a copy of the ledger with one table replaced by ``df``."""
        return Ledger(
            lambda requested_spec: (
                df if requested_spec == spec else self.table(requested_spec)
            )
        )

    def received_before(self, cutoff_date: date) -> Ledger:
        """Return a ledger with only the postings received before ``cutoff_date``."""
        received_postings = self.postings.filter(
            F.col("received_at") < F.lit(cutoff_date).cast(schemas.TIME)
        )
        return self.with_table(schemas.POSTINGS, received_postings)

    def received_since(self, cutoff_date: date) -> DataFrame:
        """Return the postings received on or after ``cutoff_date``."""
        return self.postings.filter(
            F.col("received_at") >= F.lit(cutoff_date).cast(schemas.TIME)
        )

    @property
    def postings(self) -> DataFrame:
        return self.table(schemas.POSTINGS)

    @property
    def balances(self) -> DataFrame:
        return self.table(schemas.BALANCES)

    @property
    def accounts(self) -> DataFrame:
        return self.table(schemas.ACCOUNTS)

    @property
    def currencies(self) -> DataFrame:
        return self.table(schemas.CURRENCIES)

    @property
    def rates(self) -> DataFrame:
        return self.table(schemas.RATES)

    @property
    def chart(self) -> DataFrame:
        return self.table(schemas.CHART)
