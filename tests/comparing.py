"""Compare Spark results with DuckDB queries over the same Parquet tables."""

from __future__ import annotations

from collections import Counter
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(data_dir: object) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(str(data_dir)).glob("*.parquet"):
        files = f"{table}/*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
    return connection


def fetch_rows(data_dir: object, query: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(query).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_matches_sql(df: DataFrame, data_dir: object, query: str) -> None:
    """Assert that column names, types and rows match the query, ignoring row order and with a tolerance for doubles."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(query)
    types = [
        _SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types, strict=True))
    assert_same_rows(collect_rows(df), expected.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    def mask_floats(row: tuple) -> tuple:
        return tuple(float if isinstance(value, float) else value for value in row)

    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        extra or missing
    ), f"{len(extra)} surplus {extra[:3]}, {len(missing)} missing {missing[:3]}"

    expected_by_key = {mask_floats(row): row for row in expected}
    for row in actual:
        for value, expected_value in zip(
            row, expected_by_key[mask_floats(row)], strict=True
        ):
            assert not isinstance(value, float) or isclose(
                value, expected_value, rel_tol=1e-9, abs_tol=1e-12
            ), row
