"""Helpers for building small test tables and files."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from daybook import schemas
from daybook.ledger import Ledger
from daybook.schemas import TableSpec
from tests.awkward import make_arrow_table

_PARSERS = {
    schemas.DATE: date.fromisoformat,
    schemas.TIME: datetime.fromisoformat,
    schemas.INT: int,
    schemas.LONG: int,
    schemas.TEXT: str,
    schemas.MONEY: Decimal,
    schemas.RATE: Decimal,
}


def jan(day: int) -> date:
    return date(2018, 1, day)


def parse_rows(spec: TableSpec, text: str) -> list[tuple]:
    """Parse semicolon-separated lines into rows. Empty and omitted values become null."""
    lines = (
        line.strip().split(";") + [""] * len(spec.fields)
        for line in text.strip().splitlines()
    )
    return [
        tuple(
            _PARSERS[f.type](cell) if cell else None
            for f, cell in zip(spec.fields, line)
        )
        for line in lines
    ]


def make_df(spark: SparkSession, spec: TableSpec, rows: str | list) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(
            spec, parse_rows(spec, rows) if isinstance(rows, str) else rows
        ),
        spec.ddl,
    )


def make_ledger(spark: SparkSession, tables: dict[TableSpec, str | list]) -> Ledger:
    """Build a ledger from the given tables. All other tables are empty."""
    return Ledger(
        lambda spec: (
            make_df(spark, spec, tables[spec]) if spec in tables else spec.empty(spark)
        )
    )


def write_files(output_dir: Path, files: dict[str, str | bytes]) -> Path:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (output_dir / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return output_dir
