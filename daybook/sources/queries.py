"""Queries that inspect source files before loading and export data to other systems.

Each query reads a directory of Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.ledger import read_table
from daybook.operators.sets import union_by_name
from daybook.operators.upsert import SUPPLIED
from daybook.parallel import run_concurrently
from daybook.schemas import ACCOUNTS, CURRENCIES, DATE, FORM101, POSTINGS, TableSpec
from daybook.sources import feeds
from daybook.sources.archive import INBOUND_FEEDS, INBOUND_LINES, ArchivedDelivery
from daybook.sources.csv_export import export_csv, read_export
from daybook.sources.deliveries import SourceFiles, DirectorySource
from daybook.sources.inference import infer_columns
from daybook.sources.validation import (
    map_headers_to_columns,
    check_files,
    validate_lines,
)
from daybook.storage.scratch import create_scratch_dir, stage


def csv_scan_semicolon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed rows of the valid posting files, read from a directory of CSV files."""
    feed = feeds.POSTING_FEED
    source = DirectorySource(spark, ArchivedDelivery(spark, data_dir).restore([feed]))
    return check_files(source.files(feed), feed).rows.select(
        "file_id", "line_no", *POSTINGS.columns
    )


def csv_scan_cp1252(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed rows of the valid currency files, decoded from Windows-1252."""
    valid_df = ArchivedDelivery(spark, data_dir).checked(feeds.CURRENCY_FEED).rows
    return valid_df.select("file_id", "line_no", *CURRENCIES.columns)


def csv_scan_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed rows of the valid Form 101 files sent by branches."""
    valid_df = ArchivedDelivery(spark, data_dir).checked(feeds.FORM101_FEED).rows
    return valid_df.select("branch_id", "file_id", "line_no", *FORM101.columns)


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every inbound file from its contents."""
    files = SourceFiles.of_lines(
        ArchivedDelivery(spark, data_dir).all_lines(INBOUND_LINES)
    )
    return infer_columns(files).select(
        "table_name",
        "file_id",
        "position",
        "column_name",
        "inferred_type",
        "empty_cells",
        "max_length",
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header cell to its schema column, for inbound files with a valid header."""
    delivery = ArchivedDelivery(spark, data_dir)
    mapping_dfs = run_concurrently(
        spark,
        *(
            lambda f=feed: map_headers_to_columns(delivery.files(f).headers, f)
            for feed in INBOUND_FEEDS
        ),
    )
    columns_df = union_by_name(mapping_dfs).selectExpr(
        "file_name", f"posexplode({SUPPLIED})"
    )
    return columns_df.selectExpr(
        "file_name", "pos + 1 AS position", "col AS column_name"
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines per inbound feed and date, parsing dates with each feed's date format."""
    delivery = ArchivedDelivery(spark, data_dir)

    def extract_dates(feed: feeds.Feed) -> DataFrame:
        date_column = next(
            field.name for field in feed.table.fields if field.type == DATE
        )
        valid_date_expr = f"explode(IF(reason IS NULL AND {date_column} IS NOT NULL, array({date_column}), NULL)) AS on_date"
        return validate_lines(delivery.files(feed), feed).selectExpr(
            f"'{feed.name}' AS table_name", valid_date_expr
        )

    date_dfs = run_concurrently(
        spark, *(lambda f=feed: extract_dates(f) for feed in INBOUND_FEEDS)
    )
    return (
        union_by_name(date_dfs)
        .groupBy("table_name", "on_date")
        .agg(F.count("*").alias("line_count"))
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the account table to CSV and read it back with all columns as strings."""
    export_dir = create_scratch_dir(spark, "export")
    export_csv(read_table(spark, data_dir, ACCOUNTS), ACCOUNTS, export_dir)
    return read_export(spark, ACCOUNTS, export_dir)
