"""Query entry points that run the streaming jobs over a folder of Parquet tables.

Each replays the stored input into a temporary warehouse in three chunks, restarting the stream
between them, and returns the job's output table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from daybook import schemas
from daybook.ledger import Ledger
from daybook.quarter import FEBRUARY, MARCH, MONTHS, QUARTER
from daybook.sources.archive import ArchivedDelivery
from daybook.storage.warehouse import Warehouse
from daybook.streaming.consumer import Consumer
from daybook.streaming.files import AccountFileStream, PostingFileStream
from daybook.streaming.marts import BalanceStream, Form101Stream, TurnoverStream
from daybook.streaming.monitors import (
    ArrivalMonitor,
    DebitBurstMonitor,
    DistinctPostingStream,
    ReversalMonitor,
)
from daybook.streaming.replay import replay_files, replay_postings


def stream_load_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid posting files as they land and return their records, each with its ``file_id``."""
    stream = PostingFileStream(Warehouse.temporary(spark))
    replay_files(stream, ArchivedDelivery(spark, data_dir), instalments=3)
    return stream.table.read().select("file_id", *schemas.POSTINGS.columns)


def stream_upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order account files and return the account table with each row's source file ID."""
    stream = AccountFileStream(
        Warehouse.temporary(spark).adopt(data_dir, [schemas.ACCOUNTS])
    )
    replay_files(stream, ArchivedDelivery(spark, data_dir), instalments=3)
    return stream.table.read().select(*schemas.ACCOUNTS.columns, "source_file_id")


def stream_account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnover mart after streaming all postings, including late arrivals."""
    stream = TurnoverStream(
        Ledger.from_folder(spark, data_dir), Warehouse.temporary(spark)
    )
    _replay(stream, data_dir)
    return stream.table.read()


def stream_account_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's quarter-end balance, computed incrementally from the opening balances."""
    stream = BalanceStream(
        Ledger.from_folder(spark, data_dir), Warehouse.temporary(spark), QUARTER
    )
    _replay(stream, data_dir)
    return stream.totals.read().drop("on_date")


def stream_form101(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incrementally computed Form 101 for each month of the quarter."""
    stream = Form101Stream(
        Ledger.from_folder(spark, data_dir), Warehouse.temporary(spark), QUARTER, MONTHS
    )
    _replay(stream, data_dir)
    return stream.totals.read().select(*schemas.REPORT_ROW_KEY, *schemas.MEASURES)


def stream_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated postings from a feed that redelivers some records."""
    stream = DistinctPostingStream(Warehouse.temporary(spark))
    _replay(stream, data_dir)
    return stream.postings()


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of total, back-dated, incomplete and unknown-account postings by arrival hour."""
    stream = ArrivalMonitor(
        Ledger.from_folder(spark, data_dir).accounts, Warehouse.temporary(spark)
    )
    _replay(stream, data_dir)
    return stream.table.read()


def stream_debit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions of three or more debits to one account that arrive at most 30 minutes apart."""
    stream = DebitBurstMonitor(Warehouse.temporary(spark), gap=timedelta(minutes=30))
    _replay(stream, data_dir)
    return stream.bursts(min_postings=3)


def stream_reversal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings whose reversal arrived within the following 72 hours."""
    stream = ReversalMonitor(Warehouse.temporary(spark), within=timedelta(hours=72))
    _replay(stream, data_dir)
    return stream.alerts.read()


def _replay(stream: Consumer, data_dir: str) -> None:
    postings_df = Ledger.from_folder(stream.warehouse.spark, data_dir).postings
    replay_postings(stream, postings_df, cut_at=[FEBRUARY.first, MARCH.first])
