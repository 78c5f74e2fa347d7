"""Test that streaming results match batch results despite out-of-order data and mid-batch failures."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daybook.jobs.load import FILE_LOG, append_new_files
from daybook.ledger import Ledger
from daybook.quarter import JANUARY
from daybook.schemas import ACCOUNTS, BALANCES, RATES, RECEIVED_POSTINGS
from daybook.sources.deliveries import DirectorySource
from daybook.sources.feeds import POSTING_FEED
from daybook.storage.warehouse import Warehouse
from daybook.streaming import sql
from daybook.streaming.files import AccountFileStream, PostingFileStream
from daybook.streaming.marts import BalanceStream, TurnoverStream
from daybook.streaming.monitors import (
    SEEN_ARRIVALS,
    DebitBurstMonitor,
    DistinctPostingStream,
    ReversalMonitor,
)
from tests.awkward import make_arrow_table
from tests.building import make_df, jan, make_ledger, parse_rows, write_files
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.stopping import stopped_before_commit


def write_batches(input_dir: Path, *batches: str) -> Path:
    input_dir.mkdir(exist_ok=True)
    for file_index, rows in enumerate(batches, start=len(list(input_dir.iterdir()))):
        pq.write_table(
            make_arrow_table(RECEIVED_POSTINGS, parse_rows(RECEIVED_POSTINGS, rows)),
            input_dir / "_landing",
        )
        (input_dir / "_landing").rename(input_dir / f"{file_index}.parquet")
    return input_dir


def test_balance_stream_rounds_daily_total_and_recovers_from_failure_between_commits(
    spark, warehouse, tmp_path
):
    tables = {
        ACCOUNTS: "2018-01-01;2018-12-31;1;30102;А;20;840",
        BALANCES: "2017-12-31;1;20;0",
        RATES: "2018-01-01;2018-01-31;20;0.4",
    }
    stream = BalanceStream(make_ledger(spark, tables), warehouse, JANUARY)
    input_dir = write_batches(
        tmp_path / "inbox", *["2018-01-09;2;1;;0.00000001;2018-01-09T10:00"] * 2
    )

    with stopped_before_commit(stream.table, after=1):
        stream.start(input_dir, files_per_batch=1).awaitTermination()
    stream.start(input_dir, files_per_batch=1).awaitTermination()

    assert collect_rows(stream.totals.read()) == [
        (jan(31), 1, Decimal("0.00000002"), Decimal("0.00000001"))
    ]


def test_late_debit_merges_two_sessions_across_midnight(warehouse, tmp_path):
    stream = DebitBurstMonitor(warehouse)
    format_debit = "2018-01-01;2;1;1;1;{}".format
    query = stream.start(
        write_batches(tmp_path / "inbox"), poll_every="200 milliseconds"
    )
    try:
        for arrivals in (
            ["2018-01-01T23:45", "2018-01-02T00:45", "2018-01-02T01:15:01"],
            ["2018-01-02T00:15"],
        ):
            write_batches(tmp_path / "inbox", "\n".join(map(format_debit, arrivals)))
            # The first call may return after a trigger that listed the directory just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()

    bursts_df = stream.bursts(min_postings=2).selectExpr(
        "string(first_at)", "string(last_at)", "postings"
    )
    assert collect_rows(bursts_df) == [
        ("2018-01-01 23:45:00", "2018-01-02 00:45:00", 3)
    ]


def test_deduplication_and_alerts_handle_out_of_order_and_duplicate_batches(
    warehouse, awkward_dir, tmp_path
):
    postings = pq.read_table(f"{awkward_dir}/ft_posting_f.parquet")
    input_dir = write_batches(tmp_path / "inbox")
    for file_index, offset in enumerate([1, 0, 1]):
        pq.write_table(
            postings.take(list(range(offset, len(postings), 2))),
            input_dir / f"{file_index}.parquet",
        )
    dedup_stream = DistinctPostingStream(warehouse)
    reversal_monitor = ReversalMonitor(warehouse)

    for query in [
        stream.start(input_dir, files_per_batch=1)
        for stream in (dedup_stream, reversal_monitor)
    ]:
        query.awaitTermination()

    assert_matches_sql(
        dedup_stream.postings(), awkward_dir, sql.STREAM_DISTINCT_POSTINGS
    )
    assert_matches_sql(
        reversal_monitor.alerts.read(), awkward_dir, sql.STREAM_REVERSAL_ALERTS
    )


def test_files_are_loaded_and_logged_exactly_once_after_restart(warehouse, tmp_path):
    # The second file deliberately contains an invalid date.
    header = "oper_date;credit_account_rk;debet_account_rk\n"
    files = {
        "ft_posting_f_1.csv": header + "9-1-2018;1;2",
        "ft_posting_f_2.csv": header + "x;1;2",
        "other.csv": "x",
    }
    stream = PostingFileStream(warehouse)
    input_dir = write_files(tmp_path / "inbox", files)

    with stopped_before_commit(stream.table):
        stream.start(input_dir).awaitTermination()
    stream.start(input_dir).awaitTermination()

    assert collect_rows(stream.table.read().drop("received_at", "file_name")) == [
        (jan(9), 1, 2, None, None, 1)
    ]
    assert_same_rows(
        collect_rows(warehouse.table(FILE_LOG).read().select("file_id", "reasons")),
        [(1, None), (2, "date")],
    )


def test_streaming_and_batch_loads_from_same_dir_ingest_each_file_once(
    spark, warehouse, tmp_path
):
    def run_streaming_load(input_dir: Path) -> None:
        PostingFileStream(warehouse).start(input_dir).awaitTermination()

    def run_batch_load(input_dir: Path) -> None:
        append_new_files(warehouse, DirectorySource(spark, input_dir), POSTING_FEED)

    for file_id, run_load in enumerate(
        [run_streaming_load, run_batch_load, run_streaming_load]
    ):
        content = f"oper_date;credit_account_rk;debet_account_rk\n9-1-2018;1;{file_id}"
        run_load(
            write_files(tmp_path / "inbox", {f"ft_posting_f_{file_id}.csv": content})
        )
        assert sorted(
            row.debet_account_rk for row in warehouse.ledger().postings.collect()
        ) == [*range(file_id + 1)]


def count_rows_on_disk(warehouse: Warehouse, namespaces: str) -> int:
    files = (
        file
        for name in namespaces.split()
        for file in Path(str(warehouse.root), name).rglob("*.parquet")
    )
    return sum(pq.read_metadata(file).num_rows for file in files)


@pytest.mark.parametrize(
    ("make", "written"),
    [
        pytest.param(
            lambda ledger, warehouse: DebitBurstMonitor(warehouse), 2, id="bursts"
        ),
        pytest.param(TurnoverStream, 2, id="turnover"),
        pytest.param(
            lambda ledger, warehouse: BalanceStream(ledger, warehouse, JANUARY),
            2,
            id="balances",
        ),
    ],
)
def test_late_posting_is_applied_incrementally_without_reading_snapshot(
    spark, warehouse, make, written
):
    accounts = range(1, 601)
    tables = {
        ACCOUNTS: "\n".join(
            f"2018-01-01;2018-12-31;{account};30102;А;10;810" for account in accounts
        ),
        BALANCES: "\n".join(f"2017-12-31;{account};10;0" for account in accounts),
    }
    history = "\n".join(
        f"2018-01-{day};1;{rk};1;1;2018-01-{day}T10:00"
        for day in (10, 11, 12)
        for rk in accounts
    )
    stream = make(make_ledger(spark, tables), warehouse)
    stream.prepare()
    stream.offer(make_df(spark, RECEIVED_POSTINGS, history), 0)
    count_before = count_rows_on_disk(warehouse, "dm state watch")

    stream.ledger = Ledger({RATES: RATES.empty(spark)}.__getitem__)
    stream.offer(
        make_df(spark, RECEIVED_POSTINGS, "2018-01-10;1;7;1;1;2018-01-10T10:05"), 1
    )
    assert (
        count_before >= len(accounts)
        and count_rows_on_disk(warehouse, "dm state watch") - count_before == written
    )


def test_account_stream_upserts_only_latest_records(spark, warehouse, tmp_path):
    format_row = "2018-01-01;2018-12-31;{};{};А;10;810".format
    warehouse.table(ACCOUNTS).overwrite(
        make_df(spark, ACCOUNTS, "\n".join(format_row(n, "stored") for n in range(40)))
    )
    for suffix, accounts in (("5_10", [1]), ("5_9", [1, 2])):
        lines = [
            ";".join(ACCOUNTS.columns),
            *(format_row(account, suffix) for account in accounts),
        ]
        input_dir = write_files(
            tmp_path / "inbox", {f"md_account_d_{suffix}.csv": "\n".join(lines)}
        )
        AccountFileStream(warehouse).start(input_dir).awaitTermination()

    actual = collect_rows(
        warehouse.ledger().accounts.orderBy("account_rk").select("account_number")
    )
    assert (
        actual == [("stored",), ("5_10",), ("5_9",), *[("stored",)] * 37]
        and count_rows_on_disk(warehouse, "ds") == 42
    )


def test_skewed_reversal_key_produces_exact_alerts_across_partitions(cramped, tmp_path):
    timestamps = [
        datetime(2018, 1, 9) + timedelta(minutes=minute) for minute in range(24)
    ]
    keys = [(1, 2, Decimal(5), Decimal(6)), (2, 1, Decimal(6), Decimal(5))]
    arrivals_df = make_df(
        cramped,
        SEEN_ARRIVALS,
        [(*keys[i % 2], ts, jan(9), 0) for i, ts in enumerate(timestamps)],
    )
    stream = ReversalMonitor(Warehouse(cramped, tmp_path), within=timedelta(minutes=15))
    pairs_df = stream.new_pairs(
        arrivals_df.withColumn("is_new", F.minute("received_at") % 3 == 0)
    )

    actual = collect_rows(pairs_df.select("*", F.spark_partition_id()))
    expected = [
        (*keys[i % 2], timestamps[i], timestamps[j])
        for i in range(24)
        for j in range(i + 1, min(i + 16, 24), 2)
        if i * j % 3 == 0
    ]
    assert_same_rows([row[:-1] for row in actual], expected)
    assert len({row[-1] for row in actual}) > 4
