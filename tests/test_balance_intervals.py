"""Test that per-task work on balances stays bounded as the ledger grows. All accounts are synthetic."""

from collections import Counter

from pyspark.sql import functions as F

from daybook.analytics.balances import merge_balance_intervals
from daybook.plans.marts import Marts
from daybook.quarter import JANUARY
from daybook.schemas import ACCOUNTS, POSTINGS
from tests.building import jan, make_ledger
from tests.comparing import assert_same_rows, collect_rows


def test_partition_size_stays_bounded_as_account_count_grows(spark):
    session = spark.newSession()
    session.conf.set("spark.daybook.taskRows", str(30 * len(JANUARY.days)))
    account_keys = range(120 * spark.sparkContext.defaultParallelism)
    tables = {
        ACCOUNTS: "\n".join(
            f"2018-01-01;2018-12-31;{key};30102;А;10;810" for key in account_keys
        ),
        POSTINGS: "\n".join(f"2018-01-09;-1;{key};5;5" for key in account_keys),
    }
    intervals = merge_balance_intervals(
        Marts.of(make_ledger(session, tables), JANUARY).spans()
    )
    rows = collect_rows(intervals.withColumn("task", F.spark_partition_id()))

    expected_intervals = [(jan(1), jan(8), 0, 0), (jan(9), jan(31), 5, 5)]
    assert_same_rows(
        [row[:-1] for row in rows],
        [(key, *interval) for key in account_keys for interval in expected_intervals],
    )
    assert max(Counter(row[-1] for row in rows).values()) <= 60 * len(
        expected_intervals
    )
