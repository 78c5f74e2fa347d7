"""Test that fund tracing distributes graph edges evenly across partitions, using synthetic accounts."""

from threading import get_ident

from pyspark.sql import functions as F

from daybook.analytics.flows import trace_unknown_funds
from daybook.operators import graph
from daybook.schemas import ACCOUNTS, POSTINGS
from tests.building import make_df, jan
from tests.comparing import assert_same_rows, collect_rows


def test_tracing_bounds_edge_partition_size_and_excludes_unknown_accounts(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.daybook.taskRows", "25")
    leaves = range(10, 10 + 100 * spark.sparkContext.defaultParallelism)
    edges = [
        (-1, 1, 3),
        (1, -2, 4),
        (-2, 2, 5),
        (2, -3, 6),
        (1, 3, 2),
        *((1, leaf, 7) for leaf in leaves),
    ]
    postings_df = make_df(
        session,
        POSTINGS,
        "\n".join(f"{jan(day)};{dst};{src};5;5" for src, dst, day in edges),
    )
    account_rows = "\n".join(
        f"2018-01-01;2018-12-31;{key};30102;А;10;810" for key in (1, 2, 3, *leaves)
    )
    partition_sizes = []
    original_stage = graph.stage
    test_thread_id = get_ident()

    def record_sizes_and_stage(df):
        if (
            get_ident() == test_thread_id
            and "edge_day" in df.columns
            and not partition_sizes
        ):
            partition_sizes.extend(
                size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
            )
        return original_stage(df)

    monkeypatch.setattr(graph, "stage", record_sizes_and_stage)
    traced_df = trace_unknown_funds(
        postings_df, make_df(session, ACCOUNTS, account_rows)
    )

    assert_same_rows(
        collect_rows(traced_df),
        [(1, jan(3), 1), (2, jan(5), 1), *((leaf, jan(7), 2) for leaf in leaves)],
    )
    assert max(partition_sizes) <= 50
