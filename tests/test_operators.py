"""Tests comparing the generic operators with brute-force results, with hot keys split as they would be at scale."""

from collections import Counter
from datetime import date, timedelta
from itertools import permutations
from random import Random
from threading import get_ident

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybook.operators import graph
from daybook.operators.constraints import constraint_violations
from daybook.operators.intervals import END, START, resolve_overlaps
from daybook.operators.ordered import with_next, with_running_sum
from daybook.operators.skew import HotKeys, join_lookup, estimate_lookup_size
from daybook.schemas import CURRENCIES, DATE, LONG, Field, TableSpec
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows

VERSIONS = TableSpec(
    "test",
    "versions",
    (Field("k", LONG), Field(START, DATE), Field(END, DATE), Field("v", LONG)),
)


def numbers(spark, column_names: str, rows: list[tuple]):
    return make_df(
        spark,
        TableSpec(
            "test", "numbers", tuple(Field(name, LONG) for name in column_names.split())
        ),
        rows,
    )


# Dates around the Unix epoch, where day offsets change sign, plus the minimum and maximum dates.
days = st.integers(-40, 40).map(
    lambda n: date(1970, 1, 1) + timedelta(n)
) | st.sampled_from([date.min, date.max])


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    histories=st.lists(
        st.dictionaries(days, days, min_size=1, max_size=12), min_size=15, max_size=25
    )
)
def test_resolve_overlaps_selects_latest_starting_version_per_day(spark, histories):
    versions = [
        (k, start, end, start.toordinal())
        for k, history in enumerate(histories)
        for start, end in history.items()
    ]
    intervals = collect_rows(
        resolve_overlaps(make_df(spark, VERSIONS, versions), "k", ["v"])
    )

    for day in [
        date.min,
        date.max,
        *(date(1970, 1, 1) + timedelta(n) for n in range(-42, 43)),
    ]:
        expected = {
            k: v for k, start, end, v in sorted(versions) if start <= day <= end
        }
        assert sorted(
            (k, v) for k, start, end, v in intervals if start <= day <= end
        ) == sorted(expected.items())


def test_deeply_nested_versions_produce_linear_number_of_intervals(spark):
    midpoint = date(2018, 1, 1)
    nested_versions = [
        (1, midpoint - timedelta(n), midpoint + timedelta(n), n) for n in range(5000)
    ]
    intervals = (
        resolve_overlaps(make_df(spark, VERSIONS, nested_versions), "k", ["v"])
        .orderBy(START)
        .collect()
    )

    assert [interval.v for interval in intervals] == [
        abs(n) for n in range(-4999, 5000)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(cramped, how):
    skewed_df = numbers(
        cramped, "k x", [(1, 0)] * 200 + [(None, 0)] * 50 + [(k, k) for k in range(10)]
    )
    lookup_df = numbers(cramped, "k y", [(1, 10), (1, 11), (2, 20), (None, 0), (99, 0)])

    assert_same_rows(
        collect_rows(join_lookup(skewed_df, lookup_df, ["k"], how)),
        collect_rows(skewed_df.join(lookup_df, "k", how)),
    )


def test_skew_join_distributes_duplicate_rows_across_partitions(cramped):
    duplicates_df = numbers(cramped, "k", [(1,)] * 400).repartition(16)
    joined_df = join_lookup(duplicates_df, numbers(cramped, "k y", [(1, 10)]), ["k"])

    assert (
        max(Counter(collect_rows(joined_df.select(F.spark_partition_id()))).values())
        <= 200
    )


def test_running_sum_handles_split_hot_keys_and_many_tied_rows(cramped):
    rng = Random(0)
    rows = [(1, 50, 1)] * 150 + [
        (rng.choice([1, 1, 2, n]), rng.randrange(99), n % 7 - 3) for n in range(200)
    ]
    df = numbers(cramped, "k t x", rng.sample(rows, len(rows))).repartition(8)
    result_df = with_running_sum(df, HotKeys(df, ["k"]), ["t"], F.col("x"), "bigint")

    def compute_running_sum(key: int, time: int) -> int:
        return sum(x for k, t, x in rows if k == key and t <= time)

    assert_same_rows(
        collect_rows(result_df),
        [
            (k, t, x, compute_running_sum(k, t), compute_running_sum(k, 99))
            for k, t, x in rows
        ],
    )


def test_with_next_handles_split_hot_keys(cramped):
    rows = [(1 if t % 3 else t % 12, t) for t in range(150)]
    df = numbers(cramped, "k t", rows)
    result_df = with_next(df, HotKeys(df, ["k"]), "t", ["t"]).select("k", "t", "next.t")

    expected = [
        (k, t, min((u for j, u in rows if j == k and u > t), default=None))
        for k, t in rows
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_connected_components_on_long_chain_and_star(spark):
    chain_edges = [(n, n + 1) for n in range(400)]
    star_edges = [(-1, -n) for n in range(2, 60)]
    labels_df = graph.connected_components(
        numbers(spark, "src dst", chain_edges + star_edges)
    )

    component_stats_df = (
        labels_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert_same_rows(collect_rows(component_stats_df), [(0, 400, 401), (-59, -1, 59)])


def test_pagerank_matches_reference_power_iteration(cramped):
    edges = (
        [(0, n, n) for n in range(1, 40)]
        + [(n, 0, 1) for n in range(1, 9)]
        + [(1, 2, 5), (2, 2, 9), (77, 77, 1)]
    )
    scores = dict.fromkeys([*range(40), 77], 1 / 41)
    out_weights = Counter()
    for src, dst, weight in edges:
        out_weights[src] += weight * (src != dst)
    for _ in range(6):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = {
            n: sum(scores[s] * w / out_weights[s] for s, d, w in edges if s != d == n)
            for n in scores
        }
        scores = {
            node: 0.15 / 41 + 0.85 * (contributions[node] + dangling_mass / 41)
            for node in scores
        }

    ranks_df = graph.pagerank(
        numbers(cramped, "src dst weight", edges), iterations=6, damping=0.85
    )
    assert_same_rows(collect_rows(ranks_df), list(scores.items()))


def test_earliest_arrival_and_fewest_hops_may_take_different_paths(spark):
    edges_df = numbers(
        spark,
        "src dst day",
        [(1, 4, 9), (1, 2, 1), (2, 3, 1), (3, 4, 2), (4, 5, 3), (5, 6, 2), (5, 1, 5)],
    )
    arrivals_df = graph.earliest_arrivals(
        edges_df, numbers(spark, "node day hops", [(1, 1, 1)])
    )

    assert_same_rows(
        collect_rows(arrivals_df),
        [(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 2, 2), (5, 3, 5)],
    )


def test_earliest_arrivals_keeps_staged_row_count_near_total_frontier_size(
    spark, monkeypatch
):
    hub_edges = [(0, leaf, 50) for leaf in range(100, 1600)]
    chain_edges = [(node, node + 1, node) for node in range(12)] + [
        (12, 100, 20),
        (100, 99, 30),
    ]
    staged_counts = []
    original_stage = graph.stage
    test_thread_id = get_ident()

    def stage_and_count(df):
        staged_df = original_stage(df)
        if get_ident() == test_thread_id and "hops" in df.columns:
            staged_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(graph, "stage", stage_and_count)
    edges_df = numbers(spark, "src dst day", hub_edges + chain_edges)
    arrivals_df = graph.earliest_arrivals(
        edges_df, numbers(spark, "node day hops", [(0, 0, 0)])
    )

    expected = [
        (0, 0, 0),
        (100, 20, 1),
        (99, 30, 14),
        *((node, node - 1, node) for node in range(1, 13)),
    ]
    assert_same_rows(
        collect_rows(arrivals_df),
        expected + [(leaf, 50, 1) for leaf in range(101, 1600)],
    )
    assert sum(staged_counts) < 1600


def test_long_strings_count_against_broadcast_limit(spark):
    assert (
        estimate_lookup_size(
            spark.sql("SELECT repeat('x', 6400) AS step UNION ALL SELECT NULL")
        )
        == 102
    )


def test_directed_triangles_around_hub_are_found_exactly_once(cramped):
    rng = Random(0)
    pairs = {
        pair for pair in permutations(range(24), 2) if 0 in pair or rng.random() < 0.15
    }
    edges_df = numbers(
        cramped,
        "day src dst weight",
        [(1, a, b, 100 * a + b) for a, b in pairs] + [(2, 1, 2, 0)],
    )
    triangles = [
        row.ring for row in graph.directed_triangles(edges_df, "day").collect()
    ]

    expected = {
        frozenset({(a, 100 * a + b), (b, 100 * b + c), (c, 100 * c + a)})
        for a, b, c in permutations(range(24), 3)
        if {(a, b), (b, c), (c, a)} <= pairs
    }
    assert Counter(
        frozenset(map(tuple, triangle)) for triangle in triangles
    ) == Counter(expected)


def test_counts_constraint_violations(spark):
    currencies_df = make_df(
        spark, CURRENCIES, "1;2018-01-01;;8400\n1;2018-01-01\n1;2018-01-01\n;2018-01-01"
    )
    violations_df = (
        constraint_violations(currencies_df, CURRENCIES)
        .filter("rows_broken > 0")
        .drop("table_name")
    )

    assert_same_rows(
        collect_rows(violations_df),
        [
            ("not_null", "currency_rk", 1),
            ("max_length", "currency_code", 1),
            ("unique", ", ".join(CURRENCIES.key), 2),
        ],
    )
