"""Tests for URL filtering. All URLs and rules are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daybook.llm import queries, sql
from daybook.llm.url_filter import apply_url_rules
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

EXAMPLES = {
    "https://WWW.Example.ORG/en/123?x=/es/": (
        "www.example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/en/2#/en/1": ("example.org", "/en/2", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "?x=://com/de/\n://a.org/": ("com", "/de/\n://a.org/", "com/de/", "block"),
    "://Ä..com/fr/": ("Ä..com", "/fr/", "com/fr/", "allow"),
    f"http://{'a.' * 5000}com/de/{'x' * 50_000}": (
        f"{'a.' * 5000}com",
        f"/de/{'x' * 50_000}",
        "com/de/",
        "block",
    ),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_pages_table(urls, ids=None) -> pa.Table:
    return pa.table(
        {
            "page_id": pa.array(ids or range(len(urls)), "int64"),
            "url": pa.array(urls, "string"),
        }
    )


def make_rules_df(spark, rules):
    columns = ("host", "path", "action")
    table = pa.Table.from_pylist(
        [dict(zip(columns, rule)) for rule in rules],
        pa.schema(dict.fromkeys(columns, "string")),
    )
    return spark.createDataFrame(table)


def test_sample_pages_match_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, medium_dir), medium_dir, sql.URL_VERDICTS
    )


def test_edge_case_urls(spark, tmp_path):
    pq.write_table(make_pages_table(list(EXAMPLES)), tmp_path / "pages.parquet")
    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    assert [row[1:] for row in sorted(collect_rows(verdicts_df))] == list(
        EXAMPLES.values()
    )
    assert_matches_sql(verdicts_df, tmp_path, sql.URL_VERDICTS)


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_hash_prefix_collisions_do_not_affect_results(spark, cramped, session):
    spark = spark if session == "spark" else cramped
    rng = random.Random(1)

    def generate_host_and_path(depth: int) -> tuple[str, str]:
        return ".".join(rng.choices("abc", k=rng.randint(2, depth))), "/" + "".join(
            rng.choices("xy/", k=depth)
        )

    rules = [
        (*generate_host_and_path(rng.randint(2, 4)), rng.choice(["allow", "block"]))
        for _ in range(200)
    ]
    urls = [generate_host_and_path(5) for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            (len(suffix + prefix), len(suffix), action, suffix + prefix)
            for suffix, prefix, action in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("review", None))
        expected.append((page_id, host, path, rule, verdict))
    pages = spark.createDataFrame(
        make_pages_table([f"http://{host}{path}" for host, path in urls])
    )
    assert_same_rows(
        collect_rows(
            apply_url_rules(
                pages, make_rules_df(spark, rules), "review", prefix_bytes=1
            )
        ),
        expected,
    )


def test_handles_nulls_and_duplicates_in_pages_and_rules(spark):
    pages = spark.createDataFrame(
        make_pages_table(
            ["x://a.com/1", "x://a.com/1", "x://b.com", None], [1, 1, None, None]
        )
    )
    pages = pages.withColumns(
        dict.fromkeys(["host", "rule", "digest", "verdict"], F.lit("mine"))
    )
    rules = [
        ("A.com", "/", "allow"),
        ("a.com", "/", None),
        ("b.com", None, "block"),
        ("b.co", "m", "allow"),
    ]
    verdicts_df = apply_url_rules(
        pages, make_rules_df(spark, [*rules, (None, None, "block"), ("", "", "block")])
    )
    blocked_row = (1, "a.com", "/1", "a.com/", "block")
    expected = [
        blocked_row,
        blocked_row,
        (None, "b.com", "", "b.com", "block"),
        (None, "", "", None, "allow"),
    ]
    assert_same_rows(collect_rows(verdicts_df), expected)


def test_heavily_duplicated_page_is_processed_across_multiple_tasks(cramped):
    pages = cramped.range(900, numPartitions=12)
    pages = pages.selectExpr(
        "bigint(NULL) AS page_id", "IF(id < 9, 'a', 'x://a/') AS url"
    )
    verdicts_df = apply_url_rules(
        pages, make_rules_df(cramped, [("a", "/", "block")])
    ).withColumn("task", F.spark_partition_id())
    rows = verdicts_df.collect()
    assert Counter(row.verdict for row in rows) == {"allow": 9, "block": 891}
    assert max(Counter(row.task for row in rows).values()) < 600


def test_handles_empty_pages_or_rules(spark):
    pages = spark.createDataFrame(make_pages_table(["x://a/b"]))
    assert collect_rows(apply_url_rules(pages, make_rules_df(spark, []))) == [
        (0, "a", "/b", None, "allow")
    ]
    assert (
        collect_rows(
            apply_url_rules(pages.limit(0), make_rules_df(spark, [("a", "/", "block")]))
        )
        == []
    )
