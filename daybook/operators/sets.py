"""Union DataFrames, filter for rare groups, and diff table snapshots."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import total
from daybook.operators.skew import join_lookup
from daybook.storage.scratch import checkpoint


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_candidate_groups(
    df: DataFrame, keys: Sequence[str], having: str
) -> DataFrame:
    """Prefilter rows to the rare groups that meet an aggregate condition, allowing false positives.

    Rows are grouped by a hash, which shuffles eight bytes per group instead of the full key.
    Groups whose hashes collide are aggregated together; ``having`` must therefore stay true
    when rows are added, and the caller must still apply its exact check.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    candidates = checkpoint(
        hashed.groupBy("_hash")
        .agg(F.expr(f"{having} AS found"))
        .filter("found")
        .select("_hash")
    )
    return join_lookup(hashed, candidates, ["_hash"], "left_semi").drop("_hash")


def union_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union two snapshots, flagging the source of each row with ``is_new``."""
    return union_by_name(
        [old.selectExpr("*", "false AS is_new"), new.selectExpr("*", "true AS is_new")]
    )


def find_new_rows(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows missing from ``existing``, projected to its columns. Comparison is null-safe.

    Unlike an anti join, the aggregation deduplicates rows before the shuffle.
    """
    return (
        union_snapshots(existing, df.select(*existing.columns))
        .groupBy(*existing.columns)
        .agg(F.expr("every(is_new) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows present in only one of two snapshots, with ``is_new`` indicating which."""
    return (
        union_snapshots(old, new)
        .groupBy(*old.columns)
        .agg(F.expr("any(is_new) AS is_new"), F.expr("any(NOT is_new) AS is_old"))
        .filter("is_new <> is_old")
        .drop("is_old")
    )


def changed_sums(
    snapshots: DataFrame, keys: Sequence[str], amounts: Mapping[str, str]
) -> DataFrame:
    """Return the keys that were ``added``, ``removed`` or ``changed`` between two unioned snapshots.

    ``amounts`` maps each compared column to the name of its delta (new minus old). A single
    aggregation replaces a full outer join, and null keys match each other.
    """
    deltas = [
        total(f"IF(is_new, {name}, -{name})", alias) for name, alias in amounts.items()
    ]
    has_delta = " OR ".join(f"{name} <> 0" for name in amounts.values())
    change_type = f"CASE WHEN only_new THEN 'added' WHEN only_old THEN 'removed' WHEN {has_delta} THEN 'changed' END"
    return (
        snapshots.groupBy(*keys)
        .agg(
            F.expr("every(is_new) AS only_new"),
            F.expr("every(NOT is_new) AS only_old"),
            *deltas,
        )
        .selectExpr(*keys, f"{change_type} AS change", *amounts.values())
        .filter("change IS NOT NULL")
    )
