"""Ordered window functions that handle skewed keys.

A window sends all rows of a key to one task, so only non-skewed keys use a plain window. Hot keys
are range-partitioned into slices that are windowed independently and then combined using one
summary row per slice. Key and order columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.skew import HotKeys, join_lookup
from daybook.storage.scratch import checkpoint


def with_running_sum(
    df: DataFrame, hot_keys: HotKeys, order: Sequence[str], value: Column, sum_type: str
) -> DataFrame:
    """Add ``running_sum`` and ``whole_sum`` of a non-null value, partitioned by ``hot_keys.keys``.

    Rows that tie in ``order`` share one running sum, which includes them all.
    """
    keys = hot_keys.keys

    def apply_window(subset: DataFrame, *slice_column: str) -> DataFrame:
        running_window = Window.partitionBy(*keys, *slice_column).orderBy(*order)
        total_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        frames = {"running_sum": running_window, "whole_sum": total_window}
        return subset.withColumns(
            {
                name: F.sum(value).over(frame).cast(sum_type)
                for name, frame in frames.items()
            }
        )

    if not hot_keys:
        return apply_window(df)

    non_skewed, skewed = hot_keys.split(df)
    skewed = checkpoint(
        apply_window(_with_range_partition_id(skewed, [*keys, *order]), "_slice")
    )
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slices = checkpoint(
        skewed.groupBy(*keys, "_slice")
        .agg(
            F.max("whole_sum").alias("_sum"),
            F.min(F.struct(*order, "running_sum")).alias("_first"),
        )
        .withColumn(
            "_before",
            F.coalesce(F.sum("_sum").over(preceding_window), F.lit(0)).cast(sum_type),
        )
        .withColumn("_whole", F.sum("_sum").over(key_window).cast(sum_type))
    )
    # Tied rows may span several slices. The last slice that starts with the tied value has the full sum.
    ties = slices.groupBy(*keys, *(f"_first.{name}" for name in order)).agg(
        F.expr("max_by(_before + _first.running_sum, _slice) AS _tied")
    )
    size = slices.count()
    joined = join_lookup(skewed, slices, [*keys, "_slice"], size=size)
    joined = join_lookup(joined, ties, [*keys, *order], size=size).selectExpr(
        *df.columns,
        f"CAST(coalesce(_tied, _before + running_sum) AS {sum_type}) AS running_sum",
        "_whole AS whole_sum",
    )
    return apply_window(non_skewed).unionByName(joined)


def with_next(
    df: DataFrame, hot_keys: HotKeys, order: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``next``, a struct of ``columns`` from the key's next row. ``order`` must be unique per key."""
    keys, row = hot_keys.keys, F.struct(*columns)

    def apply_window(subset: DataFrame, *slice_column: str) -> DataFrame:
        return subset.withColumn(
            "next",
            F.lead(row).over(Window.partitionBy(*keys, *slice_column).orderBy(order)),
        )

    if not hot_keys:
        return apply_window(df)

    non_skewed, skewed = hot_keys.split(df)
    skewed = checkpoint(
        apply_window(_with_range_partition_id(skewed, [*keys, order]), "_slice")
    )
    next_slice_first = F.lead("_first").over(
        Window.partitionBy(*keys).orderBy("_slice")
    )
    slices = (
        skewed.groupBy(*keys, "_slice")
        .agg(F.min_by(row, order).alias("_first"))
        .select(*keys, "_slice", next_slice_first.alias("_after"))
    )
    joined = join_lookup(skewed, slices, [*keys, "_slice"]).selectExpr(
        *df.columns, "coalesce(next, _after) AS next"
    )
    return apply_window(non_skewed).unionByName(joined)


def _with_range_partition_id(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Range-partition the rows and add the partition ID as ``_slice``, splitting even large groups of ties.

    Spark recomputes the range bounds in every job, so checkpoint the result before reusing it.
    """
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *sort_columns, "_origin"
    )
    return partitioned.withColumn("_slice", F.spark_partition_id()).drop("_origin")
