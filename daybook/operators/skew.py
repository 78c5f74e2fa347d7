"""Skew-aware joins that stay parallel when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.settings import BROADCAST_ROWS, HOT_KEY_ROWS
from daybook.storage.scratch import checkpoint

# Caps the broadcast list of hot keys. Any key beyond the cap holds less than a
# ten-thousandth of the rows and is joined without salting, with the same result.
MAX_HOT_KEYS = 10_000

# Approximate number of rows sampled per salt bucket to estimate key sizes. The estimate only
# affects how work is partitioned; all rows are processed either way.
_SAMPLES_PER_SPLIT = 200

# Bytes of string or binary data that count as one row when estimating a lookup's size.
_ROW_BYTES = 64

# Maximum number of keys pushed down to a scan as a filter.
MAX_PUSHED_KEYS = 1000


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on same-named keys and an optional extra condition, keeping the left key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    condition = F.expr(
        " AND ".join(
            f"{key} {equality_op} {right_key}" for key, right_key in right_keys.items()
        )
    )
    if where is not None:
        condition &= where
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table and its join options. The table has few rows per key and at most ``size`` in total."""

    table: DataFrame
    size: int
    how: str = "left"
    where: Column | None = None
    nulls_match: bool = False

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= BROADCAST_ROWS.of(self.table.sparkSession)


class HotKeys:
    """The keys that have too many rows for one task. They are detected once, on first use."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._rows = rows
        self.keys = list(keys)

    def __bool__(self) -> bool:
        return self._pieces is not None

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the rows into those with non-skewed keys and those with hot keys."""
        return self._match(rows, "left_anti"), self._match(rows, "left_semi")

    def join(self, rows: DataFrame, *lookups: Lookup) -> DataFrame:
        """Broadcast the lookups that are small enough, and join the others with ``shuffle_join``."""
        for small in (lookup for lookup in lookups if lookup.fits_broadcast):
            rows = join_on(
                rows,
                F.broadcast(small.table),
                self.keys,
                small.how,
                small.where,
                small.nulls_match,
            )
        large_lookups = [lookup for lookup in lookups if not lookup.fits_broadcast]
        return self.shuffle_join(rows, *large_lookups) if large_lookups else rows

    def shuffle_join(self, rows: DataFrame, *lookups: Lookup) -> DataFrame:
        """Salt the hot keys, replicate their lookup rows to every salt bucket, and shuffle the rows once.

        A row's salt is derived from its input partition ID, not from its values or position.
        This spreads exact duplicates too, and keeps the salt deterministic when a task is retried.
        """
        keys = self.keys
        if self:
            keys = [*keys, "_piece"]
            rows = self._with_piece(
                rows, "pmod(spark_partition_id(), coalesce(_pieces, 1))"
            )
        for lookup in lookups:
            table = lookup.table
            if self:
                table = self._with_piece(
                    table, "explode(sequence(0, coalesce(_pieces, 1) - 1))"
                )
            rows = join_on(
                rows, table, keys, lookup.how, lookup.where, lookup.nulls_match
            )
        return rows.drop("_piece")

    def _with_piece(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        return (
            self._match(rows, "left")
            .withColumn("_piece", F.expr(salt_expr))
            .drop("_pieces")
        )

    def _match(self, rows: DataFrame, how: str) -> DataFrame:
        return join_on(
            rows, F.broadcast(self._pieces), self.keys, how, nulls_match=True
        )

    @cached_property
    def _pieces(self) -> DataFrame | None:
        threshold = HOT_KEY_ROWS.of(self._rows.sparkSession)
        samples_per_bucket = min(_SAMPLES_PER_SPLIT, threshold)
        bucket_counts = checkpoint(
            self._rows.select(*self.keys)
            .sample(samples_per_bucket / threshold, seed=0)
            .groupBy(*self.keys)
            .agg(F.ceil(F.count("*") / samples_per_bucket).alias("_pieces"))
            .filter("_pieces > 1")
            .orderBy(F.desc("_pieces"))
            .limit(MAX_HOT_KEYS)
        )
        return None if bucket_counts.isEmpty() else bucket_counts


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    size: int | None = None,
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup table with few rows per key.

    A small enough table is broadcast to avoid a shuffle. A larger one is joined with the hot
    keys salted. The table's size is estimated unless ``size`` gives an upper bound.
    """
    size = estimate_lookup_size(table) if size is None else size
    return HotKeys(rows, keys).join(rows, Lookup(table, size, how, where, nulls_match))


def estimate_lookup_size(table: DataFrame) -> int:
    """Return the row count plus string and binary bytes in row equivalents, so a size limit also bounds bytes."""
    byte_sums = [
        F.sum(F.octet_length(name))
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    rows, *byte_counts = table.agg(F.count("*"), *byte_sums).first()
    return rows + sum(filter(None, byte_counts)) // _ROW_BYTES


class SemiJoinFilter:
    """Filters large tables to the keys found in an integer column of a smaller one.

    A small key set is pushed down to the scan, which skips most of a table sorted by that key.
    Larger key sets use a semi join.
    """

    def __init__(self, rows: DataFrame, column: str) -> None:
        self._keys = rows.select(column)
        self._few = [key for (key,) in self._keys.take(MAX_PUSHED_KEYS + 1)]
        self.size = (
            len(self._few) if len(self._few) <= MAX_PUSHED_KEYS else rows.count()
        )

    def __call__(self, table: DataFrame) -> DataFrame:
        if self.size > MAX_PUSHED_KEYS:
            return join_lookup(
                table,
                self._keys.distinct(),
                self._keys.columns,
                "left_semi",
                size=self.size,
            )
        return self.pushed_into(table)

    def pushed_into(self, table: DataFrame) -> DataFrame:
        """Apply only the pushdown filter, if any, to a table that will be joined on the keys anyway."""
        in_list = ", ".join(f"{key}L" for key in sorted(set(self._few))) or "NULL"
        return (
            table
            if self.size > MAX_PUSHED_KEYS
            else table.filter(f"{self._keys.columns[0]} IN ({in_list})")
        )
