"""Set-based upserts: new keys are inserted, existing keys are updated, and nothing is deleted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.skew import Lookup, join_lookup
from daybook.schemas import TableSpec
from daybook.storage.scratch import checkpoint

# Array column listing the columns that a change sets. A null in a listed column overwrites the
# stored value, while unlisted columns are left unchanged.
SUPPLIED = "supplied"


def upsert_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert whole rows into ``target``. ``updates`` must have one row per key."""
    updates = checkpoint(updates)
    return join_lookup(target, updates.select(*keys), keys, "left_anti").unionByName(
        updates
    )


def compact_changes(
    changes: DataFrame, spec: TableSpec, order: Sequence[str]
) -> DataFrame:
    """Compact changes into one row per key, as if they were applied sequentially in ``order``.

    Each value column becomes a struct wrapping the last value supplied, or null if no change
    supplied one. ``change_count`` counts the key's changes and ``last_position`` identifies the latest.
    """
    position = f"struct({', '.join(order)})"

    def get_last_supplied(name: str) -> Column:
        supplied_position = (
            f"IF(array_contains({SUPPLIED}, '{name}'), {position}, NULL)"
        )
        return F.expr(f"max_by(struct({name} AS value), {supplied_position}) AS {name}")

    return changes.groupBy(*spec.key).agg(
        F.expr("count(*) AS change_count"),
        F.expr(f"max({position}) AS last_position"),
        *map(get_last_supplied, spec.value_columns),
    )


def upsert_columns(
    target: DataFrame, compacted: DataFrame, spec: TableSpec
) -> DataFrame:
    """Apply the column-level changes from ``compact_changes`` to ``target``.

    If the changed keys are few enough to broadcast, unmatched target rows are not shuffled.
    """

    def apply_changes(df: DataFrame) -> DataFrame:
        new_values = (f"new_{name} AS {name}" for name in spec.value_columns)
        return spec.conform(
            _join_old_and_new_values(df, compacted, spec, "full").selectExpr(
                *spec.key, *new_values
            )
        )

    compacted = checkpoint(compacted)
    changed_keys = Lookup(compacted.select(*spec.key), compacted.count())
    if not changed_keys.fits_broadcast:
        return apply_changes(target)
    matched, unmatched = (
        join_lookup(target, changed_keys.table, spec.key, how, size=changed_keys.size)
        for how in ("left_semi", "left_anti")
    )
    return apply_changes(matched).unionByName(unmatched)


def change_feed(target: DataFrame, compacted: DataFrame, spec: TableSpec) -> DataFrame:
    """Classify each upserted key as ``insert``, ``update`` or ``same``.

    The values before and after are in ``old_`` and ``new_`` columns.
    """
    is_unchanged = " AND ".join(
        f"old_{name} <=> new_{name}" for name in spec.value_columns
    )
    change_type = f"CASE WHEN was_stored IS NULL THEN 'insert' WHEN {is_unchanged} THEN 'same' ELSE 'update' END"
    return _join_old_and_new_values(target, compacted, spec, "left").selectExpr(
        *spec.key,
        f"{change_type} AS change",
        *(
            f"{prefix}_{name}"
            for name in spec.value_columns
            for prefix in ("old", "new")
        ),
        "change_count",
        "last_position",
    )


def _join_old_and_new_values(
    target: DataFrame, compacted: DataFrame, spec: TableSpec, how: str
) -> DataFrame:
    old_rows = target.selectExpr(
        *spec.key,
        "true AS was_stored",
        *(f"{name} AS old_{name}" for name in spec.value_columns),
    )
    new_values = (
        f"IF({name} IS NULL, old_{name}, {name}.value) AS new_{name}"
        for name in spec.value_columns
    )
    return compacted.join(old_rows, list(spec.key), how).selectExpr("*", *new_values)
