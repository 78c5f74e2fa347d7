"""Operators for versioned rows, each valid from its start date to its end date, inclusive.

A key has at most one version per start date, so the size of every window partition is bounded
by the date range, regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import ColumnOrName, as_column
from daybook.functions.dates import explode_date_range
from daybook.periods import Period

START = "data_actual_date"
END = "data_actual_end_date"


def holds(
    day: date | ColumnOrName,
    start: str = START,
    end: str = END,
    open_ended: bool = False,
) -> Column:
    """Return whether a version is valid on ``day``. A null end date never matches unless ``open_ended``."""
    day = F.lit(day) if isinstance(day, date) else as_column(day)
    return day.between(F.col(start), F.coalesce(end, day) if open_ended else F.col(end))


def overlaps(period: Period) -> Column:
    """Return whether a version starts on or before the period's end and ends on or after its start."""
    return (F.col(START) <= period.last) & (F.col(END) >= period.first)


def filter_valid_versions(
    versions: DataFrame, period: Period | None = None
) -> DataFrame:
    """Keep versions that are valid on at least one day, within ``period`` if given."""
    valid = versions.filter(f"{START} <= {END}")
    return valid if period is None else valid.filter(overlaps(period))


def latest(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], by: ColumnOrName = START
) -> DataFrame:
    """Return ``columns`` from the row with the greatest ``by`` value for each key."""
    return df.groupBy(*keys).agg(*(F.max_by(name, by).alias(name) for name in columns))


def explode_to_days(versions: DataFrame, period: Period) -> DataFrame:
    """Explode each version into one ``on_date`` row per day of the period on which it is valid."""
    first = F.greatest(START, F.lit(period.first))
    last = F.least(END, F.lit(period.last))
    return filter_valid_versions(versions, period).withColumn(
        "on_date", explode_date_range(first, last)
    )


def find_superseded_intervals(
    versions: DataFrame, key: str, period: Period
) -> DataFrame:
    """Find each contiguous range of the period in which a version is superseded by one later-starting version.

    Returns the key, the version's start and end dates, ``used_actual_date``, ``first_day`` and ``last_day``.
    """
    key_window = Window.partitionBy(key)
    overlapping = (
        filter_valid_versions(versions, period)
        .select(
            key,
            START,
            END,
            (F.lead(START).over(key_window.orderBy(START)) <= F.col(END)).alias(
                "is_hidden"
            ),
        )
        .withColumn("has_overlaps", F.max("is_hidden").over(key_window))
        .filter("has_overlaps")
    )
    # Only the few keys with overlaps are exploded to daily rows, and all windows share one shuffle.
    grain = [key, START, END, "used_actual_date"]
    return (
        explode_to_days(overlapping, period)
        .withColumn(
            "used_actual_date", F.max(START).over(Window.partitionBy(key, "on_date"))
        )
        .filter(f"{START} < used_actual_date")
        .withColumn(
            "run",
            F.date_sub(
                "on_date",
                F.row_number().over(Window.partitionBy(*grain).orderBy("on_date")),
            ),
        )
        .groupBy(*grain, "run")
        .agg(F.min("on_date").alias("first_day"), F.max("on_date").alias("last_day"))
        .drop("run")
    )


def resolve_overlaps(
    versions: DataFrame, key: str, columns: Sequence[str], period: Period | None = None
) -> DataFrame:
    """Split versions into non-overlapping intervals, using the latest-starting version for each day.

    An older version resumes when a newer one ends first. The output has fewer than twice as many
    rows as the input, regardless of interval length. Intervals are clipped to ``period`` if given.
    """
    day_window = Window.partitionBy(key).orderBy("day")
    pieces = (
        _winners_at_boundaries(
            filter_valid_versions(versions, period), key, F.struct(START, *columns)
        )
        .select(
            key,
            "day",
            "version",
            F.date_sub(F.lead("day").over(day_window), 1).alias(END),
        )
        .filter("version IS NOT NULL")
        .selectExpr(
            key,
            f"day AS {START}",
            END,
            *(f"version.{name} AS {name}" for name in columns),
        )
    )
    if period is None:
        return pieces
    clipped_bounds = {
        START: F.greatest(START, F.lit(period.first)),
        END: F.least(END, F.lit(period.last)),
    }
    return filter_valid_versions(pieces.withColumns(clipped_bounds))


def _winners_at_boundaries(versions: DataFrame, key: str, version: Column) -> DataFrame:
    """Return the effective ``version`` on each boundary ``day``: a start date or the day after an end date.

    Comparing every boundary with every version would be quadratic. Instead, number the days and
    recursively bisect the date range. At exactly one ``level`` a version starts in the left half
    of a block and stops in the right half, so within each half it covers all days between its
    own boundary and the block's midpoint. A running maximum towards the midpoint finds the
    latest covering version per level, and a key has at most about twenty levels.
    """
    day_number = "(unix_date({}) + 2147483648)".format
    level = f"length(bin({day_number('start')} ^ {day_number('stop')})) - 1"
    boundaries = (
        versions.select(
            key,
            version.alias("version"),
            F.col(START).alias("start"),
            F.date_add(END, 1).alias("stop"),
        )
        .withColumn("own_level", F.expr(level))
        .withColumn("levels", F.collect_set("own_level").over(Window.partitionBy(key)))
        .selectExpr("*", "explode(array(start, stop)) AS day")
        .selectExpr("*", "explode(levels) AS level")
        .selectExpr("*", f"shiftright({day_number('day')}, level) AS half")
    )
    outer_days_window = (
        Window.partitionBy(key, "level", "half")
        .orderBy(F.expr("IF(half & 1 = 0, unix_date(day), -unix_date(day))"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    covering_version = F.max(F.expr("IF(level = own_level, version, NULL)")).over(
        outer_days_window
    )
    return (
        boundaries.withColumn("covering", covering_version)
        .groupBy(key, "day")
        .agg(F.max(F.expr("IF(day = start, version, covering)")).alias("version"))
    )


def with_run_start(
    pieces: DataFrame,
    key: str,
    alike: Sequence[ColumnOrName] = (),
    start: str = START,
    end: str = END,
) -> DataFrame:
    """Add ``run_start``, the first day of each run of contiguous intervals with equal ``alike`` values.

    Intervals must not overlap. Comparisons are null-safe.
    """
    window = Window.partitionBy(key).orderBy(start)
    continues_run = F.date_add(F.lag(end).over(window), 1).eqNullSafe(F.col(start))
    for value in map(as_column, alike):
        continues_run &= value.eqNullSafe(F.lag(value).over(window))
    marked = pieces.withColumn("run_start", F.when(~continues_run, F.col(start)))
    return marked.withColumn("run_start", F.max("run_start").over(window))


def merge_adjacent(
    pieces: DataFrame,
    key: str,
    columns: Sequence[str],
    start: str = START,
    end: str = END,
) -> DataFrame:
    """Merge contiguous intervals that have equal values in ``columns``."""
    return (
        with_run_start(pieces, key, columns, start, end)
        .groupBy(key, F.col("run_start").alias(start), *columns)
        .agg(F.max(end).alias(end))
        .select(key, start, end, *columns)
    )
