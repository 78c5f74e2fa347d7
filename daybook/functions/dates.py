"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions import ColumnOrName, as_column


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def as_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def explode_date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive, or no rows if the range is reversed."""
    return F.explode(F.when(as_column(start) <= as_column(end), F.sequence(start, end)))


def explode_dates(days: Iterable[date]) -> Column:
    """Generate one row per distinct date in ``days``."""
    return F.expr(f"explode(CAST(array({_date_literals(days)}) AS array<date>))")


def is_in_dates(column: str, days: Iterable[date]) -> Column:
    """Check whether a date column's value is in ``days``."""
    literals = _date_literals(days)
    return F.expr(f"{column} IN ({literals})") if literals else F.lit(False)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, both timestamps without time zone."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def utc_now() -> Column:
    """Return the query start time in UTC."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())


def _date_literals(days: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day}'" for day in sorted(set(days)))
