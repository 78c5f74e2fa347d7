"""Exact decimal arithmetic for money, so that sums are independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions import ColumnOrName, as_column
from daybook.schemas import MONEY, RATE


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to ``MONEY``, rounding half away from zero to 8 decimal places."""
    return as_column(amount).cast(MONEY)


def coalesce_zero(amount: ColumnOrName) -> Column:
    return F.coalesce(amount, F.lit(0))


def total(amount_sql: str, alias: str, where: str | None = None) -> Column:
    """Sum an SQL expression, optionally filtered by ``where``. Return 0 for empty or all-null input."""
    sum_sql = (
        f"sum({amount_sql})"
        if where is None
        else f"sum({amount_sql}) FILTER (WHERE {where})"
    )
    return F.expr(f"CAST(coalesce({sum_sql}, 0) AS {MONEY}) AS {alias}")


def totals(*columns: str) -> list[Column]:
    """Sum each column, keeping its name as the alias."""
    return [total(column, column) for column in columns]


def applied_rate(rate: ColumnOrName) -> Column:
    """Return the exchange rate used for conversion, defaulting to 1 if null."""
    return F.coalesce(rate, F.lit(1).cast(RATE))


def apply_rate(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Multiply an amount by a rate and round once. Return null if either input is null.

    The amount is cast to ``MONEY`` first, because Spark silently reduces the scale of a product
    whose precision could exceed 38 digits.
    """
    return to_money(to_money(amount) * as_column(rate))


def needs_conversion(rate: ColumnOrName = "rate") -> Column:
    """Check whether the rate differs from 1. Most accounts are in roubles and can skip conversion."""
    return as_column(rate) != F.lit(1).cast(RATE)


def to_roubles(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Convert an amount to roubles. If the rate is null, assume it is already in roubles."""
    return F.when(needs_conversion(rate), apply_rate(amount, rate)).otherwise(
        to_money(amount)
    )
