"""Resolve the exchange rate that applies to an account on a given date."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.money import applied_rate
from daybook.operators.intervals import END, START, latest, explode_to_days
from daybook.periods import Period

RATE_KEY = ["currency_rk", "on_date"]


class RateOverlapPolicy(Enum):
    """How to handle multiple rates that are valid for the same currency and date."""

    LATEST = "latest"
    """Keep only the rate with the latest start date, producing one row per account and date."""

    REPEAT = "repeat"
    """Keep all valid rates, producing one row per account, date and rate."""


def daily_rates(
    rates: DataFrame,
    period: Period,
    overlap_policy: RateOverlapPolicy = RateOverlapPolicy.LATEST,
) -> DataFrame:
    """Return ``rate`` and its start date, ``rate_date``, for each currency and day covered by a rate row.

    Exploding the intervals into daily rows turns a range join into an equi-join.
    """
    exploded = explode_to_days(rates, period).selectExpr(
        *RATE_KEY, "reduced_cource AS rate", f"{START} AS rate_date"
    )
    return (
        exploded
        if overlap_policy is RateOverlapPolicy.REPEAT
        else latest(exploded, RATE_KEY, ["rate", "rate_date"], by="rate_date")
    )


def changed_rates(
    old_rates: DataFrame, new_rates: DataFrame, period: Period
) -> DataFrame:
    """Return the (currency, date) pairs whose applied rate differs between two rate tables.

    Each row has ``old_rate``, ``new_rate`` and the ``rate_date`` of the record that caused the
    change, which is always the later start date of the old and new effective rates.
    """
    old_daily = daily_rates(old_rates, period).selectExpr(
        *RATE_KEY, "struct(rate, rate_date) AS old"
    )
    new_daily = daily_rates(new_rates, period).selectExpr(
        *RATE_KEY, "struct(rate, rate_date) AS new"
    )
    return (
        old_daily.join(new_daily, RATE_KEY, "full")
        .select(
            *RATE_KEY,
            applied_rate("old.rate").alias("old_rate"),
            applied_rate("new.rate").alias("new_rate"),
            F.greatest("old.rate_date", "new.rate_date").alias("rate_date"),
        )
        .filter("old_rate <> new_rate")
    )


def last_known_rates(rates: DataFrame, period: Period) -> DataFrame:
    """Forward-fill the latest non-null rate for each currency and day, ignoring its end date."""
    next_start = F.lead(START).over(Window.partitionBy("currency_rk").orderBy(START))
    contiguous_rates = rates.filter("reduced_cource IS NOT NULL").withColumn(
        END, F.coalesce(F.date_sub(next_start, 1), F.lit(period.last))
    )
    return explode_to_days(contiguous_rates, period).selectExpr(
        *RATE_KEY, "reduced_cource AS last_known_rate", f"{START} AS last_known_date"
    )


def account_currencies(balances: DataFrame) -> DataFrame:
    """Return the ``currency_rk`` of each account's latest balance snapshot, used to convert its turnover."""
    return latest(balances, ["account_rk"], ["currency_rk"], by="on_date")
