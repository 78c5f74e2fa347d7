"""Forecast daily posting leg counts per ledger account."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.accounts import ledger_prefix
from daybook.operators.intervals import latest
from daybook.periods import Period
from daybook.plans.legs import legs
from daybook.plans.turnover import ACCOUNT_DAY_KEY
from daybook.storage.scratch import checkpoint

_FRIDAY = 4


def forecast_legs(
    postings: DataFrame, accounts: DataFrame, train_period: Period, horizon: Period
) -> DataFrame:
    """Return forecast and actual leg counts per ledger account for each day in ``horizon``.

    A single ledger account's daily counts are too noisy to estimate seasonality, so it is learned
    from bank-wide totals. That forecast is then allocated to ledger accounts by historical share.
    """
    daily_counts = checkpoint(
        legs(
            postings.filter(
                train_period.holds("oper_date") | horizon.holds("oper_date")
            )
        )
        .groupBy(*ACCOUNT_DAY_KEY)
        .count()
        .join(latest(accounts, ["account_rk"], ["account_number"]), "account_rk")
        .groupBy(ledger_prefix().alias("ledger_account"), "on_date")
        .agg(F.sum("count").alias("legs"))
    )
    history = daily_counts.filter(train_period.holds("on_date"))
    # Collects at most one row per training day to the driver.
    totals = dict.fromkeys(train_period.days, 0) | dict(
        history.groupBy("on_date").sum("legs").collect()
    )
    daily_factors = [
        F.struct(
            F.lit(day),
            F.lit(forecast_volume(totals, day) / max(sum(totals.values()), 1)),
        )
        for day in horizon.days
    ]
    return (
        history.groupBy("ledger_account")
        .agg(F.sum("legs").alias("past_legs"))
        .select("*", F.inline(F.array(*daily_factors)).alias("on_date", "factor"))
        .join(daily_counts, ["ledger_account", "on_date"], "left")
        .selectExpr(
            "ledger_account",
            "on_date",
            "past_legs * factor AS forecast_legs",
            "coalesce(legs, 0) AS actual_legs",
        )
    )


def forecast_volume(history: Mapping[date, int], day: date) -> float:
    """Return the weekday's median volume, scaled by the historical uplift on a month's last business day.

    Medians keep holidays from biasing the forecast downwards.
    """

    def baseline(target_day: date) -> float:
        weekday_volumes = [
            volume
            for dt, volume in history.items()
            if dt.weekday() == target_day.weekday()
        ]
        return median(weekday_volumes or history.values())

    uplifts = [
        volume / baseline(dt)
        for dt, volume in history.items()
        if _is_last_business_day(dt) and baseline(dt)
    ]
    return baseline(day) * (
        median(uplifts) if uplifts and _is_last_business_day(day) else 1.0
    )


def _is_last_business_day(day: date) -> bool:
    """Return whether ``day`` is the last business day (Monday to Friday) of its month."""
    next_business_day = day + timedelta(days=3 if day.weekday() == _FRIDAY else 1)
    return day.weekday() <= _FRIDAY and next_business_day.month != day.month
