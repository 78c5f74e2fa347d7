"""Foreign-currency reports: exchange rate coverage, default-rate exposure, revaluation and positions."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.accounts import ACTIVE, PASSIVE, has_known_type, is_rouble
from daybook.functions.dates import explode_date_range, explode_dates
from daybook.functions.money import applied_rate, apply_rate, to_money, total, totals
from daybook.ledger import Ledger
from daybook.operators.intervals import holds, latest
from daybook.periods import Period
from daybook.plans.balances import daily_balances
from daybook.plans.legs import with_account_version
from daybook.plans.marts import Marts
from daybook.plans.rates import (
    RATE_KEY,
    RateOverlapPolicy,
    daily_rates,
    last_known_rates,
)
from daybook.plans.turnover import ACCOUNT_DAY_KEY, daily_sums, valued


def rate_calendar(ledger: Ledger, period: Period) -> DataFrame:
    """Return the number of valid rates, the applied rate and the last known rate per currency and day."""
    currencies = (
        ledger.currencies.select("currency_rk")
        .union(ledger.rates.select("currency_rk"))
        .distinct()
    )
    rate_matches = (
        daily_rates(ledger.rates, period, RateOverlapPolicy.REPEAT)
        .groupBy(*RATE_KEY)
        .agg(F.count("*").alias("matches"), F.max_by("rate", "rate_date").alias("rate"))
    )
    return (
        currencies.withColumn(
            "on_date", explode_date_range(F.lit(period.first), F.lit(period.last))
        )
        .join(rate_matches, RATE_KEY, "left")
        .join(last_known_rates(ledger.rates, period), RATE_KEY, "left")
        .select(
            "on_date",
            "currency_rk",
            F.expr("coalesce(matches, 0) AS matching_rates"),
            applied_rate("rate").alias("applied_rate"),
            "last_known_rate",
            "last_known_date",
        )
    )


def default_rate_exposure(ledger: Ledger, period: Period) -> DataFrame:
    """Return foreign-currency turnover booked at the default rate of 1, with the cause and estimated rouble value."""
    daily_totals = daily_sums(ledger.postings.filter(period.holds("oper_date")))
    default_rate_turnover = (
        valued(daily_totals, ledger, period)
        .filter("rate IS NULL")
        .select(
            *ACCOUNT_DAY_KEY,
            F.when(F.isnull("currency_rk"), "no_currency")
            .when(F.isnull("rate_date"), "no_rate")
            .otherwise("null_rate")
            .alias("cause"),
            to_money(F.col("debet_amount") + F.col("credit_amount")).alias(
                "booked_rub"
            ),
        )
    )
    return (
        with_account_version(
            default_rate_turnover,
            ledger.accounts,
            ["currency_rk", "currency_code"],
            period,
            "inner",
        )
        .filter(~is_rouble())
        .join(last_known_rates(ledger.rates, period), RATE_KEY, "left")
        .withColumn("estimated_rub", apply_rate("booked_rub", "last_known_rate"))
        .select(
            *ACCOUNT_DAY_KEY,
            "currency_rk",
            "cause",
            "last_known_rate",
            "booked_rub",
            "estimated_rub",
        )
    )


def revaluation(marts: Marts, rates: DataFrame, days: Collection[date]) -> DataFrame:
    """Compare booked rouble balances of foreign-currency accounts with their value at each day's last known rate."""
    candidate_accounts = marts.accounts.join(
        marts.accounts.filter(~is_rouble()), "account_rk", "left_semi"
    )
    valid_versions = candidate_accounts.withColumn(
        "on_date", explode_dates(days)
    ).filter(holds("on_date"))
    foreign_versions = latest(
        valid_versions, ACCOUNT_DAY_KEY, ["currency_rk", "currency_code"]
    ).filter(~is_rouble())
    revalued_balance = apply_rate("balance_out", "last_known_rate")
    return (
        replace(marts, accounts=candidate_accounts)
        .balances(days)
        .join(foreign_versions, ACCOUNT_DAY_KEY)
        .join(last_known_rates(rates, Period.spanning(days)), RATE_KEY, "left")
        .select(
            *ACCOUNT_DAY_KEY,
            "currency_rk",
            "balance_out",
            "balance_out_rub",
            F.col("last_known_rate").alias("rate"),
            revalued_balance.alias("revalued_rub"),
            to_money(revalued_balance - F.col("balance_out_rub")).alias(
                "difference_rub"
            ),
        )
    )


def position(marts: Marts) -> DataFrame:
    """Compute the daily net position (assets minus liabilities) per currency and its day-over-day change."""
    spans = (
        marts.spans("currency_rk")
        .groupBy("currency_rk", "first_day", "last_day")
        .agg(
            total("balance_out", "assets", where=f"char_type = '{ACTIVE}'"),
            total("balance_out", "liabilities", where=f"char_type = '{PASSIVE}'"),
            F.count_if(~has_known_type()).alias("untyped"),
        )
    )
    previous_day_window = (
        Window.partitionBy("currency_rk")
        .orderBy(F.unix_date("on_date"))
        .rangeBetween(-1, -1)
    )
    return (
        daily_balances(spans)
        .groupBy("on_date", "currency_rk")
        .agg(
            *totals("assets", "liabilities"), F.sum("untyped").alias("untyped_accounts")
        )
        .withColumn("net_position", to_money(F.col("assets") - F.col("liabilities")))
        .withColumn(
            "day_change",
            to_money(
                F.col("net_position") - F.max("net_position").over(previous_day_window)
            ),
        )
        .select(
            "on_date",
            "currency_rk",
            "assets",
            "liabilities",
            "net_position",
            "day_change",
            "untyped_accounts",
        )
    )
