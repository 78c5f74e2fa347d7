"""Daily debit and credit turnover of each account."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import apply_rate, to_money, to_roubles, total, totals
from daybook.ledger import Ledger
from daybook.operators.dealing import deal
from daybook.operators.sets import union_snapshots, union_by_name
from daybook.operators.skew import HotKeys
from daybook.periods import Period
from daybook.plans.legs import legs
from daybook.plans.rates import (
    RATE_KEY,
    RateOverlapPolicy,
    account_currencies,
    daily_rates,
)
from daybook.schemas import TURNOVER_MART

ACCOUNT_DAY_KEY = ["on_date", "account_rk"]
POSTING_AMOUNT_COLUMNS = ("credit_amount", "debet_amount")


def daily_sums(postings: DataFrame) -> DataFrame:
    """Sum debits and credits by account and day, in account currency.

    Both legs come from a single scan and are partially aggregated before the shuffle. The output
    has one row per account and day, so high-volume accounts cannot skew downstream stages.
    """
    return (
        legs(postings).groupBy(*ACCOUNT_DAY_KEY).agg(*totals(*POSTING_AMOUNT_COLUMNS))
    )


def daily_sums_by_account(postings: DataFrame, tasks: int) -> DataFrame:
    """Compute ``daily_sums`` partitioned by account, so that joins on account avoid a second shuffle.

    Hot accounts are pre-aggregated by day before repartitioning to limit skew.
    """
    posting_legs = legs(postings).select(*ACCOUNT_DAY_KEY, "is_debit", "amount")
    if hot_keys := HotKeys(posting_legs, ["account_rk"]):
        regular_legs, hot_legs = hot_keys.split(posting_legs)
        posting_legs = union_by_name(
            [
                regular_legs,
                hot_legs.groupBy(*ACCOUNT_DAY_KEY, "is_debit").agg(*totals("amount")),
            ]
        )
    agg_exprs = total("amount", "credit_amount", where="NOT is_debit"), total(
        "amount", "debet_amount", where="is_debit"
    )
    return (
        deal(posting_legs, ["account_rk"], tasks)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(*agg_exprs)
    )


def valued(
    daily_totals: DataFrame,
    ledger: Ledger,
    period: Period,
    overlap_policy: RateOverlapPolicy = RateOverlapPolicy.LATEST,
) -> DataFrame:
    """Add ``currency_rk``, ``rate`` and the rouble amounts to daily totals within the period."""
    with_currency = daily_totals.join(
        account_currencies(ledger.balances), "account_rk", "left"
    )
    return convert_at_daily_rates(with_currency, ledger.rates, period, overlap_policy)


def convert_at_daily_rates(
    df: DataFrame,
    rates: DataFrame,
    period: Period,
    overlap_policy: RateOverlapPolicy = RateOverlapPolicy.LATEST,
) -> DataFrame:
    """Convert debit and credit amounts to roubles, joining rates on ``currency_rk`` and ``on_date``."""
    with_rates = df.join(daily_rates(rates, period, overlap_policy), RATE_KEY, "left")
    return with_rates.withColumns(
        {f"{name}_rub": to_roubles(name, "rate") for name in POSTING_AMOUNT_COLUMNS}
    )


def rounding_adjustments(existing_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Compute the adjustments to book with ``new_rows`` so that rounding stays at account-day level.

    The mart converts the daily total, which can differ in the last decimal place from the sum of converted
    amounts. ``new_rows`` must have ``rate`` and rouble amounts; ``existing_rows`` needs only the sums.
    """
    old_totals = [
        total(name, f"old_{name}", where="NOT is_new")
        for name in POSTING_AMOUNT_COLUMNS
    ]
    new_rouble_totals = [
        total(f"{name}_rub", f"new_{name}", where="is_new")
        for name in POSTING_AMOUNT_COLUMNS
    ]
    adjustments = [
        to_money(
            apply_rate(name, "rate")
            - apply_rate(f"old_{name}", "rate")
            - F.col(f"new_{name}")
        ).alias(f"{name}_rub")
        for name in POSTING_AMOUNT_COLUMNS
    ]
    return (
        union_snapshots(existing_rows, new_rows)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            F.max("rate").alias("rate"),
            *totals(*POSTING_AMOUNT_COLUMNS),
            *old_totals,
            *new_rouble_totals,
        )
        .select(*ACCOUNT_DAY_KEY, *adjustments)
        .filter(" OR ".join(f"{name}_rub <> 0" for name in POSTING_AMOUNT_COLUMNS))
    )


def account_turnover(
    ledger: Ledger,
    period: Period,
    overlap_policy: RateOverlapPolicy = RateOverlapPolicy.LATEST,
    aggregate_fn: Callable[[DataFrame], DataFrame] = daily_sums,
) -> DataFrame:
    """Build the turnover mart for a period, with one row per account and day that has postings."""
    daily_totals = aggregate_fn(ledger.postings.filter(period.holds("oper_date")))
    return TURNOVER_MART.conform(valued(daily_totals, ledger, period, overlap_policy))
