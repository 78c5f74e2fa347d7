"""Turnover and balances aggregated by ledger account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.accounts import ledger_prefix
from daybook.functions.dates import month_start
from daybook.functions.money import to_money, total, totals
from daybook.ledger import Ledger
from daybook.plans.balances import daily_balances
from daybook.plans.legs import (
    versions_lookup,
    with_account_version,
    with_rouble_amounts,
)
from daybook.plans.marts import Marts
from daybook.storage.scratch import checkpoint

_ROUBLE_AMOUNT_COLUMNS = ("debet_amount_rub", "credit_amount_rub")


def daily_trial_balance(marts: Marts) -> DataFrame:
    """Compute the daily account count, rouble turnover and closing balance per ledger account and type."""
    group_keys = ["ledger_account", "char_type"]
    # Pre-aggregate spans with equal bounds so date ranges are exploded per group, not per account.
    spans = (
        marts.spans("account_number")
        .withColumn("ledger_account", ledger_prefix())
        .groupBy(*group_keys, "first_day", "last_day")
        .agg(
            F.count("*").alias("accounts"),
            *totals(*_ROUBLE_AMOUNT_COLUMNS, "balance_out_rub"),
        )
    )
    return (
        daily_balances(spans)
        .groupBy("on_date", *group_keys)
        .agg(
            F.sum("accounts").alias("accounts"),
            total("debet_amount_rub", "turn_deb", where="on_date = first_day"),
            total("credit_amount_rub", "turn_cre", where="on_date = first_day"),
            total("balance_out_rub", "balance_out"),
        )
    )


def correspondence_matrix(ledger: Ledger) -> DataFrame:
    """Compute monthly posting counts and rouble totals for each pair of debit and credit ledger accounts."""
    ledger_lookup = versions_lookup(
        ledger.accounts.withColumn("ledger", ledger_prefix()), ["ledger"]
    )
    postings = with_rouble_amounts(ledger.postings, ledger, ledger_lookup)
    return postings.groupBy(
        month_start("oper_date").alias("month"), "debet_ledger", "credit_ledger"
    ).agg(F.count("*").alias("postings"), *totals(*_ROUBLE_AMOUNT_COLUMNS))


def turnover_cube(marts: Marts) -> DataFrame:
    """Build a cube of rouble turnover and distinct account counts over month, ledger account and currency.

    ``rolled_up`` is a bitmask of the aggregated dimensions: 4 for month, 2 for ledger account, 1 for currency.
    """
    dimensions = ["month", "ledger_account", "currency_code"]
    return (
        _monthly_turnover(marts, "left", "currency_code")
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.count_distinct("account_rk").alias("accounts"),
            *totals(*_ROUBLE_AMOUNT_COLUMNS),
        )
        .select("rolled_up", *dimensions, "accounts", *_ROUBLE_AMOUNT_COLUMNS)
    )


def top_accounts(marts: Marts, places: int) -> DataFrame:
    """Return the top ``places`` accounts by turnover per month and ledger account, with their share of the total."""
    group_keys = ["month", "ledger_account"]
    gross_turnover = to_money(
        F.col("debet_amount_rub") + F.col("credit_amount_rub")
    ).alias("turnover_rub")
    monthly_turnover = checkpoint(
        _monthly_turnover(marts, "inner").select(
            *group_keys, "account_rk", gross_turnover
        )
    )
    # Spark also applies the row_number limit before the shuffle, so a large ledger account does not cause skew.
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("turnover_rub"), "account_rk")
    )
    top_ranked = monthly_turnover.withColumn("place", rank).filter(
        F.col("place") <= places
    )
    group_totals = monthly_turnover.groupBy(*group_keys).agg(
        F.sum("turnover_rub").alias("whole")
    )
    return top_ranked.join(group_totals, group_keys, "left").selectExpr(
        *group_keys,
        "place",
        "account_rk",
        "turnover_rub",
        "try_divide(double(turnover_rub), double(whole)) AS share",
    )


def _monthly_turnover(marts: Marts, how: str, *attribute_cols: str) -> DataFrame:
    """Aggregate each account's rouble turnover by month and by its attributes as of the posting date."""
    return (
        with_account_version(
            marts.turnover,
            marts.accounts,
            ["account_number", *attribute_cols],
            marts.period,
            how,
        )
        .groupBy(
            month_start("on_date").alias("month"),
            ledger_prefix().alias("ledger_account"),
            *attribute_cols,
            "account_rk",
        )
        .agg(*totals(*_ROUBLE_AMOUNT_COLUMNS))
    )
