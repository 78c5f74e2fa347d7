"""Form 101 drill-downs, rollups and reconciliation checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.accounts import balance_change, ledger_label, ledger_number
from daybook.functions.dates import is_in_dates
from daybook.functions.money import to_money, coalesce_zero, totals
from daybook.operators.intervals import overlaps
from daybook.operators.skew import join_lookup
from daybook.periods import Period
from daybook.plans.form101 import (
    form101,
    latest_chart,
    latest_versions,
    reported_versions,
    versions_by_period,
)
from daybook.plans.marts import Marts
from daybook.schemas import FIGURES, REPORT_ROW_KEY, TOTALS

_FIRST_ORDER_DIGITS = 3


def turnover_sheet(marts: Marts) -> DataFrame:
    """Return the period's opening balance, debits, credits and closing balance per account, using its latest version."""
    periods = [marts.period]
    accounts = latest_versions(marts.accounts, marts.period)
    return reported_versions(accounts, marts.figures(periods), periods).select(
        "account_rk",
        "account_number",
        "char_type",
        "currency_code",
        *FIGURES,
        "active_days",
    )


def deduplicated_form101(marts: Marts, chart: DataFrame) -> DataFrame:
    """Build Form 101 from the latest version of each account and the latest chart row of each ledger account."""
    period = marts.period
    accounts = latest_versions(marts.accounts, period)
    return form101(
        accounts, latest_chart(chart, period.last), marts.figures([period]), [period]
    )


def double_counts(marts: Marts, chart: DataFrame) -> DataFrame:
    """Find accounts that Form 101 counts more than once, with the overstated amounts."""
    chart_counts = chart.groupBy("ledger_account").agg(F.count("*").alias("entries"))
    versions = marts.accounts.filter(overlaps(marts.period)).select(
        "account_rk", ledger_number().alias("ledger_account")
    )
    duplicates = (
        join_lookup(versions, chart_counts, ["ledger_account"])
        .groupBy("account_rk")
        .agg(
            F.count("*").alias("versions"),
            F.expr("sum(coalesce(entries, 1)) AS times_counted"),
        )
        .filter("times_counted > 1")
    )
    excess_count = F.expr("int(times_counted - 1)")
    return duplicates.join(marts.figures([marts.period]), "account_rk", "left").select(
        *duplicates.columns,
        *(
            to_money(coalesce_zero(name) * excess_count).alias(f"excess_{name}")
            for name in FIGURES
        ),
    )


def find_carry_forward_mismatches(
    marts: Marts, chart: DataFrame, months: Sequence[Period]
) -> DataFrame:
    """Find accounts that make a report row's opening balance differ from the previous month's closing balance.

    An account's balance carries forward unchanged, so a mismatch arises only when the row counts the account
    a different number of times. Summing ``difference`` over a report row gives its total mismatch.
    """
    month_starts = [
        month.first for month in months if month.eve in {other.last for other in months}
    ]
    group_keys = [
        "from_date",
        "chapter",
        "ledger_account",
        "characteristic",
        "account_rk",
    ]
    versions = versions_by_period(marts.accounts, months).withColumn(
        "number", ledger_number()
    )
    count_mismatches = (
        join_lookup(
            versions,
            chart.selectExpr("ledger_account AS number", "chapter"),
            ["number"],
        )
        .withColumns(
            {"ledger_account": ledger_label(), "characteristic": F.col("char_type")}
        )
        .withColumn("opens", F.explode(F.lit([True, False])))
        .withColumn("from_date", F.expr("IF(opens, from_date, to_date + 1)"))
        .filter(is_in_dates("from_date", month_starts))
        .groupBy(*group_keys)
        .agg(
            F.expr("count_if(NOT opens) AS times_before"),
            F.expr("count_if(opens) AS times_now"),
        )
        .filter("times_now <> times_before")
    )
    carried_balances = marts.balances([month.last for month in months]).selectExpr(
        "on_date + 1 AS from_date", "account_rk", "balance_out_rub AS balance_rub"
    )
    difference = to_money(F.expr("int(times_now - times_before) * balance_rub")).alias(
        "difference"
    )
    with_balances = count_mismatches.join(
        carried_balances.filter("balance_rub <> 0"), ["from_date", "account_rk"]
    )
    return with_balances.select(*count_mismatches.columns, "balance_rub", difference)


def expected_closing_balance() -> Column:
    """Derive a report row's closing balance from its opening balance and turnover; null for an unknown account type."""
    net_debit = F.col("turn_deb_total") - F.col("turn_cre_total")
    return F.col("balance_in_total") + balance_change("characteristic", net_debit)


def find_closing_balance_mismatches(report: DataFrame) -> DataFrame:
    """Find report rows whose closing balance differs from the expected value or cannot be checked."""
    expected = expected_closing_balance()
    return report.select(
        *REPORT_ROW_KEY,
        "balance_out_total",
        to_money(expected).alias("expected_balance_out"),
        to_money(F.col("balance_out_total") - expected).alias("difference"),
    ).filter("difference IS DISTINCT FROM 0")


def with_subtotals(report: DataFrame) -> DataFrame:
    """Roll up one period's totals by ledger account, first-order account, chapter and overall.

    Active and passive accounts are aggregated separately at every ``level``.
    """
    hierarchy = ["chapter", "first_order", "ledger_account"]
    level_sql = """CASE WHEN grouping(chapter) = 1 THEN 'all'
                    WHEN grouping(first_order) = 1 THEN 'chapter'
                    WHEN grouping(ledger_account) = 1 THEN 'first_order'
                    ELSE 'ledger' END AS level"""
    grouping_sets = [
        ["characteristic", *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)
    ]
    return (
        report.withColumn(
            "first_order", F.substring("ledger_account", 1, _FIRST_ORDER_DIGITS)
        )
        .groupingSets(grouping_sets, *hierarchy, "characteristic")
        .agg(F.expr(level_sql), *totals(*TOTALS))
        .select("level", *hierarchy, "characteristic", *TOTALS)
    )
