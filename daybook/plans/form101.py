"""Form 101: the trial balance of a period by ledger account.

All amounts are in roubles. The ``_rub`` and ``_val`` suffixes indicate the account's currency
class (rouble or foreign), not the unit. The ``r_`` columns are part of the report layout and are always null.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.accounts import (
    is_rouble,
    ledger_label,
    ledger_number,
    ledger_prefix,
)
from daybook.functions.money import to_money, coalesce_zero, total, totals
from daybook.operators.intervals import END, START, latest, overlaps
from daybook.operators.sets import union_by_name
from daybook.periods import Period
from daybook.plans.balances import movement
from daybook.schemas import ACCOUNTS, FIGURES, FORM101, REPORT_ROW_KEY

PERIOD = ["from_date", "to_date"]
_IN_PERIOD = "on_date BETWEEN from_date AND to_date"

# Maps each report total column to the column holding its delta between two states.
TOTAL_CHANGES = {f"{figure}_total": f"{figure}_change" for figure in FIGURES}


def balance_snapshot_dates(periods: Sequence[Period]) -> set[date]:
    """Return the dates whose end-of-day balances open or close any of the periods."""
    return {day for period in periods for day in (period.eve, period.last)}


def account_figures(
    turnover: DataFrame, balances: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Compute the four report figures and ``active_days`` per period and account.

    The turnover and balance marts are unioned and aggregated once to avoid three joins.
    """
    period_turnover = turnover.select("*", _explode_periods(periods)).filter(_IN_PERIOD)
    boundary_balances = balances.select("*", _explode_periods(periods)).filter(
        "on_date IN (from_date - 1, to_date)"
    )
    figures = union_by_name(
        [period_turnover.selectExpr("*", "1 AS active_days"), boundary_balances]
    ).selectExpr(
        *PERIOD,
        "account_rk",
        "on_date",
        "active_days",
        "IF(on_date < from_date, balance_out_rub, NULL) AS balance_in",
        "debet_amount_rub AS turn_deb",
        "credit_amount_rub AS turn_cre",
        "IF(on_date = to_date, balance_out_rub, NULL) AS balance_out",
    )
    return sum_figures_by_account(figures)


def with_figures(
    entries: DataFrame, opening_day: date, periods: Sequence[Period]
) -> DataFrame:
    """Explode balance entries by period and add their contributions to the four report figures.

    Entries must include their account version's ``char_type`` and ``run_end``, the last date they
    count towards the balance. On ``opening_day``, opening balances count regardless of version validity.
    """

    def balance_expr(date_expr: str) -> str:
        contribution = f"IF({date_expr} BETWEEN on_date AND run_end, moved, NULL)"
        return (
            f"IF({date_expr} = DATE '{opening_day}', balance_out_rub, {contribution})"
        )

    return entries.select(
        "*", movement("_rub").alias("moved"), _explode_periods(periods)
    ).selectExpr(
        "*",
        f"{balance_expr('from_date - 1')} AS balance_in",
        f"IF({_IN_PERIOD}, debet_amount_rub, NULL) AS turn_deb",
        f"IF({_IN_PERIOD}, credit_amount_rub, NULL) AS turn_cre",
        f"{balance_expr('to_date')} AS balance_out",
    )


def sum_figures_by_account(figures: DataFrame) -> DataFrame:
    active_days = F.expr(
        f"int(coalesce(sum(active_days) FILTER (WHERE {_IN_PERIOD}), 0)) AS active_days"
    )
    return figures.groupBy(*PERIOD, "account_rk").agg(*totals(*FIGURES), active_days)


def versions_by_period(accounts: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return one row per account version and overlapping period."""
    return accounts.select("*", _explode_periods(periods)).filter(
        f"{START} <= to_date AND {END} >= from_date"
    )


def reported_versions(
    accounts: DataFrame, figures: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Join each account version that overlaps a period to the account's figures for that period."""
    versions = versions_by_period(accounts, periods)
    return versions.join(figures, [*PERIOD, "account_rk"], "left").withColumns(
        {name: coalesce_zero(name) for name in (*FIGURES, "active_days")}
    )


def join_chart_of_accounts(figures: DataFrame, chart: DataFrame) -> DataFrame:
    """Add the report row key and multiply the figures by the number of matching chart rows.

    Chart validity dates are ignored. Unmatched rows count once, with a null chapter.
    """
    chapter_counts = chart.groupBy(
        F.col("ledger_account").alias("number"), "chapter"
    ).agg(F.count("*").alias("entries"))
    multiplier = F.coalesce("entries", F.lit(1)).cast("int")
    return figures.join(
        chapter_counts, ledger_number() == F.col("number"), "left"
    ).withColumns(
        {
            "ledger_account": ledger_label(),
            "characteristic": F.col("char_type"),
            "entries": multiplier,
            **{name: to_money(F.col(name) * multiplier) for name in FIGURES},
        }
    )


def form101(
    accounts: DataFrame, chart: DataFrame, figures: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Build Form 101 for the given periods from one or more rows of figures per account.

    An account is counted once per version overlapping the period, multiplied by the number of chart
    rows for its ledger account. Deduplicate with ``latest_versions`` and ``latest_chart`` to count it once.
    """
    versions = versions_by_period(accounts, periods)
    join_keys = [*PERIOD, "account_rk"]
    # Union in the versions so that accounts with no activity still appear. Pre-aggregate by
    # ledger account before joining the chart, as that join would otherwise be skewed.
    ledger_totals = (
        union_by_name(
            [
                figures.selectExpr(*join_keys, *FIGURES).join(versions, join_keys),
                versions,
            ]
        )
        .groupBy(
            *PERIOD,
            ledger_prefix().alias("account_number"),
            "char_type",
            is_rouble().alias("rouble"),
        )
        .agg(*totals(*FIGURES))
    )
    currency_filters = {"rub": "rouble", "val": "NOT rouble", "total": None}
    measures = [
        total(figure, f"{figure}_{suffix}", condition)
        for figure in FIGURES
        for suffix, condition in currency_filters.items()
    ]
    return FORM101.conform(
        join_chart_of_accounts(ledger_totals, chart)
        .groupBy(*REPORT_ROW_KEY)
        .agg(*measures)
    )


def latest_versions(accounts: DataFrame, period: Period) -> DataFrame:
    """Return each account's latest version by start date among those overlapping the period."""
    columns = [name for name in ACCOUNTS.columns if name != "account_rk"]
    return latest(accounts.filter(overlaps(period)), ["account_rk"], columns)


def latest_chart(chart: DataFrame, as_of_date: date) -> DataFrame:
    """Return the latest row per ledger account as of the date, breaking ties by lowest first-order account."""
    sort_key = F.struct("start_date", F.bitwise_not("ledger1_account"))
    candidates = chart.filter(F.col("start_date") <= as_of_date)
    return latest(
        candidates, ["ledger_account"], ["chapter", "ledger_account_name"], by=sort_key
    )


def _explode_periods(periods: Sequence[Period]) -> Column:
    """Generate ``from_date`` and ``to_date`` for each distinct period."""
    bounds = ", ".join(
        f"(DATE '{first}', DATE '{last}')" for first, last in sorted(set(periods))
    )
    return F.expr(
        f"inline(CAST(array({bounds}) AS array<struct<from_date: date, to_date: date>>))"
    )
