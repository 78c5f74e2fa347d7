"""Referential integrity and consistency checks. The tables have no foreign key constraints.

Postings are aggregated by key before any join, so high-volume accounts do not cause skew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.accounts import ledger_number, ledger_prefix
from daybook.functions.money import to_money, totals
from daybook.ledger import Ledger
from daybook.operators.intervals import END, START, holds
from daybook.operators.sets import union_by_name
from daybook.operators.skew import join_on
from daybook.plans.legs import legs

# (child table, foreign key column, parent table, referenced column)
_FOREIGN_KEYS = (
    (schemas.POSTINGS, "credit_account_rk", schemas.ACCOUNTS, "account_rk"),
    (schemas.POSTINGS, "debet_account_rk", schemas.ACCOUNTS, "account_rk"),
    (schemas.BALANCES, "account_rk", schemas.ACCOUNTS, "account_rk"),
    (schemas.BALANCES, "currency_rk", schemas.CURRENCIES, "currency_rk"),
    (schemas.ACCOUNTS, "currency_rk", schemas.CURRENCIES, "currency_rk"),
    (schemas.RATES, "currency_rk", schemas.CURRENCIES, "currency_rk"),
)


def check_referential_integrity(ledger: Ledger) -> DataFrame:
    """Count the orphan rows and distinct orphan values for each foreign key."""
    rule_results = [
        _count_orphan_keys(
            f"{child.name}.{foreign_key}",
            ledger.table(child).select(foreign_key),
            ledger.table(parent).select(parent_key),
        )
        for child, foreign_key, parent, parent_key in _FOREIGN_KEYS
    ]
    chart_result_df = _count_orphan_keys(
        f"{schemas.ACCOUNTS.name}.account_number",
        ledger.accounts.select(ledger_prefix()),
        ledger.chart.select("ledger_account"),
        as_key=ledger_number("value"),
    )
    return union_by_name([*rule_results, chart_result_df])


def _count_orphan_keys(
    rule_name: str,
    child_df: DataFrame,
    parent_df: DataFrame,
    as_key: Column | None = None,
) -> DataFrame:
    join_key = F.col("value") if as_key is None else as_key
    is_orphan = "value IS NOT NULL AND target IS NULL"
    return (
        child_df.toDF("value")
        .groupBy("value")
        .count()
        .join(parent_df.toDF("target").distinct(), join_key == F.col("target"), "left")
        .selectExpr(
            f"'{rule_name}' AS rule",
            "coalesce(sum(count), 0) AS rows_checked",
            "coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS rows_null",
            f"coalesce(sum(count) FILTER (WHERE {is_orphan}), 0) AS rows_broken",
            f"count_if({is_orphan}) AS values_broken",
        )
    )


def find_currency_conflicts(ledger: Ledger) -> DataFrame:
    """Return posted accounts whose snapshot currency is missing, ambiguous or differs from the account's."""
    snapshots_df = ledger.balances.groupBy("account_rk").agg(
        F.count("*").alias("snapshots"),
        F.max_by("currency_rk", "on_date").alias("snapshot_currency_rk"),
    )
    account_currencies_df = ledger.accounts.groupBy("account_rk").agg(
        F.max_by("currency_rk", START).alias("account_currency_rk")
    )
    problem_expr = """CASE WHEN snapshots IS NULL THEN 'no_snapshot'
                      WHEN snapshot_currency_rk IS NULL THEN 'null_currency'
                      WHEN snapshot_currency_rk <> account_currency_rk THEN 'differs'
                      WHEN snapshots > 1 THEN 'several_snapshots' END AS problem"""
    return (
        legs(ledger.postings)
        .groupBy("account_rk")
        .agg(F.count("*").alias("legs"))
        .join(snapshots_df, "account_rk", "left")
        .join(account_currencies_df, "account_rk", "left")
        .selectExpr(
            "account_rk",
            problem_expr,
            "coalesce(snapshots, 0) AS snapshots",
            "snapshot_currency_rk",
            "account_currency_rk",
            "legs",
        )
        .filter("problem IS NOT NULL")
    )


def find_turnover_outside_validity(
    postings_df: DataFrame, accounts_df: DataFrame
) -> DataFrame:
    """Return turnover on dates with no valid account version. Balances never include this turnover."""
    amount_columns = ["debet_amount", "credit_amount"]
    daily_turnover_df = (
        legs(postings_df)
        .groupBy("on_date", "account_rk")
        .agg(F.count("*").alias("legs"), *totals(*amount_columns))
    )
    validity_bounds_df = accounts_df.groupBy("account_rk").agg(
        F.min(START).alias("opened"), F.max(END).alias("closed")
    )
    reason_expr = """CASE WHEN opened IS NULL THEN 'unknown'
                     WHEN on_date < opened THEN 'not_open'
                     WHEN on_date > closed THEN 'closed'
                     ELSE 'gap' END AS reason"""
    return (
        join_on(
            daily_turnover_df,
            accounts_df,
            ["account_rk"],
            "left_anti",
            holds("on_date"),
        )
        .join(validity_bounds_df, "account_rk", "left")
        .selectExpr(
            "on_date AS oper_date", "account_rk", reason_expr, "legs", *amount_columns
        )
    )


def reconcile_balances(
    computed_df: DataFrame, reported_df: DataFrame, balance_date: date
) -> DataFrame:
    """Reconcile computed balances with those reported by the source system for ``balance_date``."""

    def select_balances(balances_df: DataFrame, alias: str) -> DataFrame:
        snapshot_df = balances_df.filter(F.col("on_date") == balance_date)
        return snapshot_df.selectExpr(
            "account_rk", f"balance_out AS {alias}", f"true AS is_{alias}"
        )

    status_expr = """CASE WHEN is_reported IS NULL THEN 'not_reported'
                     WHEN is_computed IS NULL THEN 'not_computed'
                     WHEN difference IS NULL THEN 'unknown'
                     WHEN difference = 0 THEN 'equal'
                     ELSE 'differs' END AS status"""
    return (
        select_balances(computed_df, "computed")
        .join(select_balances(reported_df, "reported"), "account_rk", "full")
        .withColumn("difference", to_money(F.col("computed") - F.col("reported")))
        .selectExpr("account_rk", "computed", "reported", "difference", status_expr)
    )
