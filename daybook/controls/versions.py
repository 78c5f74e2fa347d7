"""Validation, repair and change detection for the SCD Type 2 account history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.intervals import END, START, merge_adjacent, resolve_overlaps
from daybook.schemas import ACCOUNTS

ATTRIBUTES = ("account_number", "char_type", "currency_rk", "currency_code")

CLEAN_ACCOUNTS = ACCOUNTS.like("dm_account_history_d", namespace="dm")


def find_interval_errors(accounts: DataFrame) -> DataFrame:
    """Return account versions with a validity interval error: ``reversed``, ``overlap`` or ``gap``.

    Overlaps make reports count an account twice, and gaps reset its balance.
    """
    prior_window = (
        Window.partitionBy("account_rk")
        .orderBy(START)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_until = F.max(F.expr(f"IF({START} <= {END}, {END}, NULL)")).over(
        prior_window
    )
    finding_sql = f"""
        CASE WHEN {END} < {START} THEN struct('reversed' AS fault, NULL AS from_date, NULL AS to_date)
             WHEN {START} <= covered_until
                  THEN struct('overlap' AS fault, {START} AS from_date, least(covered_until, {END}) AS to_date)
             WHEN {START} > covered_until + 1
                  THEN struct('gap' AS fault, covered_until + 1 AS from_date, {START} - 1 AS to_date)
        END AS finding"""
    return (
        accounts.withColumn("covered_until", covered_until)
        .selectExpr("account_rk", START, finding_sql)
        .filter("finding IS NOT NULL")
        .selectExpr(
            "account_rk",
            START,
            "finding.*",
            "datediff(finding.to_date, finding.from_date) + 1 AS days",
        )
    )


def repair_account_history(accounts: DataFrame) -> DataFrame:
    """Resolve overlaps and merge adjacent identical versions, preserving each account's date coverage."""
    disjoint_versions = resolve_overlaps(accounts, "account_rk", ATTRIBUTES)
    return CLEAN_ACCOUNTS.conform(
        merge_adjacent(disjoint_versions, "account_rk", ATTRIBUTES)
    )


def find_attribute_changes(accounts: DataFrame) -> DataFrame:
    """Return one row per attribute that changed between consecutive versions of an account."""
    previous = F.lag(F.struct(*ATTRIBUTES)).over(
        Window.partitionBy("account_rk").orderBy(START)
    )
    stack_args = ", ".join(
        f"'{name}', string(previous.{name}), string({name})" for name in ATTRIBUTES
    )
    return (
        accounts.withColumn("previous", previous)
        .filter("previous IS NOT NULL")
        .selectExpr(
            "account_rk",
            f"{START} AS changed_on",
            f"stack({len(ATTRIBUTES)}, {stack_args}) AS (attribute, old_value, new_value)",
        )
        .filter("old_value <> new_value")
    )
