"""Daily account posting activity metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.money import to_money, coalesce_zero
from daybook.periods import Period
from daybook.plans.legs import SIDES, legs
from daybook.plans.turnover import ACCOUNT_DAY_KEY, daily_sums


def count_daily_posted_accounts(postings: DataFrame, period: Period) -> DataFrame:
    """Count postings and debited, credited and first-seen accounts for each calendar day in the period."""
    daily_counts = (
        legs(postings.filter(F.col("oper_date") <= period.last))
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            F.expr("count_if(is_debit) AS debits"),
            F.expr("count_if(NOT is_debit) AS credits"),
        )
        .withColumn(
            "first_day", F.min("on_date").over(Window.partitionBy("account_rk"))
        )
        .groupBy("on_date")
        .agg(
            F.expr("sum(debits) AS postings"),
            F.expr("count_if(debits > 0) AS debited"),
            F.expr("count_if(credits > 0) AS credited"),
            F.expr("count(*) AS posted"),
            F.expr("count_if(debits > 0 AND credits > 0) AS on_both_sides"),
            F.expr("count_if(on_date = first_day) AS first_seen"),
        )
    )
    return (
        period.calendar(postings.sparkSession)
        .join(daily_counts, "on_date", "left")
        .fillna(0)
    )


def compute_rolling_turnover(postings: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Compute trailing N-day debit and credit totals per account and posting date, for each N in ``spans``."""
    window = Window.partitionBy("account_rk").orderBy("day_no")

    def running_total(side: str, lag_days: int) -> Column:
        return coalesce_zero(
            F.sum(f"{side}_amount").over(
                window.rangeBetween(Window.unboundedPreceding, -lag_days)
            )
        )

    # Subtracting two running totals costs the same for any window length, unlike a sliding frame.
    rolling_sums = [
        to_money(running_total(side, 0) - running_total(side, span)).alias(
            f"{side}_{span}d"
        )
        for span in spans
        for side in SIDES
    ]
    days_since_previous = F.col("day_no") - F.lag("day_no").over(window)
    return (
        daily_sums(postings)
        .withColumn("day_no", F.unix_date("on_date"))
        .select(
            "account_rk",
            "on_date",
            *rolling_sums,
            days_since_previous.alias("days_since_previous"),
        )
    )
