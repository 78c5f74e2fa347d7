"""Approximate aggregations using sketches: bounded-size summaries built per task and then merged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.accounts import ledger_prefix
from daybook.functions.dates import explode_date_range, month_start
from daybook.operators.skew import join_lookup
from daybook.periods import Period
from daybook.plans.legs import DEBIT, legs, versions_lookup, with_account_facts
from daybook.schemas import BYTES, DATE, Field, TableSpec
from daybook.storage.scratch import checkpoint, stage

ACTIVITY_SKETCHES = TableSpec(
    "dm",
    "dm_active_account_sketch_f",
    (Field("on_date", DATE), Field("accounts", BYTES)),
    key=("on_date",),
)

# HyperLogLog with 2^14 registers: at most 16 kB, and a standard error of 0.8%.
_HLL_BITS = 14
# Keeps the error in frequent-item counts below 0.04% of the total row count.
_TRACKED_ACCOUNTS = 10_000
# Per-task frequent-item sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256
# Limits the quantile rank error to 0.1% of a group's rows.
_QUANTILE_ACCURACY = 1_000


def counterparties(postings: DataFrame) -> DataFrame:
    """Compute the exact leg count and approximate distinct counterparty count per account and month."""
    counterparty = F.nullif("counter_account_rk", "account_rk")
    return (
        legs(postings)
        .groupBy(month_start("on_date").alias("month"), "account_rk")
        .agg(
            F.count("*").alias("legs"),
            F.hll_sketch_estimate(F.hll_sketch_agg(counterparty, _HLL_BITS)).alias(
                "counterparties"
            ),
        )
    )


def build_activity_sketches(postings: DataFrame) -> DataFrame:
    """Build a daily HyperLogLog sketch of accounts with postings, in the ``ACTIVITY_SKETCHES`` schema."""
    return (
        legs(postings)
        .groupBy("on_date")
        .agg(F.hll_sketch_agg("account_rk", _HLL_BITS).alias("accounts"))
    )


def estimate_active_accounts(
    sketches: DataFrame, period: Period, spans: Sequence[int]
) -> DataFrame:
    """Estimate trailing N-day active accounts per day from the daily sketches, for each N in ``spans``."""
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < span, F.col("accounts")))
        ).alias(f"active_{span}d")
        for span in spans
    ]
    daily_counts = (
        sketches.withColumnRenamed("on_date", "day")
        .withColumn(
            "on_date", explode_date_range("day", F.date_add("day", max(spans) - 1))
        )
        .filter(period.holds("on_date"))
        .withColumn("age", F.datediff("on_date", "day"))
        .groupBy("on_date")
        .agg(*estimates)
    )
    return (
        period.calendar(sketches.sparkSession)
        .join(daily_counts, "on_date", "left")
        .fillna(0)
    )


def find_heavy_hitter_accounts(postings: DataFrame, share: float) -> DataFrame:
    """Find accounts with at least ``share`` of a month's legs, along with their estimated leg counts.

    The threshold is lowered to 75% of ``share`` to avoid false negatives.
    """
    threshold = 0.75 * share
    return (
        legs(postings)
        .withColumn("merge_group", F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .groupBy(month_start("on_date").alias("month"), "merge_group")
        .agg(
            F.expr("count(*) AS legs"),
            F.expr(f"approx_top_k_accumulate(account_rk, {_TRACKED_ACCOUNTS}) AS top"),
        )
        .groupBy("month")
        .agg(
            F.expr("sum(legs) AS month_legs"),
            F.expr(f"approx_top_k_combine(top, {_TRACKED_ACCOUNTS}) AS top"),
        )
        .selectExpr(
            "month",
            f"inline(approx_top_k_estimate(top, {ceil(1 / threshold)})) AS (account_rk, legs)",
            "month_legs",
        )
        .filter(F.col("legs") >= threshold * F.col("month_legs"))
    )


def estimate_debit_quantiles(
    postings: DataFrame, accounts: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate debit amount quantiles per ledger account and currency.

    ``quantiles`` maps output column names to probabilities. The sketch uses doubles, which lose
    decimal precision, so a second pass maps each estimate back to an actual amount: the one
    closest in rank among those that cast to the same double.
    """
    group_cols = ["ledger_account", "currency_code"]
    account_lookup = versions_lookup(
        accounts.withColumn("ledger_account", ledger_prefix()), group_cols, "inner"
    )
    debits = with_account_facts(
        postings.filter("debet_amount IS NOT NULL"), account_lookup, sides=[DEBIT]
    )
    debits = stage(
        debits.selectExpr(
            *(f"debet_{name} AS {name}" for name in (*group_cols, "amount"))
        )
    )
    debits = debits.withColumn("rough", F.expr("double(amount)"))
    estimates = checkpoint(
        debits.groupBy(*group_cols).agg(
            F.percentile_approx(
                "rough", list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("estimates")
        )
    )
    # Amounts between two estimates share a bin; each distinct amount matching an estimate gets its own.
    bins = (
        join_lookup(debits, estimates, group_cols, "inner")
        .groupBy(
            *group_cols,
            *(
                F.expr(f"int(sign(rough - estimates[{i}])) AS to_{name}")
                for i, name in enumerate(quantiles)
            ),
            F.expr("IF(array_contains(estimates, rough), amount, NULL) AS candidate"),
        )
        .agg(F.count("*").alias("postings"), F.max("amount").alias("amount"))
    )
    window = Window.partitionBy(*group_cols)
    cumulative_share = F.sum("postings").over(window.orderBy("amount")) / F.sum(
        "postings"
    ).over(window)
    quantile_cols = (
        F.expr(
            f"""coalesce(min(candidate) FILTER (WHERE to_{name} = 0 AND reached >= {quantile}),
                         max(candidate) FILTER (WHERE to_{name} = 0)) AS {name}"""
        )
        for name, quantile in quantiles.items()
    )
    return (
        bins.withColumn("reached", cumulative_share)
        .groupBy(*group_cols)
        .agg(
            F.sum("postings").alias("postings"),
            *quantile_cols,
            F.max("amount").alias("max_amount"),
        )
    )
