"""Data quality checks for unbalanced, duplicate, reversed, late-arriving and outlier postings."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import as_date, month_start
from daybook.functions.money import to_money, totals
from daybook.ledger import Ledger
from daybook.operators.ordered import with_running_sum
from daybook.operators.sets import filter_candidate_groups
from daybook.operators.skew import HotKeys, join_lookup
from daybook.periods import Period
from daybook.plans.legs import DEBIT, with_rouble_amounts
from daybook.plans.mirrors import (
    HAS_BOTH_DIRECTIONS,
    MIRROR_KEY,
    POSTING_MATCH_COLUMNS,
    filter_reversible_postings,
    with_mirror_key,
)
from daybook.schemas import POSTINGS
from daybook.storage.scratch import checkpoint


def double_entry(ledger: Ledger, tolerance_rub: Decimal | int = 1) -> DataFrame:
    """Compare daily debit and credit totals in roubles and count unbalanced postings."""
    imbalance = F.abs(F.col("debet_amount_rub") - F.col("credit_amount_rub"))
    return (
        with_rouble_amounts(ledger.postings, ledger)
        .withColumn("gap", imbalance)
        .groupBy("oper_date")
        .agg(
            F.count("*").alias("postings"),
            F.count_if(F.isnull("gap")).alias("incomplete"),
            F.count_if(F.col("gap") > tolerance_rub).alias("unbalanced"),
            *totals("debet_amount_rub", "credit_amount_rub"),
        )
        .withColumn(
            "difference_rub",
            to_money(F.col("debet_amount_rub") - F.col("credit_amount_rub")),
        )
    )


def repeated(postings_df: DataFrame) -> DataFrame:
    """Return duplicate postings, ignoring ``received_at``. These may have been booked twice."""
    return (
        filter_candidate_groups(postings_df, POSTINGS.columns, having="count(*) > 1")
        .groupBy(*POSTINGS.columns)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("received_at").alias("arrivals"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter("copies > 1")
        # Cast the count to decimal(14,0) so the product keeps its full scale.
        .withColumn(
            "excess_debet_amount",
            to_money(F.expr("CAST(copies - 1 AS decimal(14,0)) * debet_amount")),
        )
    )


def find_reversed_postings(postings_df: DataFrame, days: int) -> DataFrame:
    """Return postings that were reversed on the same day or up to ``days`` days later.

    Postings are deduplicated first, so a posting and its reversal have at most two rows per day in total.
    """
    keyed_df = with_mirror_key(
        filter_reversible_postings(postings_df).select(*POSTINGS.columns)
    )
    candidates_df = filter_candidate_groups(
        keyed_df, MIRROR_KEY, having=HAS_BOTH_DIRECTIONS
    ).distinct()
    reversal_window = (
        Window.partitionBy(*MIRROR_KEY)
        .orderBy(F.unix_date("oper_date"))
        .rangeBetween(0, days)
    )
    next_forward_date, next_backward_date = (
        F.min(F.expr(f"IF({direction}, oper_date, NULL)")).over(reversal_window)
        for direction in ("forward", "NOT forward")
    )
    return (
        candidates_df.withColumn(
            "reversed_on",
            F.when(F.col("forward"), next_backward_date).otherwise(next_forward_date),
        )
        .filter("reversed_on IS NOT NULL")
        .withColumn(
            "crosses_month", month_start("reversed_on") > month_start("oper_date")
        )
        .select("oper_date", *POSTING_MATCH_COLUMNS, "reversed_on", "crosses_month")
    )


def lateness(postings_df: DataFrame) -> DataFrame:
    """Compute arrival delay statistics per business date, to help decide when a day can be closed.

    The percentiles are exact because they are derived from posting counts per delay.
    """
    arrival_counts_df = postings_df.groupBy(
        "oper_date", as_date("received_at").alias("received_on")
    ).count()
    date_window = Window.partitionBy("oper_date")
    return (
        arrival_counts_df.withColumns(
            {
                "delay": F.expr("greatest(datediff(received_on, oper_date), 0)"),
                "next_month": month_start("received_on") > month_start("oper_date"),
                "so_far": F.sum("count").over(date_window.orderBy("received_on")),
                "in_all": F.sum("count").over(date_window),
            }
        )
        .groupBy("oper_date")
        .agg(
            F.expr("sum(count) AS postings"),
            F.expr("sum(IF(delay > 0, count, 0)) AS late"),
            F.expr("sum(IF(next_month, count, 0)) AS after_month_end"),
            F.expr("max(delay) AS max_delay"),
            *(
                F.expr(
                    f"min(delay) FILTER (WHERE 100 * so_far >= {percentile} * in_all) AS days_to_{percentile}"
                )
                for percentile in (95, 99)
            ),
        )
    )


def find_debit_outliers(
    postings_df: DataFrame,
    period: Period,
    min_history: int = 8,
    iqr_multiplier: int = 3,
) -> DataFrame:
    """Return debits in ``period`` that are high outliers relative to the account's debits before the period.

    The threshold is the exact upper quartile plus ``iqr_multiplier`` times the interquartile range.
    """
    debits_df = postings_df.filter("debet_amount > 0")
    account_key = ["debet_account_rk"]
    history_df = debits_df.filter(F.col("oper_date") < period.first).select(
        *account_key, "debet_amount"
    )
    ranked_df = with_running_sum(
        history_df,
        HotKeys(history_df, account_key),
        ["debet_amount"],
        F.lit(1),
        "bigint",
    )
    quartiles = (
        F.expr(
            f"min(debet_amount) FILTER (WHERE 4 * running_sum >= {k} * whole_sum) AS q{k}"
        )
        for k in (1, 3)
    )
    thresholds_df = checkpoint(
        ranked_df.filter(F.col("whole_sum") >= min_history)
        .groupBy(*account_key, "whole_sum")
        .agg(*quartiles)
        .selectExpr(
            *account_key,
            f"q3 + {iqr_multiplier} * (q3 - q1) AS upper_limit",
            "whole_sum AS history_postings",
        )
    )
    return (
        join_lookup(
            debits_df.filter(period.holds("oper_date")),
            thresholds_df,
            account_key,
            "inner",
        )
        .filter("debet_amount > upper_limit")
        .withColumn("upper_limit", to_money("upper_limit"))
        .select(
            "oper_date",
            "credit_account_rk",
            *account_key,
            "debet_amount",
            "upper_limit",
            "history_postings",
        )
    )


def audit_sample(ledger: Ledger, certain_from_rub: int, seed: int = 0) -> DataFrame:
    """Sample distinct postings with probability proportional to their absolute debit in roubles.

    Debits of ``certain_from_rub`` or more are always included, and ``weight`` is the inverse inclusion
    probability. Sampling uses a hash of the posting, so it is deterministic across row orders and retries.
    """
    inclusion_probability = F.expr(
        f"least(1D, double(amount_rub) / {certain_from_rub})"
    )
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *POSTINGS.columns), 11) / 2.0**53
    )
    return (
        with_rouble_amounts(
            ledger.postings.filter("debet_amount <> 0"), ledger, sides=[DEBIT]
        )
        .select(*POSTINGS.columns, F.abs("debet_amount_rub").alias("amount_rub"))
        .filter(uniform_hash < inclusion_probability)
        .distinct()
        .withColumn("weight", 1 / inclusion_probability)
    )
