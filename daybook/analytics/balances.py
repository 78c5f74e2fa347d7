"""Account balance analytics, computed from balance spans without expanding to one row per day."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.accounts import balance_change, has_known_type
from daybook.functions.money import to_money, coalesce_zero, total
from daybook.ledger import Ledger
from daybook.operators.intervals import holds, latest, merge_adjacent, with_run_start
from daybook.operators.sets import union_by_name
from daybook.periods import Period
from daybook.plans.balances import opening_balances
from daybook.plans.legs import legs
from daybook.plans.marts import Marts
from daybook.plans.turnover import account_turnover, daily_sums
from daybook.schemas import BALANCE_AMOUNTS, DATE, LONG, MONEY, Field, TableSpec
from daybook.storage.scratch import checkpoint

BALANCE_INTERVALS = TableSpec(
    "dm",
    "dm_account_balance_interval_f",
    (
        Field("account_rk", LONG),
        Field("first_day", DATE),
        Field("last_day", DATE),
        *(Field(name, MONEY) for name in BALANCE_AMOUNTS),
    ),
    key=("account_rk", "first_day"),
)

# Maps each ageing report column to its predicate on age in days.
AGE_BANDS = {
    "age_0_29": "age < 30",
    "age_30_59": "age BETWEEN 30 AND 59",
    "age_60_89": "age BETWEEN 60 AND 89",
    "age_90_plus": "age >= 90",
}

_INTERVAL_COLUMNS = {"start": "first_day", "end": "last_day"}


def merge_balance_intervals(spans: DataFrame) -> DataFrame:
    """Compact the daily balance mart to one row per account and interval of unchanged balance."""
    return merge_adjacent(spans, "account_rk", BALANCE_AMOUNTS, **_INTERVAL_COLUMNS)


def compute_monthly_balance_stats(spans: DataFrame) -> DataFrame:
    """Compute the average, minimum and maximum daily rouble balance per account and month, ignoring nulls."""
    monthly_spans = spans.selectExpr(
        "*",
        "explode(sequence(trunc(first_day, 'month'), last_day, INTERVAL 1 MONTH)) AS month",
    ).selectExpr(
        "month",
        "account_rk",
        "balance_out_rub AS balance",
        "greatest(first_day, month) AS since",
        "datediff(least(last_day, last_day(month)), greatest(first_day, month)) + 1 AS held",
    )
    day_count_sql = "sum(IF(balance IS NULL, 0, held))"
    return monthly_spans.groupBy("month", "account_rk").agg(
        F.expr(f"int({day_count_sql}) AS days"),
        F.expr(
            f"try_divide(double(sum(balance * held)), {day_count_sql}) AS average_rub"
        ),
        F.expr("min(balance) AS min_rub"),
        F.expr("max(balance) AS max_rub"),
        F.expr(
            "min_by(since, struct(-balance, since)) FILTER (WHERE balance IS NOT NULL) AS max_on"
        ),
    )


def find_negative_balance_periods(marts: Marts) -> DataFrame:
    """Find each account's periods of consecutive days with a negative balance."""
    return (
        with_run_start(
            marts.spans().filter("balance_out < 0"), "account_rk", **_INTERVAL_COLUMNS
        )
        .groupBy("account_rk", "run_start")
        .agg(
            F.max("last_day").alias("last_day"),
            F.min(F.struct("balance_out", "first_day")).alias("lowest"),
        )
        .selectExpr(
            "account_rk",
            "run_start AS first_day",
            "last_day",
            "datediff(last_day, run_start) + 1 AS days",
            "lowest.balance_out AS lowest_balance",
            "lowest.first_day AS lowest_on",
            f"last_day = DATE '{marts.period.last}' AS ongoing",
        )
    )


def ageing(ledger: Ledger, period: Period) -> DataFrame:
    """Split each positive closing balance into age bands.

    Outflows are applied FIFO, so a balance consists of the most recent inflows. Each day is netted to
    one movement, and the opening balance counts as another. Account validity gaps don't reset ageing.
    """
    account_types = latest(
        ledger.accounts.filter(holds(period.last)), ["account_rk"], ["char_type"]
    )
    opening = ledger.balances.filter(F.col("on_date") == period.eve).drop("currency_rk")
    net_debit = coalesce_zero("debet_amount") - coalesce_zero("credit_amount")
    movements = (
        union_by_name(
            [daily_sums(ledger.postings.filter(period.holds("oper_date"))), opening]
        )
        .join(account_types.filter(has_known_type()), "account_rk")
        .withColumn(
            "movement",
            to_money(
                coalesce_zero("balance_out") + balance_change("char_type", net_debit)
            ),
        )
    )
    newest_first = Window.partitionBy("account_rk").orderBy(F.desc("on_date"))
    preceding_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    full_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        movements.withColumns(
            {
                "balance": to_money(F.sum("movement").over(full_window)),
                "covered": coalesce_zero(
                    F.sum(F.expr("greatest(movement, 0)")).over(preceding_window)
                ),
                "age": F.datediff(F.lit(period.last), "on_date"),
            }
        )
        .withColumn("used", F.expr("least(movement, balance - covered)"))
        .filter("used > 0")
        .groupBy("account_rk", "balance")
        .agg(
            *(
                total("used", band, where=predicate)
                for band, predicate in AGE_BANDS.items()
            ),
            F.min("on_date").alias("oldest_date"),
        )
    )


def find_dormant_accounts(ledger: Ledger, period: Period, idle_days: int) -> DataFrame:
    """Find accounts that are open at period end and have no postings in the last ``idle_days`` days."""
    cutoff_date = period.last - timedelta(days=idle_days)
    last_posted = (
        legs(ledger.postings.filter(F.col("oper_date") <= period.last))
        .groupBy("account_rk")
        .agg(F.max("on_date").alias("last_posted_on"))
    )
    dormant = checkpoint(
        latest(
            ledger.accounts.filter(holds(period.last)),
            ["account_rk"],
            ["account_number"],
        )
        .join(last_posted, "account_rk", "left")
        .filter(F.isnull("last_posted_on") | (F.col("last_posted_on") <= cutoff_date))
    )
    # Only dormant accounts need balances, and they have no turnover after the cutoff date.
    marts = Marts(
        period,
        ledger.accounts.join(dormant, "account_rk", "left_semi"),
        opening_balances(ledger, period.eve),
        account_turnover(ledger, Period(period.first, cutoff_date)),
    )
    return dormant.join(marts.balances([period.last]).drop("on_date"), "account_rk")
