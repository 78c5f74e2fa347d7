"""Predefined analytics queries over a directory of Parquet tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics import (
    activity,
    balances,
    estimates,
    flows,
    forecast,
    habits,
    models,
)
from daybook.ledger import Ledger
from daybook.periods import Period
from daybook.plans.marts import Marts
from daybook.quarter import MARCH, QUARTER
from daybook.storage.warehouse import Warehouse


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average, minimum and maximum daily rouble balance per account and month."""
    return balances.compute_monthly_balance_stats(
        _build_quarter_marts(spark, data_dir).spans()
    )


def negative_balance_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive days with a negative balance during the quarter."""
    return balances.find_negative_balance_periods(_build_quarter_marts(spark, data_dir))


def balance_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the quarter's daily balances as intervals of unchanged balance."""
    table = Warehouse.temporary(spark).table(balances.BALANCE_INTERVALS)
    table.overwrite(
        balances.merge_balance_intervals(_build_quarter_marts(spark, data_dir).spans())
    )
    return table.read()


def balance_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split positive quarter-end balances into age bands."""
    return balances.ageing(Ledger.from_folder(spark, data_dir), QUARTER)


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that are open at quarter end and have no postings in the last 60 days."""
    return balances.find_dormant_accounts(
        Ledger.from_folder(spark, data_dir), QUARTER, idle_days=60
    )


def daily_posted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of postings and posted accounts for each day of the quarter."""
    return activity.count_daily_posted_accounts(
        _read_postings(spark, data_dir), QUARTER
    )


def rolling_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day and 30-day turnover per account and posting date."""
    return activity.compute_rolling_turnover(
        _read_postings(spark, data_dir), spans=[7, 30]
    )


def account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts connected by recurring postings in both directions."""
    return flows.find_account_clusters(_read_postings(spark, data_dir))


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the posting graph."""
    return flows.compute_pagerank(_read_postings(spark, data_dir))


def trace_unknown_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find known accounts reachable by funds from unknown accounts."""
    ledger = Ledger.from_folder(spark, data_dir)
    return flows.trace_unknown_funds(ledger.postings, ledger.accounts)


def circular_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-day transfer cycles across three accounts."""
    return flows.circular_flows(_read_postings(spark, data_dir))


def approx_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct counterparties per account and month."""
    return estimates.counterparties(_read_postings(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate daily, weekly and monthly active accounts."""
    sketch_table = Warehouse.temporary(spark).table(estimates.ACTIVITY_SKETCHES)
    sketch_table.overwrite(
        estimates.build_activity_sketches(_read_postings(spark, data_dir))
    )
    return estimates.estimate_active_accounts(
        sketch_table.read(), QUARTER, spans=[1, 7, 30]
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 debit amounts per ledger account and currency."""
    ledger = Ledger.from_folder(spark, data_dir)
    return estimates.estimate_debit_quantiles(
        ledger.postings, ledger.accounts, {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which accounts have at least 1% of a month's posting legs."""
    return estimates.find_heavy_hitter_accounts(
        _read_postings(spark, data_dir), share=0.01
    )


def account_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each account as active or passive from its posting behaviour."""
    ledger = Ledger.from_folder(spark, data_dir)
    return models.predict_account_types(ledger.postings, ledger.accounts)


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into eight segments by posting behaviour."""
    return models.segment_accounts(_read_postings(spark, data_dir), count=8)


def ledger_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual leg counts for the quarter's last two weeks, training on the earlier weeks."""
    ledger = Ledger.from_folder(spark, data_dir)
    horizon = Period.after(QUARTER.last - timedelta(weeks=2), QUARTER.last)
    return forecast.forecast_legs(
        ledger.postings, ledger.accounts, Period(QUARTER.first, horizon.eve), horizon
    )


def suggest_credit_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three credit accounts per debit account, based on postings before March."""
    ledger = Ledger.from_folder(spark, data_dir)
    return habits.predict_credit_accounts(
        ledger.postings, ledger.accounts, before=MARCH.first, places=3
    )


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each posting from its amount, timing and ledger account pair."""
    ledger = Ledger.from_folder(spark, data_dir)
    return habits.compute_anomaly_scores(ledger.postings, ledger.accounts)


def _read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ledger.from_folder(spark, data_dir).postings


def _build_quarter_marts(spark: SparkSession, data_dir: str) -> Marts:
    return Marts.of(Ledger.from_folder(spark, data_dir), QUARTER)
