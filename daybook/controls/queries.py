"""Built-in data quality queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.controls import integrity, postings, run_log, versions
from daybook.ledger import Ledger, read_table
from daybook.operators.constraints import constraint_violations
from daybook.operators.sets import union_by_name
from daybook.operators.upsert import compact_changes, upsert_columns
from daybook.plans.marts import Marts
from daybook.quarter import MARCH, QUARTER
from daybook.schemas import BALANCES, DETAIL_TABLES
from daybook.sources.archive import ArchivedDelivery
from daybook.sources.deliveries import LINE_ORDER
from daybook.sources.feeds import BALANCE_FEED
from daybook.storage.audit_log import ETL_LOG
from daybook.storage.warehouse import Warehouse


def account_interval_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps, gaps and inverted validity intervals in account versions."""
    return versions.find_interval_errors(Ledger.from_folder(spark, data_dir).accounts)


def account_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the account history to a separate table, removing overlaps and redundant versions."""
    history_table = Warehouse.temporary(spark).table(versions.CLEAN_ACCOUNTS)
    history_table.overwrite(
        versions.repair_account_history(Ledger.from_folder(spark, data_dir).accounts)
    )
    return history_table.read()


def account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all changes to account number, type and currency."""
    return versions.find_attribute_changes(Ledger.from_folder(spark, data_dir).accounts)


def account_currency_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posted accounts whose currency is missing, ambiguous or inconsistent."""
    return integrity.find_currency_conflicts(Ledger.from_folder(spark, data_dir))


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan foreign keys in the six detail tables."""
    return integrity.check_referential_integrity(Ledger.from_folder(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each declared constraint in the six detail tables."""
    ledger = Ledger.from_folder(spark, data_dir)
    return union_by_name(
        constraint_violations(ledger.table(spec), spec) for spec in DETAIL_TABLES
    )


def postings_outside_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find turnover on unknown, unopened or closed accounts."""
    ledger = Ledger.from_folder(spark, data_dir)
    return integrity.find_turnover_outside_validity(ledger.postings, ledger.accounts)


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile computed quarter-end balances with the source system's snapshot."""
    ledger = Ledger.from_folder(spark, data_dir)
    quarter_end = QUARTER.last
    is_quarter_end = F.col("on_date") == quarter_end
    updates_df = (
        ArchivedDelivery(spark, data_dir)
        .checked(BALANCE_FEED)
        .rows.filter(is_quarter_end)
    )
    reported_df = upsert_columns(
        ledger.balances.filter(is_quarter_end),
        compact_changes(updates_df, BALANCES, LINE_ORDER),
        BALANCES,
    )
    return integrity.reconcile_balances(
        Marts.of(ledger, QUARTER).balances([quarter_end]), reported_df, quarter_end
    )


def double_entry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each day's debits equal its credits in roubles."""
    return postings.double_entry(Ledger.from_folder(spark, data_dir))


def repeated_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate postings."""
    return postings.repeated(Ledger.from_folder(spark, data_dir).postings)


def reversed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings that were reversed within seven days."""
    return postings.find_reversed_postings(
        Ledger.from_folder(spark, data_dir).postings, days=7
    )


def posting_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute posting arrival delay statistics per business date."""
    return postings.lateness(Ledger.from_folder(spark, data_dir).postings)


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find March debits that are high outliers relative to the account's debit history."""
    return postings.find_debit_outliers(
        Ledger.from_folder(spark, data_dir).postings, MARCH
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample that includes every debit of a million roubles or more."""
    return postings.audit_sample(
        Ledger.from_folder(spark, data_dir), certain_from_rub=1_000_000
    )


def log_step_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each logged step run with its duration and completion status."""
    return run_log.get_step_runs(read_table(spark, data_dir, ETL_LOG))


def log_steps_to_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find steps whose latest attempt did not complete."""
    return run_log.find_steps_to_restart(read_table(spark, data_dir, ETL_LOG))
