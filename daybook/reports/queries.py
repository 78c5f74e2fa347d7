"""Predefined report queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.jobs.restate import apply_corrections
from daybook.ledger import Ledger
from daybook.periods import Period
from daybook.plans.marts import Marts
from daybook.quarter import JANUARY, MONTHS, OPENING_DAY, QUARTER
from daybook.reports import accounts, branches, currency, form101_views, ledger_totals
from daybook.reports.restatement import Restatement
from daybook.sources.archive import ArchivedDelivery
from daybook.sources.feeds import FORM101_FEED
from daybook.storage.warehouse import Warehouse


def account_turnover_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's opening balance, debits, credits and closing balance for January."""
    return form101_views.turnover_sheet(
        Marts.of(Ledger.from_folder(spark, data_dir), JANUARY)
    )


def form101_counted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build January's Form 101 from deduplicated account versions and chart rows."""
    ledger = Ledger.from_folder(spark, data_dir)
    return form101_views.deduplicated_form101(Marts.of(ledger, JANUARY), ledger.chart)


def form101_double_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that January's Form 101 counts more than once, with the overstated amounts."""
    ledger = Ledger.from_folder(spark, data_dir)
    return form101_views.double_counts(Marts.of(ledger, JANUARY), ledger.chart)


def form101_equation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the quarter's report rows whose opening balance and turnover do not reconcile to the closing balance."""
    ledger = Ledger.from_folder(spark, data_dir)
    return form101_views.find_closing_balance_mismatches(
        Marts.of(ledger, QUARTER).form101(ledger.chart, MONTHS)
    )


def form101_carry_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that cause carry-forward mismatches in the February or March opening balances."""
    ledger = Ledger.from_folder(spark, data_dir)
    return form101_views.find_carry_forward_mismatches(
        Marts.of(ledger, QUARTER), ledger.chart, MONTHS
    )


def form101_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return January's Form 101 totals with subtotals by first-order account and chapter."""
    ledger = Ledger.from_folder(spark, data_dir)
    return form101_views.with_subtotals(
        Marts.of(ledger, JANUARY).form101(ledger.chart, [JANUARY])
    )


def explain_restated_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute changes in the quarter's Form 101 figures to the source lines that caused them."""
    warehouse = Warehouse.temporary(spark).adopt(data_dir)
    before = warehouse.ledger()
    load_results = apply_corrections(warehouse, ArchivedDelivery(spark, data_dir))
    source_lines = {name: result.files.rows for name, result in load_results.items()}
    return Restatement(
        before, warehouse.ledger(), source_lines, QUARTER, MONTHS
    ).explain()


def daily_trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rouble turnover and closing balance per ledger account for the quarter."""
    return ledger_totals.daily_trial_balance(_load_quarter_marts(spark, data_dir))


def correspondence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly posting counts and rouble totals for each pair of ledger accounts."""
    return ledger_totals.correspondence_matrix(Ledger.from_folder(spark, data_dir))


def turnover_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of the quarter's turnover over month, ledger account and currency."""
    return ledger_totals.turnover_cube(_load_quarter_marts(spark, data_dir))


def top_accounts_by_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by turnover per month and ledger account."""
    return ledger_totals.top_accounts(_load_quarter_marts(spark, data_dir), places=10)


def accounts_valid_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account register as of 31 January."""
    return accounts.register(Ledger.from_folder(spark, data_dir), JANUARY.last)


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account's statement of postings after the opening day."""
    return accounts.statements(Ledger.from_folder(spark, data_dir), OPENING_DAY)


def daily_rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rate gaps, overlaps and applied rates per currency, from the opening day to quarter end."""
    return currency.rate_calendar(
        Ledger.from_folder(spark, data_dir), Period(OPENING_DAY, QUARTER.last)
    )


def default_rate_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter's foreign-currency turnover booked at the default rate of 1."""
    return currency.default_rate_exposure(Ledger.from_folder(spark, data_dir), QUARTER)


def currency_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare booked and revalued rouble balances of foreign-currency accounts at each month end."""
    ledger = Ledger.from_folder(spark, data_dir)
    return currency.revaluation(
        Marts.of(ledger, QUARTER), ledger.rates, [month.last for month in MONTHS]
    )


def currency_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bank's daily position in each currency for the quarter."""
    return currency.position(_load_quarter_marts(spark, data_dir))


def consolidate_branch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate each branch's latest accepted export into the bank's Form 101."""
    return branches.consolidate(ArchivedDelivery(spark, data_dir).checked(FORM101_FEED))


def report_export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between each branch's last two accepted exports."""
    return branches.export_differences(
        ArchivedDelivery(spark, data_dir).checked(FORM101_FEED)
    )


def report_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines in the branch exports that fail arithmetic checks."""
    return branches.find_rule_violations(
        ArchivedDelivery(spark, data_dir).checked(FORM101_FEED)
    )


def _load_quarter_marts(spark: SparkSession, data_dir: str) -> Marts:
    return Marts.of(Ledger.from_folder(spark, data_dir), QUARTER)
