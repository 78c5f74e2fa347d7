"""Predefined queries that run the jobs over a directory of Parquet tables.

Each query runs against a temporary warehouse and returns the persisted result.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook import schemas
from daybook.controls.mart_lag import compute_mart_lag
from daybook.functions.money import total, totals
from daybook.jobs import exchange, load, restate
from daybook.jobs.intake import FILE_LOG
from daybook.jobs.marts import MART_STEP, SKIPPED_VERSIONS, MartBuilder
from daybook.jobs.month_end import close_month, run_month_end
from daybook.jobs.withdraw import withdraw_files
from daybook.ledger import Ledger
from daybook.operators.intervals import latest
from daybook.operators.sets import changed_sums, union_snapshots, union_by_name
from daybook.operators.upsert import change_feed, compact_changes
from daybook.parallel import run_concurrently
from daybook.periods import Period
from daybook.plans.form101 import TOTAL_CHANGES
from daybook.plans.rates import RateOverlapPolicy
from daybook.quarter import (
    FEBRUARY,
    FIRST_WORKING_DAY,
    JANUARY,
    MARCH,
    OPENING_DAY,
    QUARTER,
    REPORT_DATES,
)
from daybook.sources import feeds
from daybook.sources.archive import ArchivedDelivery
from daybook.sources.csv_export import read_export
from daybook.sources.deliveries import LINE_ORDER, DirectorySource
from daybook.storage.warehouse import Warehouse

# The delivered files contain the data for the April close.
_APRIL_REPORT_DATE = date(2018, 5, 1)


def load_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload the posting table from the delivered files, and return it."""
    return _load_feed(spark, data_dir, feeds.POSTING_FEED)


def load_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance snapshots after upserting the delivered files."""
    return _load_feed(spark, data_dir, feeds.BALANCE_FEED)


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account versions after upserting the delivered files."""
    return _load_feed(spark, data_dir, feeds.ACCOUNT_FEED)


def load_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currencies after upserting the delivered Windows-1252 files."""
    return _load_feed(spark, data_dir, feeds.CURRENCY_FEED)


def load_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange rates after upserting new and corrected rates."""
    return _load_feed(spark, data_dir, feeds.RATE_FEED)


def load_ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart of accounts after upserting files with all or a subset of its columns."""
    return _load_feed(spark, data_dir, feeds.CHART_FEED)


def job_load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six feeds from a directory of CSV files, and return file, line and row counts."""
    input_dir = ArchivedDelivery(spark, data_dir).restore(feeds.DETAIL_FEEDS)
    warehouse = Warehouse.temporary(spark).adopt(data_dir)
    return load.summarise_loads(
        load.load_all(warehouse, DirectorySource(spark, input_dir))
    )


def append_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental posting load twice on the same files, and return daily control totals."""
    warehouse = Warehouse.temporary(spark).adopt(data_dir, [schemas.POSTINGS])
    source = ArchivedDelivery(spark, data_dir)
    first_load = load.append_new_files(warehouse, source, feeds.POSTING_FEED)
    second_load = load.append_new_files(warehouse, source, feeds.POSTING_FEED)
    amount_cols = ["credit_amount", "debet_amount"]
    counts_before = first_load.before.groupBy("oper_date").agg(
        F.count("*").alias("rows_before")
    )
    return (
        second_load.after.groupBy("oper_date")
        .agg(F.count("*").alias("rows_after"), *totals(*amount_cols))
        .join(counts_before, "oper_date", "left")
        .fillna(0, "rows_before")
        .selectExpr(
            "oper_date",
            "rows_before",
            "rows_after - rows_before AS rows_added",
            *amount_cols,
        )
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines from all feeds, and return each with its rejection reason."""
    warehouse = Warehouse.temporary(spark)
    load.quarantine(warehouse, ArchivedDelivery(spark, data_dir))
    return (
        warehouse.table(load.QUARANTINE)
        .read()
        .select("table_name", "file_id", "line_no", "reason")
    )


def checked_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation status, first invalid line and reasons, including files that match no feed."""
    warehouse = Warehouse.temporary(spark)
    load.validate_delivery(
        warehouse,
        ArchivedDelivery(spark, data_dir),
        [*feeds.DETAIL_FEEDS, feeds.FORM101_FEED],
    )
    source_cols = "IF(branch_id IS NULL, table_name, NULL) AS table_name", "branch_id"
    validation_cols = (
        "verdict",
        "data_lines",
        "bad_lines",
        "first_bad_line",
        "first_reason",
        "reasons",
    )
    return (
        warehouse.table(FILE_LOG)
        .read()
        .selectExpr("source", "file_id", *source_cols, *validation_cols)
    )


def job_withdraw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery, roll back each feed's longest file, and summarise the changes to each table."""
    warehouse = Warehouse.temporary(spark).adopt(data_dir)
    restate.apply_corrections(warehouse, ArchivedDelivery(spark, data_dir))
    ledger_before = warehouse.ledger()
    sort_key = F.struct("data_lines", F.bitwise_not("file_id"))
    accepted_files = warehouse.table(FILE_LOG).read().filter("verdict = 'accepted'")
    longest_files = latest(
        accepted_files, ["table_name"], ["file_id", "file_name"], by=sort_key
    )
    withdraw_files(
        Warehouse(spark, warehouse.root),
        [row.file_name for row in longest_files.collect()],
    )
    changes = union_by_name(
        _summarise_table_change(spec, ledger_before, warehouse.ledger())
        for spec in schemas.DETAIL_TABLES
    )
    return changes.join(longest_files, "table_name", "left").select(
        "table_name", "file_id", *changes.columns[1:]
    )


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance load's inserts, updates and no-ops, with before and after values."""
    feed = feeds.BALANCE_FEED
    source_df = ArchivedDelivery(spark, data_dir).checked(feed).rows
    target_df = Ledger.from_folder(spark, data_dir).balances
    return (
        change_feed(
            target_df, compact_changes(source_df, feed.table, LINE_ORDER), feed.table
        )
        .withColumnRenamed("change_count", "line_count")
        .selectExpr(
            "*",
            "last_position.file_id AS last_file_id",
            "last_position.line_no AS last_line_no",
        )
        .drop("last_position")
    )


def opening_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance mart after resetting it to the opening day's source balances."""
    marts = _create_mart_builder(spark, data_dir)
    marts.open_balances(OPENING_DAY, RateOverlapPolicy.REPEAT)
    return marts.balances.read()


def account_turnover_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the turnover mart for the first working day of the year."""
    marts = _create_mart_builder(spark, data_dir)
    marts.fill_turnover(Period.of_day(FIRST_WORKING_DAY), RateOverlapPolicy.REPEAT)
    return marts.turnover.read()


def account_turnover_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the turnover mart for January."""
    marts = _create_mart_builder(spark, data_dir)
    marts.fill_turnover(JANUARY, RateOverlapPolicy.REPEAT)
    return marts.turnover.read()


def account_balance_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balances for 1 January, rolled forward from the stored opening balances."""
    marts = _create_mart_builder(spark, data_dir)
    day = JANUARY.first
    run_concurrently(
        spark,
        lambda: marts.open_balances(OPENING_DAY, RateOverlapPolicy.REPEAT),
        lambda: marts.fill_turnover(Period.of_day(day), RateOverlapPolicy.REPEAT),
    )
    marts.fill_balance_day(day)
    return marts.balances.read([day])


def account_balance_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the balance mart for the opening day and every day of January."""
    marts = _create_mart_builder(spark, data_dir)
    marts.build(OPENING_DAY, JANUARY, report_dates=[])
    return marts.balances.read()


def form101(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Form 101 for January, built from the stored turnover and balance marts."""
    return _build_january(spark, data_dir).reports.read()


def job_build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build January's three marts, and return control totals per mart and day."""
    return _build_january(spark, data_dir).control_totals()


def job_close_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the quarter's months in three separate runs, and return the stored reports and daily totals."""
    location = Warehouse.temporary(spark).adopt(data_dir).root
    for report_date in REPORT_DATES:
        warehouse = Warehouse(spark, location)
        close_month(warehouse, report_date, start_afresh=report_date == REPORT_DATES[0])
    return MartBuilder(warehouse.ledger(), warehouse).stored_figures()


def passed_over_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlapping rates and account versions skipped in the quarter's balances, with the affected days."""
    marts = _create_mart_builder(spark, data_dir)
    marts.list_passed_over(QUARTER)
    return (
        marts.warehouse.table(SKIPPED_VERSIONS)
        .read()
        .drop(*SKIPPED_VERSIONS.partition_by)
    )


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarter, append the delivered postings, and use SQL to find the days on which the marts are stale."""
    warehouse = Warehouse.temporary(spark).adopt(data_dir)
    MartBuilder(warehouse.ledger(), warehouse).build(
        OPENING_DAY, QUARTER, REPORT_DATES[-1:]
    )
    load.append_new_files(
        warehouse.attach(), ArchivedDelivery(spark, data_dir), feeds.POSTING_FEED
    )
    return compute_mart_lag(warehouse)


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end log messages for each of the three mart steps in January's build."""
    log_df = _build_january(spark, data_dir).warehouse.log.read()
    period_window = Window.partitionBy(F.substring_index("log_info", ": ", -1))
    position = F.row_number().over(period_window.orderBy("log_id")).alias("position")
    mart_step_pattern = "% " + MART_STEP.format(mart="%", period="%")
    return log_df.filter(F.col("log_info").like(mart_step_pattern)).select(
        position, "*"
    )


def form101_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Form 101 for the quarter's three months, carrying balances forward between months."""
    marts = _create_mart_builder(spark, data_dir)
    marts.backfill_form101(OPENING_DAY, REPORT_DATES)
    return marts.reports.read()


def form101_replace_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two overlapping reports as of 1 March, then rerun only the second."""
    marts = _create_mart_builder(spark, data_dir)
    initial_marts = MartBuilder(
        marts.ledger.received_before(MARCH.first), marts.warehouse
    )
    initial_marts.backfill_form101(OPENING_DAY, [MARCH.first, MARCH.last])
    marts.backfill_form101(OPENING_DAY, [MARCH.last])
    return marts.reports.read()


def job_export_form101(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the quarter's reports twice to the same directory, and read back the exported values."""
    marts = _create_mart_builder(spark, data_dir)
    marts.backfill_form101(OPENING_DAY, REPORT_DATES)
    export_dir = marts.warehouse.root / "export"
    exchange.export_form101(marts.warehouse, export_dir)
    exchange.export_form101(marts.warehouse, export_dir)
    return read_export(spark, schemas.FORM101, export_dir)


def job_import_form101(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a directory of branch files into the copy of the report table, and return it."""
    warehouse = Warehouse.temporary(spark)
    exchange.import_form101(
        warehouse, ArchivedDelivery(spark, data_dir).restore([feeds.FORM101_FEED])
    )
    return warehouse.table(schemas.FORM101_COPY).read()


def job_files_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close April from the delivered files, and return the re-imported report."""
    warehouse = Warehouse.temporary(spark).adopt(data_dir)
    source = ArchivedDelivery(spark, data_dir)
    run_month_end(
        warehouse,
        source,
        _APRIL_REPORT_DATE,
        warehouse.root / "export",
        start_afresh=True,
    )
    return warehouse.table(schemas.FORM101_COPY).read()


def late_posting_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close January as of 1 February, apply late-arriving postings, and return the changed balances."""
    marts = _create_mart_builder(spark, data_dir)
    close_date = FEBRUARY.first
    initial_marts = MartBuilder(
        marts.ledger.received_before(close_date), marts.warehouse
    )
    initial_marts.build(OPENING_DAY, JANUARY, report_dates=[])
    return restate.restate_late_postings(
        marts, marts.ledger.received_since(close_date), JANUARY
    )


def rate_correction_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load corrected rates, revalue the quarter's stored turnover, and return the changes."""
    marts = _create_mart_builder(spark, data_dir)
    warehouse = marts.warehouse.adopt(data_dir, [schemas.RATES])
    _, rate_load = run_concurrently(
        spark,
        lambda: marts.fill_turnover(QUARTER),
        lambda: load.load(
            warehouse, ArchivedDelivery(spark, data_dir), feeds.RATE_FEED
        ),
    )
    corrected_marts = MartBuilder(
        marts.ledger.with_table(schemas.RATES, rate_load.after), warehouse
    )
    return restate.revalue_turnover(corrected_marts, rate_load.before, QUARTER)


def refresh_reports_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarter, refresh it after the delivery, and return the changed report rows."""
    warehouse = Warehouse.temporary(spark).adopt(data_dir)
    marts = MartBuilder(warehouse.ledger(), warehouse)
    marts.build(OPENING_DAY, QUARTER, REPORT_DATES)
    old_reports = marts.reports.read()
    restate.refresh_after_delivery(
        warehouse, ArchivedDelivery(spark, data_dir), QUARTER, REPORT_DATES
    )
    return changed_sums(
        union_snapshots(old_reports, marts.reports.read()),
        schemas.REPORT_ROW_KEY,
        TOTAL_CHANGES,
    )


def _load_feed(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> DataFrame:
    warehouse = Warehouse.temporary(spark).adopt(data_dir, [feed.table])
    return load.load(warehouse, ArchivedDelivery(spark, data_dir), feed).after


def _summarise_table_change(
    spec: schemas.TableSpec, before: Ledger, after: Ledger
) -> DataFrame:
    """Return a table's before and after row counts, the number of updated keys, and the new control total."""
    snapshots = union_snapshots(before.table(spec), after.table(spec)).withColumn(
        "is_changed", F.lit(False)
    )
    if spec.key:
        values = F.struct(*spec.value_columns)
        key_window = Window.partitionBy(*spec.key).orderBy("is_new")
        snapshots = snapshots.withColumn(
            "is_changed", values != F.lag(values).over(key_window)
        )
    amount_col = schemas.CONTROL_COLUMNS.get(spec)
    control_aggs = [total(amount_col, "control_total", "is_new")] if amount_col else []
    count_conditions = {
        "rows_before": "NOT is_new",
        "rows_after": "is_new",
        "rows_changed": "is_changed",
    }
    count_aggs = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in count_conditions.items()
    )
    return snapshots.agg(
        F.lit(spec.name).alias("table_name"), *count_aggs, *control_aggs
    )


def _create_mart_builder(spark: SparkSession, data_dir: str) -> MartBuilder:
    return MartBuilder(Ledger.from_folder(spark, data_dir), Warehouse.temporary(spark))


def _build_january(spark: SparkSession, data_dir: str) -> MartBuilder:
    marts = _create_mart_builder(spark, data_dir)
    marts.build(OPENING_DAY, JANUARY, report_dates=[FEBRUARY.first])
    return marts
