"""Table write operations, each expressed as a query over a directory of Parquet tables.

Each query runs in a temporary warehouse and returns the resulting table contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.dates import month_start
from daybook.functions.money import totals
from daybook.ledger import Ledger
from daybook.operators.intervals import latest
from daybook.operators.sets import union_by_name
from daybook.operators.upsert import compact_changes, upsert_columns, upsert_rows
from daybook.periods import ONE_DAY, Period
from daybook.plans.legs import legs
from daybook.plans.turnover import daily_sums
from daybook.quarter import FEBRUARY, FIRST_WORKING_DAY, MARCH, OPENING_DAY, QUARTER
from daybook.schemas import (
    ACCOUNTS,
    BALANCES,
    DATE,
    LONG,
    MONEY,
    POSTINGS,
    Field,
    TableSpec,
)
from daybook.sources import feeds
from daybook.sources.archive import ArchivedDelivery
from daybook.sources.deliveries import LINE_ORDER
from daybook.storage.names import CATALOG_LOCK
from daybook.storage.table import Table
from daybook.storage.warehouse import Warehouse

MONTHLY_TURNOVER = TableSpec(
    "dm",
    "dm_account_month_f",
    (
        Field("from_date", DATE),
        Field("to_date", DATE),
        Field("account_rk", LONG),
        Field("credit_amount", MONEY),
        Field("debet_amount", MONEY),
    ),
    partition_by=("from_date", "to_date"),
)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full posting table in place through the warehouse."""
    return _register_source_table(spark, data_dir, POSTINGS).read()


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming rows to the posting history by column name, keeping duplicates."""
    table = _register_source_table(spark, data_dir, POSTINGS)
    table.append(_read_valid_rows(spark, data_dir, feeds.POSTING_FEED))
    return table.read()


def upsert_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming rows for an upsert, keeping the latest row for each account version."""
    incoming_df = _read_valid_rows(spark, data_dir, feeds.ACCOUNT_FEED)
    return ACCOUNTS.conform(
        latest(
            incoming_df, ACCOUNTS.key, ACCOUNTS.value_columns, by=F.struct(*LINE_ORDER)
        )
    )


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming account versions into the account table as whole rows."""
    table = _register_source_table(spark, data_dir, ACCOUNTS)
    table.overwrite(
        upsert_rows(table.read(), upsert_last_wins(spark, data_dir), ACCOUNTS.key)
    )
    return table.read()


def upsert_partial_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming rows into the balance table, setting only the columns in each row's source file."""
    table = _register_source_table(spark, data_dir, BALANCES)
    changes_df = compact_changes(
        _read_valid_rows(spark, data_dir, feeds.BALANCE_FEED), BALANCES, LINE_ORDER
    )
    table.overwrite(upsert_columns(table.read(), changes_df, BALANCES))
    return table.read()


def insert_select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the unconverted daily sums of all postings into the turnover mart, leaving its rouble columns null."""
    table = Warehouse.temporary(spark).table(schemas.TURNOVER_MART)
    table.append(daily_sums(Ledger.from_folder(spark, data_dir).postings))
    return table.read()


def truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the balance table with its own opening-day snapshot."""
    table = _register_source_table(spark, data_dir, BALANCES)
    table.overwrite(table.read([OPENING_DAY]))
    return table.read()


def drop_recreate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the posting table by truncating it and appending the incoming rows."""
    table = _register_source_table(spark, data_dir, POSTINGS)
    table.truncate()
    table.append(_read_valid_rows(spark, data_dir, feeds.POSTING_FEED))
    return table.read()


def replace_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the first working day's partition with the postings received by the end of that day."""
    table = _register_source_table(spark, data_dir, POSTINGS)
    day = FIRST_WORKING_DAY
    end_of_day_ledger = Ledger.from_folder(spark, data_dir).received_before(
        day + ONE_DAY
    )
    table.replace(end_of_day_ledger.postings.filter(F.col("oper_date") == day), [day])
    return table.read()


def replace_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly account turnover as of 1 March, then refresh only the February partition."""

    def aggregate_monthly_turnover(ledger: Ledger, period: Period) -> DataFrame:
        month_bounds = month_start("on_date").alias("from_date"), F.last_day(
            "on_date"
        ).alias("to_date")
        legs_df = legs(ledger.postings.filter(period.holds("oper_date")))
        return legs_df.groupBy(*month_bounds, "account_rk").agg(
            *totals("credit_amount", "debet_amount")
        )

    ledger = Ledger.from_folder(spark, data_dir)
    table = Warehouse.temporary(spark).table(MONTHLY_TURNOVER)
    table.overwrite(
        aggregate_monthly_turnover(ledger.received_before(MARCH.first), QUARTER)
    )
    table.replace(aggregate_monthly_turnover(ledger, FEBRUARY), [FEBRUARY])
    return table.read()


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create missing tables alongside the detail layer and return each table's catalog name, schema and row count."""
    warehouse = Warehouse.temporary(spark).adopt(data_dir)
    specs = [*schemas.DETAIL_TABLES, *schemas.MARTS]
    warehouse.create(specs)

    def describe_table(name: str) -> DataFrame:
        df = warehouse.sql(f"TABLE {name}")
        schema_ddl = F.lit(", ".join(map(" ".join, df.dtypes))).alias("columns")
        return df.agg(
            F.lit(name).alias("table_name"), schema_ddl, F.count("*").alias("row_count")
        )

    with CATALOG_LOCK:
        return union_by_name(
            describe_table(f"{spec.namespace}.{spec.name}") for spec in specs
        )


def clone_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty table from the stored account table's definition, then copy all account versions into it."""
    warehouse = Warehouse.temporary(spark).adopt(data_dir, [ACCOUNTS])
    (source,) = warehouse.tables()
    target = warehouse.table(source.spec.like("md_account_copy_d"))
    target.create()
    target.append(source.read())
    return target.read()


def _register_source_table(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> Table:
    return Warehouse.temporary(spark).adopt(data_dir, [spec]).table(spec)


def _read_valid_rows(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> DataFrame:
    return ArchivedDelivery(spark, data_dir).checked(feed).rows
