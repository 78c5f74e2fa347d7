"""Load source files into the detail tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import utc_now
from daybook.jobs.intake import (
    FILE_LOG,
    FileIngestion,
    add_received_at,
    build_file_log_rows,
)
from daybook.operators.sets import union_by_name
from daybook.operators.upsert import compact_changes, upsert_columns
from daybook.parallel import run_concurrently
from daybook.periods import days_in
from daybook.schemas import TEXT, Field
from daybook.sources.deliveries import LINE_ORDER, LINES, FileSource
from daybook.sources.feeds import DETAIL_FEEDS, Feed
from daybook.sources.validation import ValidationResult, bad_lines, check_files
from daybook.storage.table import Table
from daybook.storage.warehouse import Warehouse

QUARANTINE = LINES.like(
    "quarantined_lines",
    Field("table_name", TEXT),
    Field("reason", TEXT),
    namespace="logs",
)

# Commit metadata key identifying the ``load_all`` run that wrote a table.
_LOAD_RUN_KEY = "load_run"


@dataclass(frozen=True)
class LoadResult:
    """File validation results for one load, with table snapshots from before and after it."""

    table_name: str
    files: ValidationResult
    before: DataFrame
    after: DataFrame


def load(
    warehouse: Warehouse, delivery: FileSource, feed: Feed, marks: Mapping | None = None
) -> LoadResult:
    """Load one feed, upserting if the table has a key and overwriting it otherwise.

    Files are validated first; invalid files are logged and skipped.
    """
    table = warehouse.table(feed.stored_table)
    feed_table = warehouse.table(feed.table)
    with warehouse.log.step(f"loading {feed.name}"):
        before_df = feed_table.read()
        ingestion = FileIngestion(warehouse, feed, table, afresh=not feed.table.key)
        validation = ingestion.check(delivery.files(feed))
        marks = {**ingestion.history.marks, **(marks or {})}
        if feed.table.key:
            _upsert(table, validation.rows, marks)
        else:
            table.overwrite(add_received_at(validation.rows), marks)
    return LoadResult(feed.name, validation, before_df, feed_table.read())


def append_new_files(
    warehouse: Warehouse, delivery: FileSource, feed: Feed
) -> LoadResult:
    """Append rows from files that are not yet loaded, leaving existing rows unchanged.

    Each file is loaded exactly once, even if the job is interrupted or a stream uses the same directory.
    """
    table = warehouse.table(feed.stored_table)
    feed_table = warehouse.table(feed.table)
    with warehouse.log.step(f"appending to {feed.name}"):
        before_df = feed_table.read()
        ingestion = FileIngestion(warehouse, feed, table)
        validation = ingestion.check(ingestion.new_among(delivery.files(feed)))
        table.append(add_received_at(validation.rows), ingestion.history.marks)
    return LoadResult(feed.name, validation, before_df, feed_table.read())


def load_all(
    warehouse: Warehouse, delivery: FileSource, resume: bool = False
) -> list[LoadResult]:
    """Create the detail layer and load its six feeds concurrently.

    Files that match no feed are logged as unclaimed, and a failed feed does not block the
    others. With ``resume``, continue the last run instead of starting a new one, skipping the
    tables it already committed.
    """
    runs = warehouse.runs("load")
    run_id = runs.last_number()
    if not (resume and run_id):
        run_id = runs.add({"tables": [feed.name for feed in DETAIL_FEEDS]})
    with warehouse.log.step("loading the detail layer"):
        warehouse.create(feed.table for feed in DETAIL_FEEDS)
        pending = [
            feed
            for feed in DETAIL_FEEDS
            if warehouse.table(feed.table).marks().get(_LOAD_RUN_KEY) != run_id
        ]
        tasks = (
            partial(load, warehouse, delivery, feed, {_LOAD_RUN_KEY: run_id})
            for feed in pending
        )
        return run_concurrently(
            warehouse.spark,
            *tasks,
            partial(log_unclaimed, warehouse, delivery, DETAIL_FEEDS),
        )[:-1]


def validate_delivery(
    warehouse: Warehouse, delivery: FileSource, feeds: Sequence[Feed] = DETAIL_FEEDS
) -> DataFrame:
    """Log and return validation results for all files, including those matching no feed, without loading data."""

    def validate_feed(feed: Feed) -> DataFrame:
        return build_file_log_rows(
            check_files(delivery.files(feed), feed, keep=lambda lines: lines), feed
        )

    with warehouse.log.step("checking delivered files"):
        tasks = (partial(validate_feed, feed) for feed in feeds)
        results = run_concurrently(
            warehouse.spark, *tasks, partial(_find_unmatched_files, delivery, feeds)
        )
        log_rows = FILE_LOG.conform(
            union_by_name(df for df in results if df is not None)
        )
        warehouse.table(FILE_LOG).append(log_rows)
    return log_rows


def log_unclaimed(
    warehouse: Warehouse, delivery: FileSource, feeds: Sequence[Feed]
) -> None:
    if (unmatched_files := _find_unmatched_files(delivery, feeds)) is not None:
        warehouse.table(FILE_LOG).append(unmatched_files)


def summarise_loads(results: Sequence[LoadResult]) -> DataFrame:
    """Return file, line and row counts for each loaded table. ``results`` must not be empty."""
    count_dfs = []
    for result in results:
        table_name_sql = f"'{result.table_name}' AS table_name"
        count_dfs += [
            result.files.verdicts.selectExpr(
                table_name_sql,
                "count_if(accepted) AS files_loaded",
                "count_if(NOT accepted) AS files_refused",
                "coalesce(sum(data_lines) FILTER (WHERE accepted), 0) AS lines_loaded",
            ),
            result.before.selectExpr(table_name_sql, "count(*) AS rows_before"),
            result.after.selectExpr(table_name_sql, "count(*) AS rows_after"),
        ]
    counts = union_by_name(count_dfs)
    return counts.groupBy("table_name").agg(
        *(F.max(column).alias(column) for column in counts.columns[1:])
    )


def quarantine(
    warehouse: Warehouse, delivery: FileSource, feeds: Sequence[Feed] = DETAIL_FEEDS
) -> None:
    """Quarantine invalid lines for the sender to fix, without modifying any target table.

    Lines that are already quarantined are skipped.
    """

    def find_bad_lines(feed: Feed) -> DataFrame:
        return bad_lines(delivery.files(feed), feed).withColumn(
            "table_name", F.lit(feed.name)
        )

    table = warehouse.table(QUARANTINE)
    with warehouse.log.step("quarantining bad lines"):
        bad_line_dfs = run_concurrently(
            warehouse.spark, *(partial(find_bad_lines, feed) for feed in feeds)
        )
        join_keys = ["file_name", "line_no", "line_bytes"]
        table.append(
            union_by_name(bad_line_dfs).join(table.read(), join_keys, "left_anti")
        )


def _find_unmatched_files(
    delivery: FileSource, feeds: Sequence[Feed]
) -> DataFrame | None:
    files = delivery.unclaimed(feeds)
    return (
        None
        if files is None
        else files.withColumns({"checked_at": utc_now(), "verdict": F.lit("unclaimed")})
    )


def _upsert(table: Table, lines: DataFrame, marks: Mapping) -> None:
    """Upsert lines in delivery order. For date-partitioned tables, rewrite only the affected partitions."""
    spec = table.spec
    changes = compact_changes(lines, spec, LINE_ORDER)
    if spec.partition_by:
        partition_dates = days_in(lines, *spec.partition_by)
        table.replace(
            upsert_columns(table.read(partition_dates), changes, spec),
            partition_dates,
            marks,
        )
    else:
        table.overwrite(
            upsert_columns(table.read(), changes, spec), table.marks() | marks
        )
