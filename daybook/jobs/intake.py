"""Track source file validation results and which files are loaded into each table.

A load logs its validation results before committing to the table, so the log can include uncommitted
loads. The table's commit metadata (``marks``) identifies its latest load, and each load's log entries
reference the previous one. A file therefore counts as loaded (``held``) exactly from the commit that
writes its rows, regardless of which job made that commit.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import utc_now
from daybook.operators.sets import union_by_name
from daybook.schemas import LONG, TEXT, TIME, Field, TableSpec
from daybook.sources.deliveries import SourceFiles
from daybook.sources.feeds import Feed
from daybook.sources.validation import ValidationResult, check_files
from daybook.storage.scratch import checkpoint, stage
from daybook.storage.table import Table
from daybook.storage.warehouse import Warehouse

FILE_LOG = TableSpec(
    "logs",
    "checked_files",
    (
        Field("checked_at", TIME),
        Field("source", TEXT),
        Field("table_name", TEXT),
        Field("branch_id", LONG),
        Field("file_name", TEXT),
        Field("file_id", LONG),
        # 'accepted', 'refused', or 'unclaimed' if the file matches no feed.
        Field("verdict", TEXT),
        Field("data_lines", LONG),
        Field("bad_lines", LONG),
        Field("first_bad_line", LONG),
        Field("first_reason", TEXT),
        Field("reasons", TEXT),
        # The remaining fields are null for validation-only runs.
        Field("load_id", TEXT),
        Field("previous_load_id", TEXT),
        Field("first_load_id", TEXT),
        Field("commit_before", LONG),
        Field("precedence", LONG),
        Field("kept_as", TEXT),
    ),
)

_LOAD_HISTORY_KEY = "load_history"


@dataclass(frozen=True)
class LoadHistory:
    """A table's load history since its last full refresh, stored in its commit metadata."""

    first_load_id: str | None = None
    load_id: str | None = None
    # A load's lines override those of lower precedence. Consecutive micro-batches share an odd value.
    precedence: int = 0
    # Maps each withdrawn file to the table's commit number at the time of withdrawal.
    withdrawn: dict[str, int] = field(default_factory=dict)

    @classmethod
    def of(cls, table: Table) -> LoadHistory:
        return cls(**table.marks().get(_LOAD_HISTORY_KEY, {}))

    @property
    def marks(self) -> dict:
        return {_LOAD_HISTORY_KEY: asdict(self)}


class FileIngestion:
    """Validate and log one set of files for a table. Callers must commit the rows with ``history.marks``."""

    def __init__(
        self, warehouse: Warehouse, feed: Feed, table: Table, afresh: bool = False
    ) -> None:
        self._feed, self._table = feed, table
        self._log = warehouse.table(FILE_LOG)
        self._kept = warehouse.root / "_lines" / feed.name
        self.history = LoadHistory() if afresh else LoadHistory.of(table)

    def loaded_files(self) -> DataFrame:
        """Return log entries for files committed to the table, with ``held`` false for those since withdrawn."""
        history = self.history
        log = self._log.read().filter(
            F.col("first_load_id") == F.lit(history.first_load_id)
        )
        previous_ids = log.selectExpr("previous_load_id AS load_id")
        committed = union_by_name(
            [
                log.filter(F.col("load_id") == history.load_id),
                log.join(previous_ids, "load_id", "left_semi"),
            ]
        )
        withdrawal_arrays = (
            F.lit([*items]) for items in (history.withdrawn, history.withdrawn.values())
        )
        withdrawal_commit = F.map_from_arrays(*withdrawal_arrays).cast(
            "map<string, bigint>"
        )[F.col("file_name")]
        is_loaded = F.col("commit_before") > F.coalesce(withdrawal_commit, F.lit(-1))
        return committed.filter("verdict = 'accepted'").withColumn("held", is_loaded)

    def new_among(self, files: SourceFiles) -> SourceFiles:
        """Return the files that are not currently loaded in the table."""
        return (
            files.without(self.loaded_files().filter("held"))
            if self.history.load_id
            else files
        )

    def check(
        self, files: SourceFiles, batch_id: str | None = None
    ) -> ValidationResult:
        """Validate files and log the results. Streams pass ``batch_id`` so that retries are not logged twice.

        Parsed lines are retained for keyed tables, so that a file can be withdrawn later.
        """
        previous = self.history
        commit_number = self._table.commit_number()
        load_id = f"{batch_id} at commit {commit_number}" if batch_id else uuid4().hex
        archive_id = f"k{uuid4().hex}" if self._feed.table.key else None

        def materialise(lines: DataFrame) -> DataFrame:
            if archive_id:
                return stage(lines, self._kept / f"kept_as={archive_id}")
            # Spark cleans up old checkpoints, whereas staged tables would accumulate while a stream runs.
            return checkpoint(lines) if batch_id else stage(lines)

        validation = check_files(files, self._feed, materialise)
        if not files.max_files:
            return validation
        precedence = (previous.precedence | 1) + (0 if batch_id else 1)
        first_load_id = previous.first_load_id or load_id
        self.history = replace(
            previous,
            first_load_id=first_load_id,
            load_id=load_id,
            precedence=precedence,
        )
        metadata = {
            "load_id": load_id,
            "previous_load_id": previous.load_id,
            "first_load_id": first_load_id,
            "commit_before": commit_number,
            "precedence": precedence,
            "kept_as": archive_id,
        }
        if self._log.marks().get(self._feed.name) != load_id:
            log_rows = build_file_log_rows(validation, self._feed).withColumns(
                {name: F.lit(value) for name, value in metadata.items()}
            )
            self._log.append(log_rows, {self._feed.name: load_id})
            self._log.compact()
        return validation

    def kept_lines(self, files: DataFrame) -> DataFrame:
        """Read the retained lines for a non-empty subset of ``loaded_files``, adding ``precedence`` and ``held``."""
        loads = files.select("kept_as").distinct().collect()
        paths = [(self._kept / f"kept_as={load.kept_as}").escaped() for load in loads]
        lines = (
            files.sparkSession.read.option("basePath", str(self._kept))
            .parquet(*paths)
            .filter("NOT is_header")
        )
        return lines.join(
            files.select("kept_as", "file_name", "precedence", "held"),
            ["kept_as", "file_name"],
        )


def build_file_log_rows(result: ValidationResult, feed: Feed) -> DataFrame:
    verdict = F.expr("IF(accepted, 'accepted', 'refused')")
    return result.verdicts.withColumns(
        {"checked_at": utc_now(), "table_name": F.lit(feed.name), "verdict": verdict}
    )


def add_received_at(lines: DataFrame) -> DataFrame:
    """Add a ``received_at`` ingestion timestamp set to the current UTC time."""
    return lines.withColumn("received_at", utc_now())
