"""Read and restore source files archived in tables with one row per line."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.ledger import read_table
from daybook.operators.sets import union_by_name
from daybook.schemas import BYTES, LONG, TEXT, Field, TableSpec
from daybook.sources.deliveries import SourceFiles
from daybook.sources.feeds import (
    ACCOUNT_FEED,
    BALANCE_FEED,
    POSTING_FEED,
    FORM101_FEED,
    Feed,
)
from daybook.sources.validation import ValidationResult, check_files
from daybook.storage.paths import Location, SharedPath
from daybook.storage.scratch import checkpoint, create_scratch_dir

_LINE_POSITION_SPEC = TableSpec(
    "stage", "lines", (Field("file_id", LONG), Field("line_no", LONG))
)

INBOUND_LINES = _LINE_POSITION_SPEC.like(
    "inbound_lines", Field("table_name", TEXT), Field("line_text", TEXT)
)
REFERENCE_LINES = _LINE_POSITION_SPEC.like(
    "reference_lines", Field("table_name", TEXT), Field("line_bytes", BYTES)
)
REPORT_LINES = _LINE_POSITION_SPEC.like(
    "report_lines", Field("branch_id", LONG), Field("line_text", TEXT)
)

INBOUND_FEEDS = (POSTING_FEED, BALANCE_FEED, ACCOUNT_FEED)


class ArchivedDelivery:
    """A file source backed by the archive tables in a Parquet directory.

    ``inbound_lines`` holds postings, balances and accounts; ``reference_lines`` holds currencies,
    rates and the chart of accounts; ``report_lines`` holds the Form 101 files sent by branches.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir

    def files(self, feed: Feed) -> SourceFiles:
        return SourceFiles.of_lines(self.lines(feed))

    def unclaimed(self, feeds: Sequence[Feed]) -> DataFrame | None:
        """Return the files whose ``table_name`` has no exact match among their archive table's feeds, or None."""

        def find_unmatched_files(archive_spec: TableSpec) -> DataFrame:
            feed_names = [
                feed.name
                for feed in feeds
                if _archive_spec_for_feed(feed) == archive_spec
            ]
            lines_df = self.all_lines(archive_spec).filter(
                ~F.col("table_name").isin(feed_names)
            )
            return lines_df.select("source", "file_name", "file_id", "table_name")

        unmatched_df = checkpoint(
            union_by_name(
                map(find_unmatched_files, (INBOUND_LINES, REFERENCE_LINES))
            ).distinct()
        )
        return None if unmatched_df.isEmpty() else unmatched_df

    def checked(self, feed: Feed) -> ValidationResult:
        """Validate a feed's files without loading them."""
        return check_files(self.files(feed), feed)

    def lines(self, feed: Feed) -> DataFrame:
        """Return a feed's archived lines. Report lines also include ``branch_id``."""
        df = self.all_lines(_archive_spec_for_feed(feed))
        return (
            df
            if feed == FORM101_FEED
            else df.filter(F.col("table_name") == feed.name).drop("table_name")
        )

    def all_lines(self, archive_spec: TableSpec) -> DataFrame:
        """Return all lines of an archive table, including its ``table_name`` or ``branch_id`` column."""
        *_, origin_column, content_column = archive_spec.columns
        return read_table(self._spark, self._data_dir, archive_spec).selectExpr(
            f"'{archive_spec.name}' AS source",
            f"concat({origin_column}, '_', file_id, '.csv') AS file_name",
            "file_id",
            "'' AS file_suffix",
            origin_column,
            "line_no",
            f"CAST({content_column} AS binary) AS line_bytes",
        )

    def restore(
        self, feeds: Iterable[Feed], destination: Location | None = None
    ) -> SharedPath:
        """Write the feeds' files to a new directory, temporary by default. Large files are split into parts.

        Lines round-trip byte for byte: they are terminated with CRLF, which preserves a trailing CR in
        the data, and a header that starts with a byte order mark (BOM) gets an extra one for readers to
        skip. The only exception is an embedded LF, which is replaced with a CR, an equally invalid line break.
        """
        lines_df = union_by_name(map(self.lines, feeds))
        bom = F.lit("\ufeff")
        line = F.replace(F.col("line_bytes").cast(TEXT), F.lit("\n"), F.lit("\r"))
        content = F.when(
            (F.col("line_no") == 1) & line.startswith(bom), F.concat(bom, line)
        ).otherwise(line)
        output_dir = SharedPath(
            self._spark,
            destination or create_scratch_dir(self._spark, "delivery") / "files",
        )
        (
            lines_df.repartitionByRange("file_name", "line_no")
            .sortWithinPartitions("file_name", "line_no")
            .select("file_name", content)
            .write.partitionBy("file_name")
            .text(str(output_dir), lineSep="\r\n")
        )
        return output_dir


def _archive_spec_for_feed(feed: Feed) -> TableSpec:
    if feed == FORM101_FEED:
        return REPORT_LINES
    return INBOUND_LINES if feed in INBOUND_FEEDS else REFERENCE_LINES
