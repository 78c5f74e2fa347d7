"""Read source files as numbered lines, in parallel regardless of file size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from daybook.operators.skew import join_lookup
from daybook.schemas import BYTES, LONG, TEXT, Field, TableSpec
from daybook.sources.feeds import Feed
from daybook.storage.paths import Location, SharedPath
from daybook.storage.scratch import checkpoint

LINES = TableSpec(
    "stage",
    "delivered_lines",
    (
        Field("source", TEXT),
        Field("file_name", TEXT),
        Field("file_id", LONG),
        Field("file_suffix", TEXT),
        Field("line_no", LONG),
        Field("line_bytes", BYTES),
    ),
)

# The order in which lines are applied during a load.
LINE_ORDER = ("file_id", "file_suffix", "file_name", "line_no")

# The name of the top-level entry in the delivery directory, without Spark's partition directory prefix.
_PATH_SEGMENTS = "split(url_decode(replace(regexp_replace(path, '^[^/]*(//[^/]*)?/', ''), '+', '%2B')), '/')"
_PATH_ENTRY_NAME = f"regexp_replace({_PATH_SEGMENTS}[depth], '^file_name=', '')"

# Zero-pad each number after the file id so that lexicographic order matches numeric order.
_PADDED_NUMBERS = "array_join(transform(regexp_extract_all(after_id, '[0-9]+', 0), n -> lpad(n, 20, '0')), '')"

# Lines end with LF or CRLF. Any other CR is kept as part of the line and makes it invalid.
_STRIP_TRAILING_CR = "IF(endswith(raw, X'0D'), substring(raw, 1, length(raw) - 1), raw)"


@dataclass(frozen=True)
class SourceFiles:
    """A feed's raw ``lines`` and the header line of each file to be read.

    ``file_name`` identifies a file. Lines may include additional file metadata columns.
    """

    lines: DataFrame
    headers: DataFrame
    # File count, used to decide whether file metadata can be broadcast.
    max_files: int

    @classmethod
    def of_lines(cls, lines_df: DataFrame) -> SourceFiles:
        """Build from a DataFrame with the ``LINES`` columns, reading content only for candidate header lines."""
        first_lines_df = lines_df.groupBy("file_name").agg(
            F.min("line_no").alias("line_no")
        )
        file_count, max_header_line_no = first_lines_df.agg(
            F.count("*"), F.max("line_no")
        ).first()
        headers_df = (
            lines_df.filter(F.col("line_no") <= F.lit(max_header_line_no))
            .groupBy("file_name")
            .agg(
                F.min("line_no").alias("line_no"),
                F.min_by("line_bytes", "line_no").alias("line_bytes"),
            )
        )
        return cls(lines_df, headers_df, file_count)

    @classmethod
    def of_text(cls, text_df: DataFrame, feed: Feed) -> SourceFiles:
        """Build from the output of ``scan_text``, which must be unshuffled and have deterministic splits.

        Spark reads a large file in several splits. One pass counts the lines in each split; a line's
        number is then its position within its split plus the line count of all preceding splits.
        """
        split_key = ["path", "split_start"]
        text_df = text_df.withColumn("row_id", F.monotonically_increasing_id())
        file_window = Window.partitionBy("file_name").orderBy(
            F.length("path"), *split_key
        )
        file_id, after_id = (
            F.regexp_extract("file_name", feed.numbering, group) for group in (1, 2)
        )
        splits_df = checkpoint(
            text_df.groupBy(*split_key, "depth")
            .agg(
                # Including collect_set makes Spark use hash aggregation instead of sorting all lines.
                F.collect_set("source")[0].alias("source"),
                F.count("*").alias("lines"),
                F.min("row_id").alias("first_row_id"),
                F.min_by("line_bytes", "row_id").alias("line_bytes"),
            )
            .withColumn("file_name", F.expr(_PATH_ENTRY_NAME))
            .withColumn("file_id", F.coalesce(file_id.try_cast(LONG), F.lit(0)))
            .withColumn("after_id", after_id)
            .withColumn("file_suffix", F.expr(_PADDED_NUMBERS))
            .withColumn(
                "line_no", F.sum("lines").over(file_window) - F.col("lines") + 1
            )
        )
        offsets_df = splits_df.selectExpr(
            *split_key,
            "file_name",
            "file_id",
            "file_suffix",
            "line_no - first_row_id AS shift",
        )
        split_count = splits_df.count()
        lines_df = join_lookup(
            text_df, offsets_df, split_key, size=split_count
        ).withColumn("line_no", F.expr("row_id + shift"))
        return cls(
            LINES.conform(lines_df), splits_df.filter("line_no = 1"), split_count
        )

    @property
    def file_columns(self) -> list[str]:
        """The metadata columns of ``lines``, which are constant within a file."""
        return [
            name for name in self.lines.columns if name not in ("line_no", "line_bytes")
        ]

    def without(self, excluded_df: DataFrame) -> SourceFiles:
        """Exclude the files whose ``file_name`` appears in ``excluded_df``."""
        headers_df = checkpoint(
            self.headers.join(excluded_df, "file_name", "left_anti")
        )
        return replace(self, headers=headers_df, max_files=headers_df.count())


class FileSource(Protocol):
    """Interface for reading source files, independent of how they are stored."""

    def files(self, feed: Feed) -> SourceFiles: ...

    def unclaimed(self, feeds: Sequence[Feed]) -> DataFrame | None:
        """Return the ``source`` and ``file_name`` of files that match no feed, or None if there are none."""


class DirectorySource:
    """A directory of CSV files, each named after its table, such as ``ft_posting_f_20180402.csv``.

    The number after the table name is the ``file_id``; a higher id means a later delivery, and
    any further numbers break ties. A file may be compressed with gzip or bzip2, or be a
    directory of part files, read in name order, where only the first part has a header.
    """

    def __init__(self, spark: SparkSession, directory: Location) -> None:
        self._folder = SharedPath(_with_fixed_splits(spark), directory)

    def files(self, feed: Feed) -> SourceFiles:
        spark = self._folder.spark
        if not self._folder.exists():
            raise FileNotFoundError(f"no delivery folder at {self._folder}")
        file_sizes = self._folder.sizes(feed.glob)
        if not file_sizes:
            return SourceFiles(LINES.empty(spark), LINES.empty(spark), 0)
        paths = [(self._folder / name).escaped() for name in file_sizes]
        text_df = scan_text(spark.read, self._folder, paths)
        # Spark skips zero-byte files. Add an empty header for each so that it is rejected and logged.
        if empty_paths := [
            f"/{quote(name)}" for name, size in file_sizes.items() if size == 0
        ]:
            placeholder_df = spark.range(1, numPartitions=1).select(
                F.explode(F.lit(empty_paths)).alias("path")
            )
            placeholder_df = placeholder_df.selectExpr(
                "*", "X'' AS line_bytes", "0 AS split_start", "0 AS depth"
            )
            text_df = text_df.unionByName(
                placeholder_df.withColumn("source", F.lit(str(self._folder)))
            )
        return SourceFiles.of_text(text_df, feed)

    def unclaimed(self, feeds: Sequence[Feed]) -> DataFrame | None:
        """Return files that match no feed, ignoring markers and in-progress files (prefixed with ``.`` or ``_``)."""
        names = set(self._folder.names("[!._]*")).difference(
            *(self._folder.names(feed.glob) for feed in feeds)
        )
        if not names:
            return None
        unmatched_df = self._folder.spark.range(1, numPartitions=1).select(
            F.explode(F.lit(sorted(names))).alias("file_name")
        )
        return unmatched_df.withColumn("source", F.lit(str(self._folder)))


def scan_text(
    reader: DataFrameReader | DataStreamReader,
    directory: SharedPath,
    paths: str | list[str],
) -> DataFrame:
    """Read files in a delivery directory as undecoded lines, each with its file path and input split offset."""
    text_df = reader.text(paths, lineSep="\n", recursiveFileLookup=True)
    return text_df.select(F.col("value").cast(BYTES).alias("raw"), "_metadata").select(
        F.expr(_STRIP_TRAILING_CR).alias("line_bytes"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.lit(directory.depth).alias("depth"),
        F.lit(str(directory)).alias("source"),
    )


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Return a copy of the session whose input split boundaries stay fixed when the executor count changes."""
    session = spark.newSession()
    split_conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    for key, value in (
        split_conf | spark.conf.getAll
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
