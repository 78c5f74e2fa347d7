"""Parquet tables with atomic commits.

Spark cannot replace plain Parquet files atomically, nor overwrite files that the same job
reads. Each write therefore goes to a new folder, and a small commit record then lists the
folders that make up the table::

    <table>/data/write=<id>/on_date=2018-01-09/part-...parquet
    <table>/commits/000000000007.json

Failed writes are never committed, and a DataFrame stays pinned to the snapshot it was read
from. Superseded folders are left in place; ``unused_folders`` lists them for retention cleanup.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame

from daybook.functions.dates import is_in_dates
from daybook.schemas import TableSpec
from daybook.storage.buckets import BucketedTable
from daybook.storage.journal import CommitLog
from daybook.storage.paths import SharedPath

# A partition value: a date, or a tuple of dates for a table with multiple partition columns.
Partition = date | tuple[date, ...]


class ConcurrentWriteError(RuntimeError):
    """Another job changed the table while this one was writing to it."""


@dataclass(frozen=True)
class Commit:
    """Metadata for one version of a table."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    # Path to external Parquet data that is read in place, excluding dates overwritten since it was registered.
    adopted: str | None = None
    replaced_days: list[str] = field(default_factory=list)
    # Progress markers, committed atomically with the data so that jobs can resume after a restart.
    marks: dict = field(default_factory=dict)


class Table:
    """A versioned Parquet table. Assumes a single writer at a time and any number of readers."""

    def __init__(
        self,
        spec: TableSpec,
        folder: SharedPath,
        on_commit: Callable[[], None] = lambda: None,
    ) -> None:
        self.spec = spec
        self.spark = folder.spark
        self._data = folder / "data"
        self._commits = CommitLog(folder / "commits")
        self._on_commit = on_commit

    @staticmethod
    def declaration_in(folder: SharedPath) -> TableSpec:
        """Return the spec stored in an existing table's latest commit."""
        return TableSpec.from_dict(CommitLog(folder / "commits").last()["table"])

    def commit_number(self) -> int:
        """Return the latest commit number, which identifies the current table version."""
        return self._commits.last_number()

    def exists(self) -> bool:
        return self.commit_number() > 0

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(Commit())

    def adopt(self, location: str) -> None:
        """Register external Parquet data as the table's contents, without copying or ever modifying it."""
        if len(self.spec.partition_by) > 1:
            raise ValueError(
                f"{self.spec.name} is not partitioned by day, so it must be copied"
            )
        self._publish(
            Commit(
                self.commit_number(),
                adopted=SharedPath(self.spark, location).absolute.escaped(),
            )
        )

    def truncate(self) -> None:
        """Remove all rows and clear the progress markers."""
        self._publish(Commit(self.commit_number()))

    def marks(self, as_of: int | None = None) -> dict:
        return (self._current() if as_of is None else self._commit(as_of)).marks

    def days(self, folders: Iterable[str] | None = None) -> list[date]:
        """Return the dates written to a date-partitioned table, optionally limited to ``folders``."""
        folders = self._current().folders if folders is None else folders
        return sorted(
            {date.fromisoformat(folder.rpartition("=")[2]) for folder in folders}
        )

    def days_changed_since(self, commit_number: int) -> list[date] | None:
        """Return the dates that may have changed since a commit, or None if any date could have."""
        old_commit = self._commit(commit_number)
        current_commit = self._current()
        if (old_commit.adopted, old_commit.replaced_days) != (
            current_commit.adopted,
            current_commit.replaced_days,
        ):
            return None
        return self.days(set(old_commit.folders) ^ set(current_commit.folders))

    def read(
        self, partitions: Iterable[Partition] | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read the latest or the ``as_of`` version. Passing ``partitions`` prunes the rest before file listing."""
        commit = self._current() if as_of is None else self._commit(as_of)
        folders = commit.folders
        if partitions is not None:
            partitions = list(partitions)
            selected_partitions = self._partition_names(partitions)
            folders = [
                folder
                for folder in folders
                if _partition_of(folder) in selected_partitions
            ]
        df = self._scan(folders)
        if commit.adopted:
            df = df.unionByName(self._scan_adopted(commit, partitions))
        return df

    def sources(self, as_of: int) -> list[tuple[dict[str, str], str]]:
        """Return the sources that ``read`` scans, as (Parquet reader options, SQL predicate) pairs."""
        commit, sources = self._commit(as_of), []
        if commit.folders:
            data_dir = self._data.absolute
            sources.append(
                (
                    {
                        "path": f"{data_dir.escaped()}/{{{','.join(commit.folders)}}}",
                        "basePath": str(data_dir),
                    },
                    "true",
                )
            )
        if commit.adopted:
            date_literals = ", ".join(f"DATE '{day}'" for day in commit.replaced_days)
            sources.append(
                (
                    {"path": commit.adopted},
                    (
                        f"{self.spec.partition_by[0]} NOT IN ({date_literals})"
                        if date_literals
                        else "true"
                    ),
                )
            )
        return sources

    def overwrite(self, df: DataFrame, marks: Mapping | None = None) -> None:
        """Overwrite the table with ``df`` and replace all progress markers with ``marks``."""
        commit_number = self.commit_number()
        self._publish(Commit(commit_number, self._write(df)), marks)

    def append(self, df: DataFrame, marks: Mapping | None = None) -> None:
        """Append ``df`` without rewriting files. Appends may run concurrently if they share no progress marker."""
        commit = self._current()
        new_folders = self._write(df)
        while True:
            try:
                return self._publish(
                    replace(commit, folders=commit.folders + new_folders), marks
                )
            except ConcurrentWriteError:
                stale_commit, commit = commit, self._current()
                if any(
                    commit.marks.get(name) != stale_commit.marks.get(name)
                    for name in marks or {}
                ):
                    raise

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Partition],
        marks: Mapping | None = None,
        shuffle: bool = True,
        buckets: BucketedTable | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, clearing any that have no rows in ``df``.

        With ``shuffle=False``, each task writes one file per date in its input.
        """
        partitions = list(partitions)
        target_partitions = self._partition_names(partitions)
        commit = self._current()
        new_folders = self._write(df, shuffle, buckets)
        if (
            unexpected_partitions := {_partition_of(folder) for folder in new_folders}
            - target_partitions
        ):
            raise ValueError(
                f"rows for {self.spec.name} lie outside the replaced partitions: {unexpected_partitions}"
            )
        retained_folders = [
            folder
            for folder in commit.folders
            if _partition_of(folder) not in target_partitions
        ]
        replaced_days = (
            sorted({*commit.replaced_days, *map(str, partitions)})
            if commit.adopted
            else []
        )
        self._publish(
            replace(
                commit,
                folders=retained_folders + new_folders,
                replaced_days=replaced_days,
            ),
            marks,
        )

    def scattered(self, max_folders: int, commit: Commit | None = None) -> set[str]:
        """Return the folders of partitions that appends have fragmented across more than ``max_folders``."""
        folders = (commit or self._current()).folders
        folder_counts = Counter(map(_partition_of, folders))
        return {
            folder
            for folder in folders
            if folder_counts[_partition_of(folder)] > max_folders
        }

    def compact(self, max_folders: int = 32) -> None:
        """Compact fragmented partitions. The commit is skipped if it conflicts with another writer."""
        commit = self._current()
        if fragmented_folders := self.scattered(max_folders, commit):
            retained_folders = [
                folder for folder in commit.folders if folder not in fragmented_folders
            ]
            with suppress(ConcurrentWriteError):
                self._publish(
                    replace(
                        commit,
                        folders=retained_folders
                        + self._write(self._scan(sorted(fragmented_folders))),
                    )
                )

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded or uncommitted writes, which new readers do not need."""
        active_folders = set(self._current().folders)
        all_folders = self._data.names(
            "/".join(["write=*", *self._partition_patterns()])
        )
        return [
            str(self._data / folder)
            for folder in all_folders
            if folder not in active_folders
        ]

    def _write(
        self, df: DataFrame, shuffle: bool = True, buckets: BucketedTable | None = None
    ) -> list[str]:
        """Write ``df`` to a new folder and return its partition folders."""
        write_folder = f"write=w{uuid4().hex}"
        df = self.spec.conform(df)
        if self.spec.partition_by and shuffle:
            # Rebalance to avoid small files while still splitting a skewed date across several tasks.
            df = df.hint("rebalance", *self.spec.partition_by)
        if self.spec.sort_by:
            df = df.sortWithinPartitions(*self.spec.partition_by, *self.spec.sort_by)
        writer = (
            df.write.format("parquet")
            .option("compression", "zstd")
            .partitionBy(*self.spec.partition_by)
        )
        if buckets:
            buckets.save(writer, str((self._data / write_folder).absolute))
        else:
            writer.save(str(self._data / write_folder))
        return self._data.names("/".join([write_folder, *self._partition_patterns()]))

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spec.empty(self.spark)
        reader = self.spark.read.schema(self.spec.ddl).option(
            "basePath", str(self._data)
        )
        df = reader.parquet(*((self._data / folder).escaped() for folder in folders))
        return df.selectExpr(*self.spec.columns)

    def _scan_adopted(
        self, commit: Commit, partitions: list[Partition] | None
    ) -> DataFrame:
        df = self.spark.read.schema(self.spec.ddl).parquet(commit.adopted)
        for column in self.spec.partition_by:
            df = df.filter(~is_in_dates(column, commit.replaced_days))
            if partitions is not None:
                df = df.filter(is_in_dates(column, partitions))
        return df

    def _partition_patterns(self) -> list[str]:
        return [f"{column}=*" for column in self.spec.partition_by]

    def _partition_names(self, partitions: list[Partition]) -> set[str]:
        partition_tuples = (
            partition if isinstance(partition, tuple) else (partition,)
            for partition in partitions
        )
        return {
            "/".join(
                f"{column}={value}"
                for column, value in zip(self.spec.partition_by, values, strict=True)
            )
            for values in partition_tuples
        }

    def _current(self) -> Commit:
        return self._commit(self.commit_number())

    def _commit(self, commit_number: int) -> Commit:
        return (
            Commit(**self._commits.read(commit_number)["content"])
            if commit_number
            else Commit()
        )

    def _publish(self, pending: Commit, marks: Mapping | None = None) -> None:
        """Commit ``pending`` as the next version after its base version, ``pending.number``."""
        commit = replace(
            pending, number=pending.number + 1, marks={**pending.marks, **(marks or {})}
        )
        try:
            self._commits.add(
                {"table": asdict(self.spec), "content": asdict(commit)}, commit.number
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.spec.name} was changed by another job"
            ) from exc
        self._on_commit()


def _partition_of(folder: str) -> str:
    return folder.partition("/")[2]
