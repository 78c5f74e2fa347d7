"""Merge-on-read row updates, implemented by appending new row versions.

Rewriting a daily partition for each late-arriving row is too expensive for a stream. Instead, it
appends the row with a ``revision``, readers select the latest version per key, and ``compact``
periodically merges the revisions into the base data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.schemas import LONG, Field, TableSpec
from daybook.storage.paths import SharedPath
from daybook.storage.table import Partition, Table

# Null for a base row, and negative for a tombstone that deletes its key.
REVISION = Field("revision", LONG)

_REVISED_BY = "revised_by"


def latest_rows_sql(versions: str, columns: Sequence[str], key: Sequence[str]) -> str:
    """Build a query for a table's current rows from ``versions``, the relation of all row versions."""
    select_list = ", ".join(columns)
    keys = ", ".join(key)
    return f"""
        SELECT {select_list} FROM {versions}
        ANTI JOIN (SELECT {keys} FROM {versions} WHERE revision IS NOT NULL) USING ({keys})
        WHERE revision IS NULL
        UNION ALL
        SELECT {select_list} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY abs(revision) DESC) AS age
                              FROM {versions} WHERE revision IS NOT NULL)
        WHERE age = 1 AND revision > 0"""


class RevisableTable(Table):
    """A merge-on-read table that reads like a regular table until its first revision."""

    def __init__(
        self,
        spec: TableSpec,
        path: SharedPath,
        on_commit: Callable[[], None] = lambda: None,
    ) -> None:
        super().__init__(spec, path, on_commit)
        self.versions = Table(spec.like(spec.name, REVISION), path, on_commit)

    def revised_by(self, as_of: int | None = None) -> list[str]:
        """Return the merge key columns, or an empty list if the table has no revisions."""
        return self.marks(as_of).get(_REVISED_BY, [])

    def revise(
        self,
        df: DataFrame,
        key: Sequence[str],
        metadata: Mapping | None = None,
        added: Column | bool = False,
        deleted: Column | bool = False,
    ) -> None:
        """Upsert or delete rows without rewriting files. ``key`` must be unique and non-null in ``df``.

        Rows flagged as ``added`` must have a key that was never stored, and add no merge cost on read.
        """
        commit_number = self.commit_number() + 1
        revision = F.when(F.lit(deleted), -commit_number).when(
            ~F.lit(added), commit_number
        )
        self.versions.append(
            df.withColumn(REVISION.name, revision),
            {**(metadata or {}), _REVISED_BY: list(key)},
        )

    def read(
        self,
        partitions: Iterable[Partition] | None = None,
        as_of: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the latest version of each row. ``narrow`` can filter rows by key before versions are merged."""
        as_of = self.commit_number() if as_of is None else as_of
        if not (key := self.revised_by(as_of)):
            return narrow(super().read(partitions, as_of))
        versions_df = narrow(self.versions.read(partitions, as_of))
        return self.spark.sql(
            latest_rows_sql("{versions}", self.spec.columns, key), versions=versions_df
        )

    def overwrite(self, df: DataFrame, metadata: Mapping | None = None) -> None:
        super().overwrite(
            df,
            {
                name: value
                for name, value in (metadata or {}).items()
                if name != _REVISED_BY
            },
        )

    def compact(self, max_folders: int = 32) -> None:
        if not self.revised_by():
            super().compact(max_folders)
        elif fragmented := self.scattered(max_folders):
            if self.spec.partition_by:
                self.replace(self.read(days := self.days(fragmented)), days)
            else:
                self.overwrite(self.read(), self.marks())
