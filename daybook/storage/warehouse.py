"""A warehouse: a root folder containing the detail tables, data marts and logs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.ledger import Ledger, table_path
from daybook.schemas import DETAIL_TABLES, MARTS, RECEIVED_POSTINGS, TableSpec
from daybook.storage.audit_log import ETL_LOG, AuditLog
from daybook.storage.journal import CommitLog
from daybook.storage.names import CATALOG_LOCK, CatalogRegistry
from daybook.storage.paths import Location, SharedPath
from daybook.storage.revisions import REVISION, RevisableTable
from daybook.storage.scratch import create_scratch_dir
from daybook.storage.table import Table

# Read schemas for the core tables, regardless of any extra columns that a job has stored.
_TABLE_SPECS_BY_NAME = {
    spec.name: spec for spec in (*DETAIL_TABLES, *MARTS, RECEIVED_POSTINGS)
}


class Warehouse:
    """Manages the tables stored at ``<location>/<namespace>/<name>``. Nothing is cached between calls."""

    def __init__(self, spark: SparkSession, location: Location) -> None:
        self.spark = spark
        self.root = SharedPath(spark, location)
        self.log = AuditLog(self.folder_of(ETL_LOG), self._name_log)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse that lasts until the application ends."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def folder_of(self, spec: TableSpec) -> SharedPath:
        return self.root / spec.namespace / spec.name

    def table(self, spec: TableSpec) -> RevisableTable:
        return RevisableTable(
            spec, self.folder_of(spec), partial(self._name_table, spec)
        )

    def tables(self) -> list[RevisableTable]:
        """Return all stored tables."""
        specs = (
            Table.declaration_in((self.root / commits_dir).parent)
            for commits_dir in self.root.names("[a-z]*/*/commits")
        )
        return [
            self.table(
                replace(spec, fields=tuple(f for f in spec.fields if f != REVISION))
            )
            for spec in specs
        ]

    def attach(self) -> Warehouse:
        """Name the tables in Spark's catalog, as in ``dm.dm_f101_round_f``, and the log ``logs.logs``.

        The names follow this application's later writes; attach again to see those of others.
        """
        with CATALOG_LOCK:
            CatalogRegistry.claim(self.root)
            self._name_log()
            for table in self.tables():
                self._name_table(table.spec)
        return self

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL against the latest table versions, referenced by their qualified names."""
        with CATALOG_LOCK:
            return self.attach().spark.sql(statement)

    def create(self, specs: Iterable[TableSpec]) -> None:
        """Create any missing tables, leaving existing ones unchanged."""
        for spec in specs:
            self.table(spec).create()

    def adopt(
        self, data_dir: str, specs: Iterable[TableSpec] = DETAIL_TABLES
    ) -> Warehouse:
        """Initialize tables from a folder of ``<table>.parquet`` files, which are read in place."""
        for spec in specs:
            self.table(spec).adopt(table_path(data_dir, spec))
        return self

    def runs(self, job_name: str) -> CommitLog:
        """Return the run log of a resumable job."""
        return CommitLog(self.root / "logs" / f"{job_name}_runs")

    def ledger_state(self) -> dict[str, int]:
        """Return each detail table's commit number, so that ``ledger`` can read this snapshot later."""
        return {spec.name: self.table(spec).commit_number() for spec in DETAIL_TABLES}

    def ledger(self, versions: Mapping[str, int] | None = None) -> Ledger:
        """Return a snapshot of the detail tables at ``versions`` (default: latest), isolated from later loads."""
        versions = versions or self.ledger_state()
        return Ledger(
            lambda spec: self.table(_TABLE_SPECS_BY_NAME[spec.name]).read(
                as_of=versions[spec.name]
            )
        )

    def _name_table(self, spec: TableSpec) -> None:
        self._if_attached(
            lambda registry: registry.show(
                self.table(_TABLE_SPECS_BY_NAME.get(spec.name, spec))
            )
        )

    def _name_log(self) -> None:
        self._if_attached(lambda registry: registry.show_log(self.folder_of(ETL_LOG)))

    def _if_attached(self, update: Callable[[CatalogRegistry], None]) -> None:
        # Check before locking so that unattached warehouses never wait for the lock.
        if CatalogRegistry.of(self.root):
            with CATALOG_LOCK:
                if registry := CatalogRegistry.of(self.root):
                    update(registry)
