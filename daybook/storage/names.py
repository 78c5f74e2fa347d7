"""Register a warehouse's tables in the Spark catalog under their qualified names.

Each entry is a view over external tables that point at the current files, so nothing is copied
and dropping a view never affects data. Only one warehouse is registered at a time.
"""

from __future__ import annotations

from threading import RLock

from pyspark.sql import SparkSession

from daybook.schemas import TableSpec
from daybook.storage.audit_log import ETL_LOG
from daybook.storage.paths import SharedPath
from daybook.storage.revisions import RevisableTable, latest_rows_sql

_FILES = "daybook_files"

# Hold this lock from registering a warehouse's views until the SQL statement has been resolved.
CATALOG_LOCK = RLock()


class CatalogRegistry:
    """The catalog entries for the warehouse at ``root``, kept up to date in the session that created them."""

    _in_force: CatalogRegistry | None = None

    def __init__(self, root: SharedPath) -> None:
        self._root = root.absolute
        self._spark = root.spark
        # Maps each view name to the commit number it reflects.
        self._shown: dict[str, int] = {}

    @classmethod
    def of(cls, root: SharedPath) -> CatalogRegistry | None:
        """Return the active registry if it belongs to the warehouse at ``root``."""
        registry = cls._in_application(root.spark)
        return (
            registry if registry and str(registry._root) == str(root.absolute) else None
        )

    @classmethod
    def claim(cls, root: SharedPath) -> None:
        """Activate a registry for ``root``, dropping views registered by another warehouse or session."""
        if (registry := cls.of(root)) and registry._spark is root.spark:
            return
        if previous := cls._in_application(root.spark):
            for name in previous._shown:
                root.spark.sql(f"DROP VIEW IF EXISTS {name}")
        cls._in_force = cls(root)

    def show(self, table: RevisableTable) -> None:
        """Register a view of the table's latest commit, unless the view is already up to date."""
        spec = table.versions.spec
        commit_number = table.commit_number()
        if self._shown.get(f"{spec.namespace}.{spec.name}") == commit_number:
            return
        selects = [
            "SELECT "
            + ", ".join(f"CAST(NULL AS {f.type}) AS {f.name}" for f in spec.fields)
            + " WHERE false"
        ]
        for index, (options, condition) in enumerate(table.sources(commit_number)):
            external_table = self._external(
                f"{spec.namespace}_{spec.name}_{index}", spec, "parquet", options
            )
            selects.append(
                f"SELECT {', '.join(spec.columns)} FROM {external_table} WHERE {condition}"
            )
        versions = f"({' UNION ALL '.join(selects)})"
        columns = table.spec.columns
        key = table.revised_by(commit_number)
        query = (
            latest_rows_sql(versions, columns, key)
            if key
            else f"SELECT {', '.join(columns)} FROM {versions}"
        )
        self._view(spec.namespace, spec.name, query, commit_number)

    def show_log(self, log_dir: SharedPath) -> None:
        """Register the audit log as both ``logs.logs`` and its table name, or refresh it if already registered."""
        if "logs.logs" in self._shown:
            self._spark.catalog.refreshTable(f"{_FILES}.log")
            return
        log_dir.make_folder()
        external_table = self._external(
            "log", ETL_LOG, "json", {"path": log_dir.absolute.escaped()}
        )
        for name in (ETL_LOG.name, "logs"):
            self._view(ETL_LOG.namespace, name, f"SELECT * FROM {external_table}", 0)

    @classmethod
    def _in_application(cls, spark: SparkSession) -> CatalogRegistry | None:
        registry = cls._in_force
        return (
            registry
            if registry and registry._spark.sparkContext is spark.sparkContext
            else None
        )

    def _external(
        self, name: str, spec: TableSpec, file_format: str, options: dict[str, str]
    ) -> str:
        name = f"{self._database(_FILES)}.{name}"
        options_sql = ", ".join(
            f"{key} {_quote_literal(value)}" for key, value in options.items()
        )
        self._spark.sql(f"DROP TABLE IF EXISTS {name}")
        self._spark.sql(
            f"CREATE TABLE {name} ({spec.ddl}) USING {file_format} OPTIONS ({options_sql})"
        )
        return name

    def _view(self, namespace: str, name: str, query: str, commit_number: int) -> None:
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self._database(namespace)}.{name} AS {query}"
        )
        self._shown[f"{namespace}.{name}"] = commit_number

    def _database(self, name: str) -> str:
        if not self._spark.catalog.databaseExists(name):
            self._spark.sql(
                f"CREATE DATABASE {name} LOCATION {_quote_literal(str(self._root / '_catalog' / name))}"
            )
        return name


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
