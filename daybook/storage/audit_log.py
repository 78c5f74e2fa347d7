"""Audit log that records the start and end of each job step."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from datetime import datetime, timezone
from threading import Lock

from pyspark.sql import DataFrame

from daybook.schemas import LONG, TEXT, TIME, Field, TableSpec
from daybook.storage.journal import CommitLog
from daybook.storage.paths import SharedPath

ETL_LOG = TableSpec(
    "logs",
    "etl_log",
    (
        Field("log_id", LONG, required=True),
        Field("log_info", TEXT),
        Field("log_date_time", TIME),
    ),
    key=("log_id",),
)

_WRITE_LOCK = Lock()


class AuditLog:
    """An append-only table of log messages.

    Messages are written without a Spark job, so failures are recorded even when the cluster
    can no longer run jobs.
    """

    def __init__(
        self, log_dir: SharedPath, on_write: Callable[[], None] = lambda: None
    ) -> None:
        self._journal = CommitLog(log_dir)
        self._on_write = on_write

    def write(self, message: str) -> int:
        """Append a message with a UTC timestamp and return its ``log_id``."""
        log_id = self._append(message)
        self._on_write()
        return log_id

    def _append(self, message: str) -> int:
        with _WRITE_LOCK:
            while True:
                log_id = self._journal.last_number() + 1
                now = datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
                # Retry with the next ID if another application commits this one first.
                with suppress(FileExistsError):
                    return self._journal.add(
                        dict(zip(ETL_LOG.columns, (log_id, message, now))), log_id
                    )

    @contextmanager
    def step(self, *names: str) -> Iterator[None]:
        """Log the start of the named steps, then their completion or failure."""
        for name in names:
            self.write(f"Start {name}")
        try:
            yield
        except BaseException as error:
            for name in names:
                self.write(f"Failed {name} ({type(error).__name__})")
            raise
        for name in names:
            self.write(f"End {name}")

    def read(self) -> DataFrame:
        log_dir = self._journal.folder
        if not self._journal.last_number():
            return ETL_LOG.empty(log_dir.spark)
        return log_dir.spark.read.schema(ETL_LOG.ddl).json(log_dir.escaped())
