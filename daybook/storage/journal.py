"""An append-only log stored as a directory of numbered JSON records."""

from __future__ import annotations

import json
from threading import Lock

from daybook.storage.paths import SharedPath

# A local rename silently overwrites its target, so threads must not race for a sequence number.
_PUBLISH_LOCK = Lock()


class CommitLog:
    """A log of records numbered consecutively from 1, each committed by an atomic rename."""

    def __init__(self, log_dir: SharedPath) -> None:
        self.folder = log_dir
        self._seen = 0

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if empty. Exponential search avoids listing a long history."""
        seq_no, step = self._seen, 1
        while step:
            if self._file(seq_no + step).exists():
                seq_no, step = seq_no + step, step * 2
            else:
                step //= 2
        self._seen = seq_no
        return seq_no

    def last(self) -> dict | None:
        seq_no = self.last_number()
        return self.read(seq_no) if seq_no else None

    def read(self, seq_no: int) -> dict:
        return json.loads(self._file(seq_no).read_text())

    def add(self, record: dict, seq_no: int | None = None) -> int:
        """Append a record, raising ``FileExistsError`` if another writer already committed ``seq_no``."""
        seq_no = seq_no or self.last_number() + 1
        with _PUBLISH_LOCK:
            self._file(seq_no).publish_text(json.dumps(record) + "\n")
        return seq_no

    def _file(self, seq_no: int) -> SharedPath:
        return self.folder / f"{seq_no:012d}.json"
