"""Inject a job failure after a table's new files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from daybook.storage.table import Commit, Table

# Commits remaining before the injected failure, keyed by table data directory. Other tables are unaffected.
_COMMITS_UNTIL_FAILURE: dict[str, int] = {}
_ORIGINAL_PUBLISH = Table._publish


def _publish_or_fail(table: Table, content: Commit, marks=None) -> None:
    if content.folders and (data_dir := str(table._data)) in _COMMITS_UNTIL_FAILURE:
        if not _COMMITS_UNTIL_FAILURE[data_dir]:
            raise InterruptedError("stopped by the test")
        _COMMITS_UNTIL_FAILURE[data_dir] -= 1
    _ORIGINAL_PUBLISH(table, content, marks)


@contextmanager
def stopped_before_commit(victim: Table, after: int = 0) -> Iterator[None]:
    """Allow ``after`` data commits to the table, fail the next one, and assert that the block raises that error."""
    Table._publish = _publish_or_fail
    _COMMITS_UNTIL_FAILURE[str(victim._data)] = after
    try:
        with pytest.raises(Exception, match="stopped by the test"):
            yield
    finally:
        del _COMMITS_UNTIL_FAILURE[str(victim._data)]
