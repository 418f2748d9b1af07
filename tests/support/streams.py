"""Helpers for feeding test data to streaming queries and injecting failures."""

import time
from concurrent.futures import Future
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException

from chatsieve.sources.files import stream_files
from chatsieve.sources.versioned import VersionedTable
from tests.support.frames import make_arrow_table


class FileStreamSource:
    """A streaming source that receives one Parquet file per call to `send`."""

    def __init__(self, spark, folder: Path, schema: str):
        folder.mkdir()
        self._folder = folder
        self._schema = schema
        self._sent = 0
        self.stream = stream_files(spark, str(folder), schema)

    def send(self, rows) -> None:
        self._sent += 1
        pq.write_table(make_arrow_table(rows, self._schema), self._folder / "_next")
        (self._folder / "_next").rename(self._folder / f"{self._sent}.parquet")


def wait_until(
    condition, background_task: Future, timeout_seconds: float = 120
) -> None:
    """Poll until `condition` is true, failing on timeout or if `background_task` finishes first."""
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert not background_task.done(), background_task.exception()
        assert time.monotonic() < deadline
        time.sleep(0.1)


class Crash(Exception):
    """Simulates a process crash."""


def crash_after_each_commit(monkeypatch, folder: Path) -> None:
    """Patch `VersionedTable.commit` to raise `Crash` after each commit to a table under `folder`."""
    original_commit = VersionedTable.commit

    def commit_and_crash(table, *args, **kwargs):
        version = original_commit(table, *args, **kwargs)
        if str(table.folder).startswith(str(folder)):
            raise Crash
        return version

    monkeypatch.setattr(VersionedTable, "commit", commit_and_crash)


def restart_until_success(start_query) -> int:
    """Restart a query after each simulated crash until it succeeds, and return the number of crashes."""
    for crash_count in range(10):
        try:
            start_query().awaitTermination()
            return crash_count
        except StreamingQueryException as error:
            if Crash.__name__ not in str(error):
                raise
    raise AssertionError("the query makes no progress")
