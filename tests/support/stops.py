"""Fault injection helpers that crash a job just before or just after a commit marker is written."""

from contextlib import AbstractContextManager
from unittest.mock import patch

from pyspark.sql import SparkSession

from cartonledger.sinks import stored_table
from cartonledger.sinks.stored_table import StoredTable
from cartonledger.storage import make_folder


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def stop_before_commit(table: StoredTable, label: str) -> AbstractContextManager:
    """Crash between writing the data and the marker of a commit whose label starts with ``label``."""
    return _crash_on_commit(table, label, committed=False)


def stop_after_commit(table: StoredTable, label: str) -> AbstractContextManager:
    """Crash right after writing the marker of a commit whose label starts with ``label``."""
    return _crash_on_commit(table, label, committed=True)


def _crash_on_commit(
    table: StoredTable, label: str, committed: bool
) -> AbstractContextManager:
    def make_folder_or_crash(spark: SparkSession, path: str) -> None:
        is_marker = (
            path.startswith(f"{table.path}/")
            and f".{label}" in path
            and path.endswith("/_committed")
        )
        if committed or not is_marker:
            make_folder(spark, path)
        if is_marker:
            raise SimulatedCrash("stopped by the test")

    return patch.object(stored_table, "make_folder", make_folder_or_crash)
