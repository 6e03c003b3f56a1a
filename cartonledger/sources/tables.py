"""Readers for the input tables, each stored at ``<folder>/<name>.parquet`` as one or more files."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartonledger.rules import DEFAULT_RULES, Rules
from cartonledger.runtime import run_concurrently
from cartonledger.scaling.task_size import tune_partition_sizes
from cartonledger.storage import get_glob_size

SCHEMAS = {
    "sales_orders": (
        "line_id BIGINT, week_start DATE, sku STRING, item_name STRING, sales_person STRING, warehouse STRING, "
        "usage_unit STRING, quantity DOUBLE, ordered_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "allocations": (
        "week_start DATE, batch STRING, product_line STRING, sku STRING, flavor STRING, leader STRING, "
        "location STRING, qty DOUBLE"
    ),
    "additional": (
        "entry_id BIGINT, week_start DATE, sku STRING, manager STRING, ca_allo STRING, tx_allo STRING, "
        "granted_at TIMESTAMP_NTZ"
    ),
    "roster": "ord BIGINT, sales STRING, team STRING",
    "leaders": "leader STRING, ord INT",
    "forms": (
        "form_id BIGINT, folder STRING, week_start DATE, batch STRING, version INT, file_name STRING, "
        "uploaded_at TIMESTAMP_NTZ"
    ),
    "form_sheets": "sheet_id BIGINT, form_id BIGINT, sheet_idx INT, sheet STRING",
    "sheet_cells": "sheet_id BIGINT, row_idx INT, col_idx INT, value STRING",
    "workbooks": (
        "file_id BIGINT, folder STRING, kind STRING, version INT, file_name STRING, uploaded_at TIMESTAMP_NTZ, "
        "content BINARY"
    ),
}

# Maximum number of files per micro-batch when a stream processes a backlog.
FILES_PER_BATCH = 1_000


class DataFolder(str):
    """The path to the input tables, with optional ``leaders`` and ``rules`` overrides for a query."""

    leaders: Sequence[str] | None
    rules: Rules

    def __new__(
        cls,
        path: str,
        leaders: Sequence[str] | None = None,
        rules: Rules = DEFAULT_RULES,
    ) -> "DataFolder":
        folder = super().__new__(cls, path)
        folder.leaders, folder.rules = leaders, rules
        return folder


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, table_name: str, columns: Iterable[str]) -> None:
    """Fail fast if ``df`` is missing any of ``columns``, listing every missing column in the error."""
    actual_columns = {name.lower() for name in df.columns}
    if missing_columns := [name for name in columns if name not in actual_columns]:
        raise MissingColumnsError(
            f"{table_name} lacks the needed column(s): {', '.join(missing_columns)}"
        )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table. For a large table in ``SCHEMAS``, :func:`tune_partition_sizes` also tunes the session."""
    path = f"{folder}/{name}.parquet"
    df = spark.read.parquet(path)
    if name in SCHEMAS:
        tune_partition_sizes(spark, get_glob_size(spark, path))
    return df


def read_leaders(spark: SparkSession, folder: str) -> list[str]:
    """Return the leaders who get a report, in order. The list is job configuration and does not grow with the data."""
    if isinstance(folder, DataFolder) and folder.leaders is not None:
        return list(folder.leaders)
    return [
        leader
        for _, leader in sorted(
            read_table(spark, folder, "leaders").select("ord", "leader").collect()
        )
    ]


def load_rules(folder: str) -> Rules:
    """Return the rules that queries apply to the tables in ``folder``."""
    return folder.rules if isinstance(folder, DataFolder) else DEFAULT_RULES


def read_inputs(spark: SparkSession, folder: str, *names: str) -> list:
    """Read tables concurrently and return them in the order given. ``leaders`` is returned as a list of names."""

    def read_input(name: str) -> DataFrame | list[str]:
        return (
            read_leaders(spark, folder)
            if name == "leaders"
            else read_table(spark, folder, name)
        )

    return run_concurrently(spark, *(partial(read_input, name) for name in names))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a table's files as a stream with its declared schema, oldest file first."""
    tune_partition_sizes(spark, get_glob_size(spark, f"{folder}/{name}.parquet"))
    # With the default maxFileAge, a stream ignores new files more than a week older than the latest one it has seen.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFileAge="36500d", maxFilesPerTrigger=files_per_batch
    )
    # The file source rejects a path to a single file, but accepts a glob that matches either a file or a folder.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def collect_distinct_weeks(df: DataFrame) -> list[date]:
    """Collect the sorted distinct ``week_start`` values. Their count is bounded by the calendar, not by data volume."""
    return sorted(week for (week,) in df.select("week_start").distinct().collect())
