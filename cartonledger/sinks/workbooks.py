"""Write, archive and read the leaders' report workbooks on the executors."""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, explode, expr, xxhash64

from cartonledger.functions.labels import (
    AMOUNT_COLUMNS,
    FILE_SUFFIX,
    KEY_LABELS,
    SHEET_COLUMNS,
    get_sheet_labels,
)
from cartonledger.functions.text import string_array
from cartonledger.runtime import flat_map, map_rows, spread
from cartonledger.sinks.xlsx import write_workbook
from cartonledger.sources.xlsx import read_sheets
from cartonledger.storage import TaskFolder

# Header fill colours of a report sheet: green for the SKU, yellow for flavor and CA, turquoise for TX.
HEADER_COLOURS = ("7EFC8D", *["FFFF00"] * 6, None, *["7EFCDF"] * 5)

_MAX_NAME_BYTES = 200
_FILE_FIELDS = {
    "report": pa.list_(pa.string()),
    "leader": pa.string(),
    "file_name": pa.string(),
}
_ROW_FIELDS = {
    "sheet_no": pa.int32(),
    "product_line": pa.string(),
    "row_no": pa.int32(),
}
_FILE_SCHEMA = pa.schema(_FILE_FIELDS)
_ROW_SCHEMA = pa.schema({**_FILE_FIELDS, **_ROW_FIELDS, "cells": pa.list_(pa.string())})


class WorkbookStore:
    """A file store with one workbook per report and leader.

    ::

        <root>/reports/<one folder per scope column>/<leader>Sum.xlsx    complete workbooks only
        <root>/withdrawn/<run>/...                                       archived workbooks, replaced or invalid
        <root>/_staging/                                                 in-progress writes

    Args:
        scope: The key columns that identify a report, such as ``folder``.
    """

    def __init__(self, spark: SparkSession, root: str, scope: Sequence[str]) -> None:
        self.root = TaskFolder(spark, root)
        self.scope = list(scope)
        self._report = (
            f"array({', '.join(f'string({name})' for name in scope)}) AS report"
        )

    def path(self) -> Column:
        """Build a ``path`` column from the ``scope`` columns, giving each report's folder relative to the root."""

        @arrow_udf("STRING")
        def build_paths(reports: pa.Array) -> pa.Array:
            return pa.array(
                [
                    f"reports/{get_report_folder(report)}"
                    for report in reports.to_pylist()
                ],
                pa.string(),
            )

        return build_paths(expr(self._report)).alias("path")

    def publish(
        self, sheets_df: DataFrame, rows: DataFrame, leaders: Sequence[str]
    ) -> int:
        """Write the workbooks, replacing existing files of the same name, and return the number written.

        Spark sorts the rows, and each task streams them into its files. A file is moved out of staging only once it is
        complete, and a retried task writes identical bytes.

        Args:
            sheets_df: The sheets of each report: ``scope``, ``product_line`` and the sort key ``sheet_idx``.
            rows: The rows of those sheets, with locations pivoted into columns. An empty sheet still gets its header.
        """
        headers_df = sheets_df.withColumn("leader", explode(string_array(leaders)))
        combined_df = headers_df.unionByName(rows, allowMissingColumns=True).selectExpr(
            self._report,
            "leader",
            "sheet_idx",
            "product_line",
            *(name or "string(NULL) AS blank" for name in SHEET_COLUMNS),
        )
        # Array comparisons are slow, so sort by a hash of the file key first, which resolves most comparisons.
        hashed_df = spread(combined_df, "report", "leader").withColumn(
            "file", xxhash64("report", "leader")
        )
        sorted_df = hashed_df.sortWithinPartitions(
            "file", "report", "leader", "sheet_idx", "sku"
        ).drop("file")
        return map_rows(
            sorted_df, partial(_write_files, self.root), _FILE_SCHEMA
        ).count()

    def withdraw(self, reports_df: DataFrame) -> int:
        """Archive the given reports' workbooks to ``withdrawn``, except those of the leaders in the ``keep`` column."""
        targets_df = reports_df.selectExpr(self._report, "keep")
        return flat_map(
            targets_df,
            partial(_archive_stale_files, self.root, uuid.uuid4().hex),
            _FILE_SCHEMA,
        ).count()

    def read_rows(self, reports_df: DataFrame) -> DataFrame:
        """Read the SKU rows from the existing workbooks of the given reports."""
        keys = [*self.scope, "leader", "product_line", "sku", "sheet_no", "row_no"]
        return (
            self._read(reports_df)
            .filter("row_no > 0")
            .select(*keys, "flavor", *AMOUNT_COLUMNS)
        )

    def read_sheets(self, reports_df: DataFrame) -> DataFrame:
        """Return one summary row per sheet in the existing workbooks of the given reports."""
        return (
            self._read(reports_df)
            .groupBy(*self.scope, "leader", "product_line", "file_name", "sheet_no")
            .agg(
                expr(
                    "max(array_join(cells, '|', '')) FILTER (WHERE row_no = 0) AS header"
                ),
                expr("count_if(row_no > 0) AS data_rows"),
                expr("min_by(sku, row_no) FILTER (WHERE row_no > 0) AS first_sku"),
                expr("max_by(sku, row_no) FILTER (WHERE row_no > 0) AS last_sku"),
                expr("coalesce(sum(ca_total), 0D) AS ca_total"),
                expr("coalesce(sum(tx_total), 0D) AS tx_total"),
            )
        )

    def _read(self, reports_df: DataFrame) -> DataFrame:
        folders_df = reports_df.select(*self.scope).distinct().selectExpr(self._report)
        files_df = flat_map(folders_df, partial(_list_files, self.root), _FILE_SCHEMA)
        rows_df = flat_map(
            spread(files_df, "report", "leader"),
            partial(_read_file, self.root),
            _ROW_SCHEMA,
        )
        dtypes = dict(reports_df.dtypes)
        return rows_df.selectExpr(
            "*",
            *(
                f"CAST(report[{idx}] AS {dtypes[name]}) AS {name}"
                for idx, name in enumerate(self.scope)
            ),
            *(f"cells[{SHEET_COLUMNS.index(name)}] AS {name}" for name in KEY_LABELS),
            *(
                f"IF(row_no > 0, double(cells[{SHEET_COLUMNS.index(name)}]), NULL) AS {name}"
                for name in AMOUNT_COLUMNS
            ),
        )


def get_report_folder(report: Sequence[str]) -> str:
    """Return a report's relative folder path. Each value maps to exactly one segment, preventing path traversal."""
    segments = []
    for value in report:
        segment = _safe_name(value) or "%"
        if len(segment.encode()) > _MAX_NAME_BYTES:
            prefix = segment.encode()[: _MAX_NAME_BYTES // 2].decode(errors="ignore")
            segment = f"{prefix}%-{hashlib.sha256(value.encode()).hexdigest()}"
        segments.append(segment)
    return "/".join(segments)


def _safe_name(text: str) -> str:
    """Percent-encode reserved file system characters, and a leading ``.`` or ``_`` that would hide the file."""
    return re.sub(
        r'[\x00-\x1f%/\\:*?"<>|]|^[._]', lambda match: f"%{ord(match[0]):02X}", text
    )


def _ensure_parent_dir(filesystem: fs.FileSystem, path: str) -> str:
    """Create the parent directory of ``path`` if needed, and return ``path``."""
    filesystem.create_dir(posixpath.dirname(path))
    return path


def _write_files(shelf: TaskFolder, rows: Iterator[tuple]) -> Iterator[tuple]:
    filesystem, root = shelf.open()
    attempt_id = uuid.uuid4().hex
    staging_path = _ensure_parent_dir(filesystem, f"{root}/_staging/{attempt_id}.part")
    for (report, leader), workbook_rows in groupby(rows, itemgetter(0, 1)):
        header = get_sheet_labels(leader)
        sheets = (
            (
                name,
                chain(
                    [header],
                    (
                        values
                        for _, _, _, _, *values in sheet_rows
                        if values[0] is not None
                    ),
                ),
            )
            for name, sheet_rows in groupby(workbook_rows, itemgetter(3))
        )
        stream = filesystem.open_output_stream(staging_path, buffer_size=2**16)
        try:
            with stream:
                write_workbook(stream, sheets, HEADER_COLOURS)
        except BaseException:
            filesystem.delete_file(staging_path)
            raise
        name = _safe_name(leader) + FILE_SUFFIX
        path = f"{get_report_folder(report)}/{name}"
        if filesystem.get_file_info(f"{root}/reports/{path}").is_file:
            filesystem.copy_file(
                f"{root}/reports/{path}",
                _ensure_parent_dir(filesystem, f"{root}/withdrawn/{attempt_id}/{path}"),
            )
        filesystem.move(
            staging_path, _ensure_parent_dir(filesystem, f"{root}/reports/{path}")
        )
        yield report, leader, name


def _list_files(shelf: TaskFolder, report: list[str]) -> Iterator[tuple]:
    filesystem, root = shelf.open()
    for file in filesystem.get_file_info(
        fs.FileSelector(
            f"{root}/reports/{get_report_folder(report)}", allow_not_found=True
        )
    ):
        if file.base_name.endswith(FILE_SUFFIX):
            yield report, unquote(
                file.base_name.removesuffix(FILE_SUFFIX)
            ), file.base_name


def _archive_stale_files(
    shelf: TaskFolder, run: str, report: list[str], keep: list[str]
) -> Iterator[tuple]:
    filesystem, root = shelf.open()
    for _, leader, name in _list_files(shelf, report):
        if leader not in keep:
            path = f"{get_report_folder(report)}/{name}"
            filesystem.move(
                f"{root}/reports/{path}",
                _ensure_parent_dir(filesystem, f"{root}/withdrawn/{run}/{path}"),
            )
            yield report, leader, name


def _read_file(
    shelf: TaskFolder, report: list[str], leader: str, name: str
) -> Iterator[tuple]:
    filesystem, root = shelf.open()
    with filesystem.open_input_file(
        f"{root}/reports/{get_report_folder(report)}/{name}"
    ) as file:
        content = file.read()
    for sheet_no, (sheet_name, rows) in enumerate(read_sheets(content), 1):
        for row_no, cells in rows:
            values = list(map(cells.get, range(len(SHEET_COLUMNS))))
            yield report, leader, leader + FILE_SUFFIX, sheet_no, sheet_name, row_no, values
