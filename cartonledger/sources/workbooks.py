"""Decode workbooks in parallel into rows, cells and sheet metadata."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct

from cartonledger.rules import HEADER_ROW
from cartonledger.runtime import flat_map, make_unique_path, save, spread
from cartonledger.scaling.joins import broadcast_if_small
from cartonledger.sources.xlsx import read_sheets

# Maximum rows a task buffers per file until the file is known to be valid. Larger files are parsed twice.
MAX_BUFFERED_ROWS = 50_000

_MAX_SHEET_INDEX = 2**31 - 1
_CELLS_TYPE = pa.map_(pa.int32(), pa.string())

# One record per non-empty sheet row, plus a trailer record per file (null row_idx) with its sheet metadata or error.
_RECORD_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "sheet_idx": pa.int32(),
        "sheet": pa.string(),
        "row_idx": pa.int32(),
        "cells": _CELLS_TYPE,
        "tabs": pa.list_(
            pa.struct({"sheet": pa.string(), "top_rows": pa.list_(_CELLS_TYPE)})
        ),
        "fault": pa.string(),
    }
)


def build_sheet_selector(first: int, last: int, names: Column | None = None) -> Column:
    """Build a selector for the sheets at indices ``first`` to ``last`` inclusive, plus those listed in ``names``."""
    names = lit(None).cast("array<string>") if names is None else names
    return struct(
        lit(first).alias("first"), lit(last).alias("last"), names.alias("names")
    )


def select_no_sheets() -> Column:
    """Build a selector that matches no sheets, so decoding yields only a file's sheet metadata or parse error."""
    return build_sheet_selector(0, -1)


def decode(workbooks: DataFrame, files_df: DataFrame) -> DataFrame:
    """Decode the files in ``files_df``, which holds a ``file_id`` and a ``wanted`` sheet selector for each.

    Every file is parsed in full, since an error anywhere makes it unreadable, but only selected rows are emitted.
    """
    return flat_map(
        _join_file_contents(workbooks, files_df), _decode_workbook, _RECORD_SCHEMA
    )


def read_sheet_names(workbooks: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the sheet ``names`` for each ``file_id`` in ``files_df`` that can be opened, without parsing any sheet."""
    schema = pa.schema({"file_id": pa.int64(), "names": pa.list_(pa.string())})
    return flat_map(
        _join_file_contents(workbooks, files_df.select("file_id")),
        _parse_sheet_names,
        schema,
    )


def read_valid_cells(
    workbooks: DataFrame, max_buffered_rows: int = MAX_BUFFERED_ROWS
) -> DataFrame:
    """Return every non-empty cell in the readable files, without materializing intermediate results."""

    def decode_if_valid(file_id: int, content: bytes | None) -> Iterator[tuple]:
        records = _decode_workbook(file_id, content)
        buffered = list(islice(records, max_buffered_rows))
        overflow = deque(records, maxlen=1)
        *_, error = (overflow or buffered)[-1]
        return (
            ()
            if error
            else _decode_workbook(file_id, content) if overflow else buffered
        )

    rows_df = flat_map(_join_file_contents(workbooks), decode_if_valid, _RECORD_SCHEMA)
    cells_df = rows_df.selectExpr("*", "explode(cells) AS (col_idx, value)")
    return cells_df.select(
        "file_id", "sheet_idx", "row_idx", "col_idx", "sheet", "value"
    )


@dataclass(frozen=True)
class DecodedWorkbooks:
    """The selected contents of a set of files, decoded once and persisted to shared storage."""

    records: DataFrame

    @classmethod
    def of(cls, workbooks: DataFrame, files_df: DataFrame) -> "DecodedWorkbooks":
        """Run :func:`decode` and persist the result."""
        return cls(
            save(
                decode(workbooks, files_df),
                make_unique_path(files_df.sparkSession, "decoded-workbooks"),
            )
        )

    def outlines(self) -> DataFrame:
        """Return one row per file with its ``tabs`` (sheet names and rows through the header) or error (``fault``)."""
        return self.records.filter("row_idx IS NULL").select("file_id", "tabs", "fault")

    def all_rows(self) -> DataFrame:
        """Return every non-empty row of the selected sheets; ``cells`` maps column indices to cell text.

        Rows are streamed while a file is still being parsed, so memory use does not grow with sheet size. The result
        therefore includes partial rows from files that fail midway.
        """
        return self.records.filter("row_idx IS NOT NULL").drop("tabs", "fault")


def _join_file_contents(
    workbooks: DataFrame, files_df: DataFrame | None = None
) -> DataFrame:
    """Return ``file_id``, ``content`` and the other columns of ``files_df``.

    ZIP archives are not splittable, so the unit of parallelism is the file. Files are decoded in the task that scans
    them; their bytes are shuffled only if there are fewer input splits than cores.
    """
    contents_df = workbooks.select("file_id", "content")
    if files_df is not None:
        contents_df = contents_df.join(broadcast_if_small(files_df), "file_id")
    num_splits = workbooks.select("file_id").rdd.getNumPartitions()
    return (
        contents_df
        if num_splits >= workbooks.sparkSession.sparkContext.defaultParallelism
        else spread(contents_df, "file_id")
    )


def _parse_sheet_names(file_id: int, content: bytes | None) -> Iterator[tuple]:
    try:
        yield file_id, [name for name, _ in read_sheets(content)]
    except MemoryError:
        raise
    except Exception:
        # Safe to ignore: decoding hits the same error and reports it.
        return


def _decode_workbook(
    file_id: int, content: bytes | None, wanted: dict | None = None
) -> Iterator[tuple]:
    first, last, names = wanted.values() if wanted else (0, _MAX_SHEET_INDEX, None)
    sheet_metadata, error = [], None
    try:
        for sheet_idx, (sheet_name, rows) in enumerate(read_sheets(content)):
            top_rows = [{} for _ in range(HEADER_ROW + 1)]
            is_selected = first <= sheet_idx <= last or sheet_name in (names or ())
            for row_idx, cells in rows:
                if row_idx <= HEADER_ROW:
                    top_rows[row_idx] = cells
                if is_selected:
                    yield file_id, sheet_idx, sheet_name, row_idx, cells, None, None
            sheet_metadata.append((sheet_name, top_rows))
    except MemoryError:
        raise
    except Exception as exc:
        # Corrupt files raise many kinds of ZIP, XML and lookup errors. Catch them all so other files are still decoded.
        sheet_metadata, error = None, f"{type(exc).__name__}: {exc}"
    yield file_id, None, None, None, None, sheet_metadata, error
