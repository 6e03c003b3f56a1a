"""Build input tables from dictionaries. All names and figures in the tests are synthetic."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cartonledger.sources.tables import SCHEMAS

FIRST_WEEK = date(2024, 9, 1)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def week(offset: int) -> date:
    return FIRST_WEEK + timedelta(weeks=offset)


def make_timestamp(day: float, hour: float = 0) -> datetime:
    """Return the timestamp at the given offset from the start of the first week."""
    return datetime(2024, 9, 1) + timedelta(days=day, hours=hour)


def order(**changes: object) -> dict:
    defaults = {
        "line_id": 1,
        "week_start": FIRST_WEEK,
        "sku": "B1",
        "item_name": "Mint 10 Bars",
        "sales_person": "Al",
    }
    sale_defaults = {
        "warehouse": "CA Main",
        "usage_unit": "carton",
        "quantity": 1.0,
        "ordered_at": make_timestamp(1),
        "received_at": make_timestamp(1),
    }
    return defaults | sale_defaults | changes


def make_allocation(**changes: object) -> dict:
    defaults = {
        "week_start": FIRST_WEEK,
        "batch": "sat",
        "product_line": "L",
        "sku": "B1",
        "flavor": "Mint",
    }
    return defaults | {"leader": "ann", "location": "ca", "qty": 1.0} | changes


def make_grant(**changes: object) -> dict:
    return {
        "entry_id": 1,
        "week_start": FIRST_WEEK,
        "sku": "B1",
        "manager": "Ann",
        "granted_at": make_timestamp(1),
    } | changes


def upload(
    file_id: int,
    folder: str,
    kind: str | None,
    content: bytes | None = None,
    **changes: object,
) -> dict:
    defaults = {
        "version": 1,
        "file_name": f"{kind}.xlsx",
        "uploaded_at": make_timestamp(0),
        "content": content,
    }
    return {"file_id": file_id, "folder": folder, "kind": kind} | defaults | changes


def roster(*entries: tuple[str | None, str | None]) -> list[dict]:
    return [
        {"ord": ordinal, "sales": name, "team": team}
        for ordinal, (name, team) in enumerate(entries)
    ]


def leaders(*names: str) -> list[dict]:
    return [{"leader": name, "ord": ordinal} for ordinal, name in enumerate(names)]


def sheet_cells(sheet_id: int, grid: Iterable[Sequence]) -> list[dict]:
    return [
        {
            "sheet_id": sheet_id,
            "row_idx": row_idx,
            "col_idx": col_idx,
            "value": str(value),
        }
        for row_idx, row in enumerate(grid)
        for col_idx, value in enumerate(row)
        if value is not None
    ]


def make_form_tables(*forms: dict) -> dict[str, list[dict]]:
    """Build the three form tables. Each form holds its column values plus ``sheets``, a grid per sheet name."""
    tables = {"forms": [], "form_sheets": [], "sheet_cells": []}
    for form_id, form in enumerate(forms):
        defaults = {
            "folder": "desk",
            "week_start": FIRST_WEEK,
            "version": 1,
            "file_name": "form.xlsx",
            "uploaded_at": make_timestamp(0),
        }
        tables["forms"].append(defaults | form | {"form_id": form_id})
        for sheet_idx, (name, grid) in enumerate(form["sheets"].items()):
            sheet_id = len(tables["form_sheets"])
            sheet_row = {
                "sheet_id": sheet_id,
                "form_id": form_id,
                "sheet_idx": sheet_idx,
                "sheet": name,
            }
            tables["form_sheets"].append(sheet_row)
            tables["sheet_cells"] += sheet_cells(sheet_id, grid)
    return tables


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    fields = (column.split() for column in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({column: _ARROW_TYPES[data_type] for column, data_type in fields}),
    )


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[dict] = ()
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def append_parquet_file(folder: Path | str, name: str, rows: Iterable[dict]) -> None:
    """Append ``rows`` to a table as a new Parquet part file."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables; omitted tables are written empty."""
    for name in SCHEMAS:
        append_parquet_file(folder, name, tables.get(name, ()))
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def count_rows_on_disk(folder: Path) -> int:
    """Count the rows in all Parquet files under ``folder``, including files no table references anymore."""
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls first."""
    return sort_nulls_first(
        map(tuple, (df.select(*columns) if columns else df).collect())
    )


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def settings(spark: SparkSession, changes: dict[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
