"""Compare a query's result with the equivalent reference SQL executed in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cartonledger.plans.catalog import build_sql_statement
from cartonledger.sources.tables import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for every input table in ``data_dir``."""
    conn = duckdb.connect()
    conn.execute("SET enable_progress_bar = false")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return conn


def run_sql(name: str, data_dir: str) -> pa.Table:
    """Run the SQL statement called ``name`` and return the result as an Arrow table."""
    with connect(data_dir) as conn:
        return conn.sql(build_sql_statement(name)).to_arrow_table()


def diff_against_sql(
    result: DataFrame | pa.Table, data_dir: str, name: str
) -> list[str]:
    """Return schema or row differences between ``result`` and the SQL statement ``name``; empty if they match."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(name, data_dir)
    if _describe_schema(actual) != _describe_schema(expected):
        return [
            f"columns {_describe_schema(actual)}, expected {_describe_schema(expected)}"
        ]

    diffs = (
        [f"{len(actual)} rows, expected {len(expected)}"]
        if len(actual) != len(expected)
        else []
    )
    actual, expected = _sort_table(actual), _sort_table(expected)
    if not all(
        left.equals(right) for left, right in zip(actual.columns, expected.columns)
    ):
        for actual_row, expected_row in zip(
            zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
        ):
            if actual_row != expected_row and not all(
                map(_values_match, actual_row, expected_row)
            ):
                return [*diffs, f"{actual_row}, expected {expected_row}"]
    return diffs


def _describe_schema(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all columns, floating-point columns last, so that rounding errors cannot reorder rows."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
