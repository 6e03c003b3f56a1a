"""Operators for allocation sheets already loaded as wide DataFrames, one per sheet, with headers as column names.

Column names are processed by the same operators as the header rows of uploaded forms. The resulting layout (one row
per column) is then applied to the sheet as a simple projection.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartonledger.operators import headers
from cartonledger.operators.unpivot import ProductSheets
from cartonledger.rules import HEADER_ROW, DEFAULT_RULES, Rules
from cartonledger.runtime import materialize
from cartonledger.sources.tables import SCHEMAS

_SHEET_PAIR_SCHEMA = "sat_sheet_id BIGINT, wed_sheet_id BIGINT"


def normalize_columns(sheet: DataFrame) -> DataFrame:
    """Lowercase the column names, assign names to blank ones and number duplicates."""
    return _apply_layout(
        sheet, _get_normalized_headers([sheet]).withColumn("position", col("col_idx"))
    )


def align_sheets(
    saturday_df: DataFrame, wednesday_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Align both sheets to the same normalized columns, filling missing columns with nulls."""
    pair_df = saturday_df.sparkSession.createDataFrame([(0, 1)], _SHEET_PAIR_SCHEMA)
    layout = headers.align_columns(
        pair_df, _get_normalized_headers([saturday_df, wednesday_df])
    )
    return _apply_layout(saturday_df, layout.filter("batch = 'sat'")), _apply_layout(
        wednesday_df, layout.filter("batch = 'wed'")
    )


def add_missing_leader_columns(
    sheet: DataFrame, leaders: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add null CA and TX columns for each missing leader, and return the sheet and those leaders' names."""
    gaps_df = headers.find_template_gaps(
        sheet.sparkSession.createDataFrame([(0, None)], _SHEET_PAIR_SCHEMA),
        _get_normalized_headers([sheet]),
        leaders,
    )
    missing_leaders, is_rejected = gaps_df.select("missing", "refused").first()
    if is_rejected:
        raise ValueError(
            f"No column stands before {headers.TX_BLOCK_HEADER!r}, so the end of the CA block is unknown"
        )
    return _apply_layout(sheet, headers.complete_template(gaps_df)), missing_leaders


def product_sheets(
    saturday_sheets: Mapping[str, DataFrame],
    wednesday_sheets: Mapping[str, DataFrame],
    week_start: date,
    leaders: Sequence[str],
    rules: Rules = DEFAULT_RULES,
) -> ProductSheets:
    """Build ``ProductSheets`` from one week's sheets, keyed by product line. Wednesday-only lines are excluded."""
    if not saturday_sheets:
        raise ValueError("There is no Saturday sheet")
    sheets, pairs = [], []
    for sheet_idx, (product_line, sheet) in enumerate(saturday_sheets.items()):
        wednesday_match = (
            [wednesday_sheets[product_line]] if product_line in wednesday_sheets else []
        )
        pairs.append(
            (
                len(sheets),
                len(sheets) + 1 if wednesday_match else None,
                week_start,
                product_line,
                sheet_idx,
            )
        )
        sheets += [sheet, *wednesday_match]
    body_cell_dfs = (
        _extract_body_cells(sheet, sheet_id) for sheet_id, sheet in enumerate(sheets)
    )
    # Row indices are generated here and are nondeterministic, so materialize the cells before anything uses them.
    cells_df = materialize(
        reduce(DataFrame.unionByName, body_cell_dfs, _extract_header_cells(sheets))
    )
    pairs_df = cells_df.sparkSession.createDataFrame(
        pairs,
        f"{_SHEET_PAIR_SCHEMA}, week_start DATE, product_line STRING, sheet_idx INT",
    )
    return ProductSheets(pairs_df, cells_df, leaders, ["week_start"], rules)


def _rename_columns_by_position(sheet: DataFrame) -> DataFrame:
    """Rename the columns to c0, c1 and so on, since the original names may be duplicated or contain dots."""
    return sheet.toDF(*(f"c{col_idx}" for col_idx in range(len(sheet.columns))))


def _extract_header_cells(sheets: Sequence[DataFrame]) -> DataFrame:
    cells = [
        (sheet_id, HEADER_ROW, col_idx, name)
        for sheet_id, sheet in enumerate(sheets)
        for col_idx, name in enumerate(sheet.columns)
    ]
    return sheets[0].sparkSession.createDataFrame(cells, SCHEMAS["sheet_cells"])


def _extract_body_cells(sheet: DataFrame, sheet_id: int) -> DataFrame:
    sheet = _rename_columns_by_position(sheet)
    string_casts = ", ".join(f"string({name})" for name in sheet.columns)
    rows_df = sheet.selectExpr(
        f"monotonically_increasing_id() + {HEADER_ROW + 1} AS row_idx",
        f"array({string_casts}) AS texts",
    )
    return rows_df.selectExpr(
        f"{sheet_id}L AS sheet_id", "row_idx", "posexplode(texts) AS (col_idx, value)"
    )


def _get_normalized_headers(sheets: Sequence[DataFrame]) -> DataFrame:
    return headers.normalize_headers(_extract_header_cells(sheets))


def _apply_layout(sheet: DataFrame, layout: DataFrame) -> DataFrame:
    ordered_columns = sorted(layout.select("position", "header", "col_idx").collect())
    select_exprs = (
        "double(NULL)" if column.col_idx is None else f"c{column.col_idx}"
        for column in ordered_columns
    )
    return (
        _rename_columns_by_position(sheet)
        .selectExpr(*select_exprs)
        .toDF(*(column.header for column in ordered_columns))
    )
