"""Normalize and align the header rows of any number of sheets with different schemas in one job.

Headers are modeled as data, with one row per sheet and column. Windows and arrays span only the columns of one sheet
or sheet pair, never its rows, so they are bounded by the spreadsheet limit of 16,384 columns per sheet.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    asc_nulls_last,
    col,
    explode_outer,
    expr,
    last,
    row_number,
)

from cartonledger.functions.text import match_header_leaders, string_array
from cartonledger.operators.sheets import explode_sheet_pairs
from cartonledger.rules import HEADER_ROW, TX_HEADER_SUFFIX
from cartonledger.runtime import spread

# First header of the TX block. The CA total column immediately precedes it.
TX_BLOCK_HEADER = "type" + TX_HEADER_SUFFIX


def extract_lowercase_headers(cells: DataFrame) -> DataFrame:
    """Return one row per sheet column, up to the last non-empty one, with ``raw_header`` and a lowercase ``name``.

    Names are not trimmed. A column without a header is named ``unnamed: <col_idx>``.
    """
    map_sql = f"map_from_entries(collect_list(struct(col_idx, value)) FILTER (WHERE row_idx = {HEADER_ROW})) AS typed"
    return (
        cells.filter("value IS NOT NULL")
        .groupBy("sheet_id")
        .agg(expr(map_sql), expr("max(col_idx) AS right_edge"))
        .selectExpr("*", "explode(sequence(0, right_edge)) AS col_idx")
        .selectExpr("sheet_id", "col_idx", "typed[col_idx] AS raw_header")
        .selectExpr(
            "*",
            "IF(raw_header <> '', lower(raw_header), concat('unnamed: ', col_idx)) AS name",
        )
    )


def suffix_duplicate_headers(headers: DataFrame) -> DataFrame:
    """Add ``repeat_no`` and ``header``, suffixing duplicate names as ``name.1``, ``name.2`` and so on."""
    repeat_no_sql = "row_number() OVER (PARTITION BY sheet_id, name ORDER BY col_idx) - 1 AS repeat_no"
    header_sql = "IF(repeat_no = 0, name, concat(name, '.', repeat_no)) AS header"
    return headers.selectExpr("*", repeat_no_sql).selectExpr("*", header_sql)


def normalize_headers(cells: DataFrame) -> DataFrame:
    """Return each sheet column's lowercase ``header``, with placeholders for blanks and suffixes for duplicates."""
    return suffix_duplicate_headers(extract_lowercase_headers(cells)).drop("name")


def align_columns(pairs: DataFrame, headers: DataFrame) -> DataFrame:
    """Align both sheets of each pair to the same headers and assign each header a ``position`` on each sheet.

    A missing header is inserted, with a null ``col_idx``, directly after its predecessor on the other sheet so that
    it stays in its location block. Wednesday is aligned first, then Saturday is aligned to the result.

    To avoid inserting headers one at a time, each is sorted after its anchor: the nearest header to its left that
    exists on the target sheet.
    """
    pair_keys = ["sat_sheet_id", "wed_sheet_id"]
    columns = (
        spread(headers.join(explode_sheet_pairs(pairs), "sheet_id"), "sat_sheet_id")
        .groupBy(*pair_keys, "header")
        .agg(
            expr("min(IF(batch = 'sat', col_idx, NULL)) AS sat_col"),
            expr("min(IF(batch = 'wed', col_idx, NULL)) AS wed_col"),
        )
    )
    pair_window = Window.partitionBy("sat_sheet_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    original_sat_window = pair_window.orderBy(asc_nulls_last("sat_col"))
    aligned_wed_window = pair_window.orderBy("wed_anchor", "sat_col")
    aligned_sat_window = pair_window.orderBy("sat_anchor", "wed_position")
    unpivot_sql = """stack(2,
        sat_sheet_id, header, 'sat', sat_position, sat_col,
        wed_sheet_id, header, 'wed', wed_position, wed_col
    ) AS (sheet_id, header, batch, position, col_idx)"""
    return (
        columns.withColumn(
            "wed_anchor", last("wed_col", ignorenulls=True).over(original_sat_window)
        )
        .withColumn("wed_position", row_number().over(aligned_wed_window) - 1)
        .withColumn(
            "sat_anchor", last("sat_col", ignorenulls=True).over(aligned_wed_window)
        )
        .withColumn("sat_position", row_number().over(aligned_sat_window) - 1)
        .selectExpr(unpivot_sql)
        .filter("sheet_id IS NOT NULL")
    )


def leader_columns(aligned_headers: DataFrame, leaders: Sequence[str]) -> DataFrame:
    """Return the columns whose header starts with a leader's name, with that ``leader`` and a ``location``.

    A leader's columns are CA before the first one with the TX suffix, and TX from that column onward. Headers
    inserted by alignment are used to find this boundary but are excluded from the output.
    """
    return assign_column_leaders(aligned_headers, leaders).filter("leader IS NOT NULL")


def assign_column_leaders(
    aligned_headers: DataFrame, leaders: Sequence[str]
) -> DataFrame:
    """Return the :func:`leader_columns` plus all unmatched columns, which have a null ``leader``."""
    window_sql = "PARTITION BY sheet_id, leader ORDER BY position"
    location_sql = f"IF(bool_or(endswith(header, '{TX_HEADER_SUFFIX}')) OVER ({window_sql}), 'tx', 'ca') AS location"
    return (
        spread(aligned_headers, "sheet_id")
        .withColumn(
            "leader", explode_outer(match_header_leaders(col("header"), leaders))
        )
        .selectExpr("sheet_id", "leader", "col_idx", "header", location_sql)
        .filter("col_idx IS NOT NULL")
    )


def missing_columns(
    pairs: DataFrame, headers: DataFrame, leaders: Sequence[str]
) -> DataFrame:
    """Return each sheet's missing headers, compared with its paired sheet (``other_batch``) and with ``leaders``."""
    header_sets = (
        explode_sheet_pairs(pairs)
        .join(headers, "sheet_id", "left")
        .groupBy("sat_sheet_id", "wed_sheet_id", "product_line")
        .agg(
            expr("collect_set(IF(batch = 'sat', header, NULL)) AS on_sat"),
            expr("collect_set(IF(batch = 'wed', header, NULL)) AS on_wed"),
        )
    )
    expected_sql = "CASE WHEN expected_by = 'leaders' THEN leaders WHEN batch = 'sat' THEN on_wed ELSE on_sat END"
    missing_sql = f"explode(array_except({expected_sql}, IF(batch = 'sat', on_sat, on_wed))) AS header"
    return (
        explode_sheet_pairs(header_sets)
        .withColumn("leaders", string_array(leaders))
        .selectExpr("*", "explode(array('other_batch', 'leaders')) AS expected_by")
        .selectExpr("sheet_id", "expected_by", missing_sql, "batch", "product_line")
    )


def find_template_gaps(
    pairs: DataFrame, headers: DataFrame, leaders: Sequence[str]
) -> DataFrame:
    """Return each sheet's ``columns``, its ``missing`` leaders and their CA insertion index (``ahead``).

    A sheet is flagged as ``refused`` if a leader is missing and the end of its CA block cannot be determined.
    """
    layouts = headers.groupBy("sheet_id").agg(
        expr("sort_array(collect_list(struct(col_idx, header))) AS columns")
    )
    return (
        explode_sheet_pairs(pairs)
        .join(layouts, "sheet_id", "left")
        .withColumn("columns", expr("coalesce(columns, array())"))
        .withColumn("missing", array_except(string_array(leaders), "columns.header"))
        .withColumn(
            "ahead",
            expr(f"int(array_position(columns.header, '{TX_BLOCK_HEADER}')) - 2"),
        )
        .withColumn("refused", expr("size(missing) > 0 AND ahead < 0"))
    )


def complete_template(gaps: DataFrame) -> DataFrame:
    """Return each accepted sheet's layout, with an empty column per missing leader appended to both location blocks."""

    def build_empty_columns_sql(suffix: str) -> str:
        return f"transform(missing, name -> struct(int(NULL) AS col_idx, name || '{suffix}' AS header))"

    layout_sql = (
        f"slice(columns, 1, ahead) || {build_empty_columns_sql('')}"
        f" || slice(columns, ahead + 1, size(columns)) || {build_empty_columns_sql(TX_HEADER_SUFFIX)}"
    )
    return (
        gaps.filter("NOT refused")
        .withColumn("ahead", expr("greatest(ahead, 0)"))
        .selectExpr("sheet_id", f"posexplode({layout_sql}) AS (position, placed)")
        .select("sheet_id", "position", "placed.header", "placed.col_idx")
    )
