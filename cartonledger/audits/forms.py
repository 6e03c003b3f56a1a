"""Data quality checks for allocation form data that the report misreads or skips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    lit,
    lower,
    rint,
    size,
    when,
)

from cartonledger.functions.numbers import to_number
from cartonledger.functions.text import is_blank, is_sku
from cartonledger.operators.headers import normalize_headers
from cartonledger.operators.sheets import (
    get_latest_sheets,
    explode_sheet_pairs,
    select_sheets,
)
from cartonledger.operators.unpivot import (
    ProductSheets,
    unpivot_leader_cells,
    find_header_columns,
)
from cartonledger.rules import HEADER_ROW, DEFAULT_RULES, Rules
from cartonledger.scaling.joins import splittable_join

# Lowercase labels that identify a subtotal row in the SKU column.
SUBTOTAL_LABELS = ("subtotal", "合计")


def find_cell_errors(sheets: ProductSheets) -> DataFrame:
    """Return one row per allocation cell and error: non-numeric, negative, fractional or matching multiple leaders."""
    qty = col("qty")
    checks = {
        "not_a_number": qty.isNull() & ~is_blank(col("raw_value")),
        "negative": qty < 0,
        "fractional": qty != rint(qty),
        "claimed_twice": (qty != 0) & (size("owners") > 1),
    }
    errors = array_compact(
        array(
            *(when(condition, error_code) for error_code, condition in checks.items())
        )
    )
    return (
        unpivot_leader_cells(sheets.sku_rows())
        .withColumn("fault", explode(errors))
        .withColumn("claimed_by", array_join("owners.leader", ","))
        .select(
            "sheet_id", "row_idx", "col_idx", "fault", "sku", "raw_value", "claimed_by"
        )
    )


def subtotal_check(sheets: ProductSheets, tolerance: float = 1e-6) -> DataFrame:
    """Compare each leader column's last ``stated`` subtotal with the sum ``computed`` from the SKU rows above it."""
    rows = sheets.rows()
    subtotal_rows = rows.filter(lower("sku").isin(*SUBTOTAL_LABELS))
    last_subtotals = subtotal_rows.groupBy("sheet_id").agg(
        expr("max(row_idx) AS subtotal_row")
    )
    is_subtotal = col("row_idx") == col("subtotal_row")
    is_detail_row = is_sku(col("sku"), sheets.rules) & (
        col("row_idx") < col("subtotal_row")
    )
    return (
        unpivot_leader_cells(
            splittable_join(rows, last_subtotals, ["sheet_id"]).filter(
                is_subtotal | is_detail_row
            )
        )
        .groupBy("sheet_id", "col_idx", "header")
        .agg(
            expr("max(qty) FILTER (WHERE row_idx = subtotal_row) AS stated"),
            expr(
                "coalesce(sum(qty) FILTER (WHERE row_idx < subtotal_row), 0D) AS computed"
            ),
        )
        .withColumn(
            "agrees", coalesce(expr("abs(stated - computed)") <= tolerance, lit(False))
        )
    )


def unclaimed_columns(sheets: ProductSheets) -> DataFrame:
    """Return headers of columns that contain quantities but match no leader, with occurrence counts."""
    unmatched_sql = "map_filter(cells, (col_idx, _) -> NOT array_contains(coalesce(claims.col_idx, array()), col_idx))"
    column_totals = (
        sheets.sku_rows()
        .selectExpr(
            "sheet_id",
            "folder",
            "week_start",
            f"explode({unmatched_sql}) AS (col_idx, raw_value)",
        )
        .withColumn("qty", to_number(col("raw_value")))
        .filter("qty <> 0")
        .groupBy("sheet_id", "col_idx", "folder", "week_start")
        .agg(expr("count(*) AS cells"), expr("sum(qty) AS qty"))
    )
    return (
        column_totals.join(normalize_headers(sheets.cells), ["sheet_id", "col_idx"])
        .groupBy("header")
        .agg(
            expr("count(DISTINCT folder) AS folders"),
            expr("count(DISTINCT sheet_id) AS sheets"),
            expr("sum(cells) AS cells"),
            expr("sum(qty) AS qty"),
            expr("max(week_start) AS last_week"),
        )
    )


def skipped_product_sheets(
    forms: DataFrame,
    form_sheets: DataFrame,
    cells: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return sheets in the latest forms that look like product sheets but are excluded by their index or name."""
    sheets = get_latest_sheets(forms, form_sheets)
    skipped = sheets.join(
        explode_sheet_pairs(select_sheets(sheets, rules=rules)), "sheet_id", "left_anti"
    )
    sku_counts = (
        cells.filter((col("row_idx") > HEADER_ROW) & is_sku(col("value"), rules))
        .groupBy("sheet_id", col("col_idx").alias("sku_col"))
        .agg(expr("count(*) AS sku_rows"))
    )
    reason = (
        when(col("batch") == "wed", "no_saturday_partner")
        .when(col("sheet_idx") < rules.first_sheet, "too_early")
        .otherwise("too_late")
    )
    return (
        skipped.join(
            find_header_columns(cells, "sku", "flavor", "type").dropna(), "sheet_id"
        )
        .join(sku_counts, ["sheet_id", "sku_col"])
        .select(
            "sheet_id",
            "folder",
            "week_start",
            "batch",
            "sheet",
            "sheet_idx",
            "sku_rows",
            reason.alias("reason"),
        )
    )
