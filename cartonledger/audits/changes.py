"""Change detection for allocation forms across versions and weeks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size

from cartonledger.functions.text import match_header_leaders, is_sku
from cartonledger.operators.headers import normalize_headers
from cartonledger.operators.unpivot import unpivot_leader_cells, data_rows
from cartonledger.rules import DEFAULT_RULES, Rules
from cartonledger.runtime import materialize


def diff_form_versions(
    forms: DataFrame,
    form_sheets: DataFrame,
    cells: DataFrame,
    leaders: Sequence[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the quantities per sheet, SKU and leader header that differ between each form's last two versions."""
    sheet_columns = (
        normalize_headers(cells)
        .withColumn("claimed", size(match_header_leaders(col("header"), leaders)) > 0)
        .groupBy("sheet_id")
        .agg(
            expr("min(col_idx) FILTER (WHERE header = 'sku') AS sku_col"),
            expr(
                "collect_list(struct(col_idx, header)) FILTER (WHERE claimed) AS claims"
            ),
        )
    )
    versions = _get_last_two_versions(forms).selectExpr(
        "*", "explode(array(form_id, previous_form_id)) AS upload"
    )
    layouts = (
        form_sheets.withColumnRenamed("form_id", "upload")
        .join(versions, "upload")
        .join(sheet_columns, "sheet_id")
    )

    # Sum in ascending order so that reordering rows cannot change the floating-point result.
    # Each collected list is limited to the values of one sheet column.
    def sum_sql(id_col: str) -> str:
        return f"aggregate(sort_array(collect_list(qty) FILTER (WHERE upload = {id_col})), 0D, (sum, qty) -> sum + qty)"

    return (
        unpivot_leader_cells(
            data_rows(cells, materialize(layouts)).filter(is_sku(col("sku"), rules))
        )
        .groupBy("form_id", "sheet", "sku", "header", "previous_form_id")
        .agg(
            expr(f"{sum_sql('previous_form_id')} AS qty_before"),
            expr(f"{sum_sql('form_id')} AS qty_after"),
        )
        .filter("qty_after <> qty_before")
    )


def find_ignored_uploads(forms: DataFrame) -> DataFrame:
    """Find forms whose latest upload is ignored because an earlier upload has a higher ``(version, form_id)``."""
    form_keys = ["folder", "week_start", "batch"]
    return (
        forms.groupBy(*form_keys)
        .agg(
            expr("max(struct(uploaded_at, version, form_id, file_name)) AS latest"),
            expr("max(struct(version, form_id)) AS used"),
        )
        .filter("latest.form_id <> used.form_id")
        .selectExpr(
            *form_keys,
            "latest.*",
            "used.version AS used_version",
            "used.form_id AS used_form_id",
        )
    )


def header_drift(sheet_pairs: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the headers added to or removed from each product line's Saturday sheet since its previous one."""
    over_sql = "OVER (PARTITION BY folder, product_line ORDER BY week_start)"
    lagged_pairs = sheet_pairs.selectExpr(
        "*",
        f"lag(week_start) {over_sql} AS previous_week",
        f"lag(sat_sheet_id) {over_sql} AS previous_sheet_id",
    )
    keys = ["folder", "product_line", "week_start", "header", "previous_week"]
    return (
        lagged_pairs.filter("previous_week IS NOT NULL")
        .selectExpr("*", "explode(array(sat_sheet_id, previous_sheet_id)) AS sheet_id")
        .join(headers, "sheet_id")
        .groupBy(*keys)
        .agg(
            expr("min(col_idx) FILTER (WHERE sheet_id = sat_sheet_id) AS new_col"),
            expr("min(col_idx) FILTER (WHERE sheet_id = previous_sheet_id) AS old_col"),
        )
        .filter("new_col IS NULL OR old_col IS NULL")
        .selectExpr(
            *keys,
            "IF(old_col IS NULL, 'added', 'removed') AS change",
            "coalesce(new_col, old_col) AS col_idx",
        )
    )


def _get_last_two_versions(forms: DataFrame) -> DataFrame:
    """Return the ``form_id`` and ``previous_form_id`` of each form that was uploaded more than once."""
    rank_sql = "row_number() OVER (PARTITION BY folder, week_start, batch ORDER BY version DESC, form_id DESC) AS age"
    return (
        forms.selectExpr("*", rank_sql)
        .filter("age <= 2")
        .groupBy("folder", "week_start", "batch")
        .agg(
            expr("min_by(form_id, age) AS form_id"),
            expr("max_by(form_id, age) AS previous_form_id"),
        )
        .filter("form_id <> previous_form_id")
    )
