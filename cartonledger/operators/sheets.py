"""Select the uploaded forms and sheets used as report input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cartonledger.rules import DEFAULT_RULES, Rules
from cartonledger.scaling.joins import splittable_join

# Key columns that pair a Saturday form with its Wednesday form.
FORM_SCOPE = ("folder", "week_start")


def get_latest_forms(forms: DataFrame) -> DataFrame:
    """Return the ``form_id`` with the highest version per folder, week and batch, breaking ties by highest id."""
    return forms.groupBy(*FORM_SCOPE, "batch").agg(
        expr("max(struct(version, form_id)).form_id AS form_id")
    )


def get_latest_sheets(forms: DataFrame, form_sheets: DataFrame) -> DataFrame:
    """Return the sheets of the latest forms, with their folder, week and batch."""
    return form_sheets.join(get_latest_forms(forms), "form_id")


def match_by_name(sheets: DataFrame, scope: Sequence[str] = FORM_SCOPE) -> DataFrame:
    """Return one row per ``scope`` and exact ``sheet`` name, with its id and index in each batch (null if absent)."""
    return sheets.groupBy(*scope, "sheet").agg(
        expr("min(IF(batch = 'sat', sheet_id, NULL)) AS sat_sheet_id"),
        expr("min(IF(batch = 'wed', sheet_id, NULL)) AS wed_sheet_id"),
        expr("min(IF(batch = 'sat', sheet_idx, NULL)) AS sat_idx"),
        expr("min(IF(batch = 'wed', sheet_idx, NULL)) AS wed_idx"),
    )


def select_sheets(
    sheets: DataFrame, scope: Sequence[str] = FORM_SCOPE, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Select Saturday product sheets by position and pair each with the Wednesday sheet of the same name, if any."""
    return (
        match_by_name(sheets, scope)
        .filter(col("sat_idx").between(rules.first_sheet, rules.last_sheet))
        .selectExpr(
            "sat_sheet_id",
            *scope,
            "sheet AS product_line",
            "sat_idx AS sheet_idx",
            "wed_sheet_id",
        )
    )


def explode_sheet_pairs(pairs: DataFrame) -> DataFrame:
    """Explode each pair from :func:`select_sheets` into one row per sheet, adding ``batch`` and ``sheet_id``."""
    unpivot_sql = (
        "stack(2, 'sat', sat_sheet_id, 'wed', wed_sheet_id) AS (batch, sheet_id)"
    )
    return pairs.selectExpr("*", unpivot_sql).filter("sheet_id IS NOT NULL")


def missing_sheets(forms: DataFrame, form_sheets: DataFrame) -> DataFrame:
    """Return sheet names found in only one of a week's two latest forms, and whether the other form is absent."""
    absence_flags = forms.groupBy(*FORM_SCOPE).agg(
        expr("every(batch = 'sat') OR every(batch = 'wed') AS form_absent")
    )
    unmatched = match_by_name(get_latest_sheets(forms, form_sheets)).filter(
        "sat_idx IS NULL OR wed_idx IS NULL"
    )
    return splittable_join(unmatched, absence_flags, FORM_SCOPE).selectExpr(
        *FORM_SCOPE,
        "sheet",
        "IF(sat_idx IS NULL, 'sat', 'wed') AS missing_in",
        "coalesce(sat_idx, wed_idx) AS sheet_idx",
        "form_absent",
    )
