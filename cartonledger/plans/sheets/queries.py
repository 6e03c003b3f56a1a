"""Queries that parse allocation forms with schema drift in their sheets and columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from cartonledger.functions.labels import measure_label
from cartonledger.operators import headers, sheets
from cartonledger.operators.balance import BALANCE_KEY, unpivot_locations
from cartonledger.operators.recovery import recover_allocations
from cartonledger.plans.inputs import (
    FORM_TABLES,
    read_form_report,
    read_sheet_pairs,
    read_product_sheets,
)
from cartonledger.rules import BATCHES, MEASURES
from cartonledger.runtime import run_concurrently, make_unique_path, materialize
from cartonledger.sinks.stored_table import publish
from cartonledger.sources.tables import read_inputs, read_table, load_rules


def select_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product sheets of each current Saturday form, paired with their Wednesday sheets."""
    return read_sheet_pairs(spark, data_dir)


def missing_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheets present in only one of a week's two forms."""
    return sheets.missing_sheets(*read_inputs(spark, data_dir, "forms", "form_sheets"))


def lower_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lowercase name for every sheet column, including columns with blank headers."""
    return headers.extract_lowercase_headers(read_table(spark, data_dir, "sheet_cells"))


def dedupe_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that duplicate a name within their sheet, with their suffixed headers."""
    suffixed = headers.suffix_duplicate_headers(lower_headers(spark, data_dir))
    return suffixed.filter("repeat_no > 0").select(
        "sheet_id", "col_idx", "name", "header"
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized header of every sheet column: lowercase, with a numeric suffix on duplicates."""
    return headers.normalize_headers(read_table(spark, data_dir, "sheet_cells"))


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align paired Saturday and Wednesday sheets so that each has the union of their columns."""
    return headers.align_columns(
        read_sheet_pairs(spark, data_dir), normalize_headers(spark, data_dir)
    )


def order_aligned_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns added by alignment, each with its position and preceding header."""
    previous_header_expr = (
        "lag(header) OVER (PARTITION BY sheet_id ORDER BY position) AS follows"
    )
    return (
        align_columns(spark, data_dir)
        .selectExpr("*", previous_header_expr)
        .filter("col_idx IS NULL")
        .drop("col_idx")
    )


def leader_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map sheet columns to their leader and location."""
    return read_product_sheets(spark, data_dir).leader_columns()


def build_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each leader column of a form to the header of the report column it is aggregated into."""
    product_sheets = read_product_sheets(spark, data_dir)
    label = coalesce(
        *(
            when(col("batch") == batch, measure_label(batch, "leader", "location"))
            for batch in BATCHES
        )
    )
    columns = product_sheets.leader_columns().join(
        sheets.explode_sheet_pairs(product_sheets.pairs), "sheet_id"
    )
    return columns.select(
        "sheet_id", "leader", "col_idx", "header", label.alias("label")
    )


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers missing from each sheet, compared with the other batch's sheet and the list of leaders."""
    product_sheets = read_product_sheets(spark, data_dir)
    return headers.missing_columns(
        product_sheets.pairs,
        headers.normalize_headers(product_sheets.cells),
        product_sheets.leaders,
    )


def complete_template(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each sheet's layout with empty CA and TX columns added for every missing leader.

    Sheets where the end of the CA block cannot be determined are written to ``refused_sheets``.
    """
    gaps = materialize(_find_template_gaps(spark, data_dir))
    rejected_sheets = gaps.filter("refused").select(
        "sheet_id", *sheets.FORM_SCOPE, "batch", "product_line", "missing"
    )
    publish(
        rejected_sheets,
        f"{output or make_unique_path(spark, 'templates')}/refused_sheets",
    )
    return headers.complete_template(gaps)


def place_template_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the columns a planner must insert to complete each sheet, with their positions."""
    return (
        headers.complete_template(_find_template_gaps(spark, data_dir))
        .filter("col_idx IS NULL")
        .drop("col_idx")
    )


def unpivot_allocations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpivot the wide sheets into a typed long-format table with one row per SKU row and leader column.

    Writes the table to ``allocations`` and the sheets that cannot be parsed to ``sheets_without_sku``.
    """
    output = output or make_unique_path(spark, "long-allocations")
    product_sheets = read_product_sheets(spark, data_dir)
    invalid_sheets = product_sheets.without_sku_header()
    allocations, _ = run_concurrently(
        spark,
        lambda: publish(product_sheets.allocations(), f"{output}/allocations"),
        lambda: publish(invalid_sheets, f"{output}/sheets_without_sku"),
    )
    return allocations


def sum_leader_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each SKU row's cartons per leader and location across regular, promotional and other columns."""
    return read_product_sheets(spark, data_dir).row_totals()


def form_balance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the balance directly from the raw Saturday and Wednesday sheets.

    Sheets that cannot be parsed are written to ``sheets_without_sku``.
    """
    product_sheets, report = read_form_report(spark, data_dir)
    publish(
        product_sheets.without_sku_header(),
        f"{output or make_unique_path(spark, 'form-balance')}/sheets_without_sku",
    )
    return unpivot_locations(report).select("folder", *BALANCE_KEY, "flavor", *MEASURES)


def recover_damaged_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the intended allocations from sheets with renamed headers, misnamed tabs or a missing CA/TX boundary."""
    return recover_allocations(
        *read_inputs(spark, data_dir, *FORM_TABLES, "leaders"),
        rules=load_rules(data_dir),
    )


def _find_template_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    product_sheets = read_product_sheets(spark, data_dir)
    return headers.find_template_gaps(
        product_sheets.pairs,
        headers.normalize_headers(product_sheets.cells),
        product_sheets.leaders,
    )
