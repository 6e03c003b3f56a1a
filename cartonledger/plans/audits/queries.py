"""Data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartonledger.audits import (
    changes,
    forms,
    grants,
    orders,
    reconciliation,
    roster,
    spellings,
)
from cartonledger.operators.grants import get_credited_grants
from cartonledger.operators.headers import normalize_headers
from cartonledger.operators.sales import sold_by_leader
from cartonledger.plans.inputs import (
    FORM_TABLES,
    SALES_TABLES,
    read_attributed_sales,
    read_sheet_pairs,
    read_product_sheets,
)
from cartonledger.runtime import make_unique_path, materialize
from cartonledger.sinks.stored_table import publish
from cartonledger.sources.tables import read_inputs, read_table, load_rules


def sales_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize weekly order lines by outcome (counted or drop reason) and write the ``dropped_lines`` table."""
    inputs = read_inputs(
        spark, data_dir, "sales_orders", "roster", "allocations", "leaders"
    )
    classified_df = reconciliation.classify_order_lines(
        *inputs, rules=load_rules(data_dir)
    )
    dropped_df = classified_df.filter(col("outcome") != reconciliation.COUNTED)
    publish(
        dropped_df,
        f"{output or make_unique_path(spark, 'sales-reconciliation')}/dropped_lines",
    )
    return reconciliation.summarize_outcomes(
        classified_df, ["week_start"], count="lines"
    )


def additional_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize weekly grant cells by outcome (counted or drop reason) and write non-blank drops to ``lost_cells``."""
    inputs = read_inputs(spark, data_dir, "additional", "allocations", "leaders")
    classified_df = materialize(
        reconciliation.classify_grant_cells(*inputs, rules=load_rules(data_dir))
    )
    dropped_df = classified_df.filter(
        ~col("outcome").isin(reconciliation.COUNTED, "blank")
    )
    publish(
        dropped_df,
        f"{output or make_unique_path(spark, 'grant-reconciliation')}/lost_cells",
    )
    return reconciliation.summarize_outcomes(
        classified_df, ["week_start", "location"], count="cells"
    )


def unlisted_sku_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs that were sold but appear in no report, with the likely cause."""
    weekly_sales = sold_by_leader(read_attributed_sales(spark, data_dir))
    return reconciliation.unlisted_sku_sales(
        weekly_sales,
        read_table(spark, data_dir, "allocations"),
        rules=load_rules(data_dir),
    )


def unknown_salespeople(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salesperson names with no roster match, with the affected cartons and the closest roster name."""
    return roster.find_unknown_salespeople(
        *read_inputs(spark, data_dir, "sales_orders", "roster"),
        rules=load_rules(data_dir),
    )


def ambiguous_salespeople(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salesperson values that contain multiple roster names, where the first match may be wrong."""
    return roster.ambiguous_salespeople(
        *read_inputs(spark, data_dir, "sales_orders", "roster")
    )


def roster_reassignment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cartons reassigned between teams because a salesperson is listed again under another team."""
    return roster.compute_reassignment_impact(
        *read_inputs(spark, data_dir, "sales_orders", "roster"),
        rules=load_rules(data_dir),
    )


def salesperson_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of each salesperson's name under the most frequent spelling."""
    return spellings.cluster_names(read_table(spark, data_dir, "sales_orders"))


def rounding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far a team's sales deviate from actual bars sold when each box line is rounded to whole cartons."""
    return orders.rounding_drift(
        read_attributed_sales(spark, data_dir), rules=load_rules(data_dir)
    )


def repair_pack_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each SKU's usual pack size and report the cartons lost where an item name omits it."""
    return orders.repair_pack_sizes(
        read_table(spark, data_dir, "sales_orders"), rules=load_rules(data_dir)
    )


def repeated_line_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where duplicate and corrected order lines distort a team's cartons sold."""
    return orders.repeated_line_overcount(
        *read_inputs(spark, data_dir, *SALES_TABLES), rules=load_rules(data_dir)
    )


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order quantities that are high outliers for their SKU and unit, such as those typed with an extra zero."""
    return orders.quantity_outliers(read_table(spark, data_dir, "sales_orders"))


def misread_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse names that match a location by accident or fail to match the location they name."""
    return orders.misread_warehouses(
        read_table(spark, data_dir, "sales_orders"), rules=load_rules(data_dir)
    )


def repeated_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate additional grants and the excess cartons they add to the balance."""
    return grants.repeated_grants(
        get_credited_grants(*read_inputs(spark, data_dir, "additional", "leaders"))
    )


def ignored_form_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forms that were uploaded most recently but are ignored by the report because of their version."""
    return changes.find_ignored_uploads(read_table(spark, data_dir, "forms"))


def form_cell_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find allocation cells that the report parses incorrectly or that need review by a planner."""
    return forms.find_cell_errors(read_product_sheets(spark, data_dir))


def subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the subtotals on the allocation sheets against the SKU rows above them."""
    return forms.subtotal_check(read_product_sheets(spark, data_dir))


def unclaimed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that contain quantities but are not mapped to any leader's report."""
    return forms.unclaimed_columns(read_product_sheets(spark, data_dir))


def skipped_product_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid product sheets that the report skips because it selects sheets by position and name."""
    return forms.skipped_product_sheets(
        *read_inputs(spark, data_dir, *FORM_TABLES), rules=load_rules(data_dir)
    )


def form_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allocations that changed between the latest two versions of each form."""
    return changes.diff_form_versions(
        *read_inputs(spark, data_dir, *FORM_TABLES, "leaders"),
        rules=load_rules(data_dir),
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: columns added to or removed from each product line's Saturday sheet between weeks."""
    headers = normalize_headers(read_table(spark, data_dir, "sheet_cells"))
    return changes.header_drift(read_sheet_pairs(spark, data_dir), headers)
