"""Queries for the allocation balance and its intermediate steps."""

from pyspark.sql import DataFrame, SparkSession

from cartonledger.functions.numbers import coalesce_zero
from cartonledger.operators import allocations, balance, report
from cartonledger.operators.grants import get_credited_grants
from cartonledger.operators.sales import credited_lines
from cartonledger.plans.inputs import BALANCE_TABLES, SALES_TABLES, read_balance_inputs
from cartonledger.rules import MEASURES
from cartonledger.sources.tables import read_inputs, read_table, load_rules


def allocation_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the remaining cartons of each SKU per team, location and week."""
    return balance.compute_allocation_balance(
        *read_inputs(spark, data_dir, *BALANCE_TABLES), rules=load_rules(data_dir)
    )


def net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance per SKU rather than per sheet, so sales of a SKU on two product lines are deducted once."""
    return read_balance_inputs(spark, data_dir).positions()


def filter_sku_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter allocation cells to valid SKUs, excluding subtotals and other label rows."""
    return allocations.filter_sku_cells(
        read_table(spark, data_dir, "allocations"), rules=load_rules(data_dir)
    )


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing quantities in the allocation cells with 0."""
    return read_table(spark, data_dir, "allocations").withColumn(
        "qty", coalesce_zero("qty")
    )


def allocated_by_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each leader's allocations for the Saturday and Wednesday batches."""
    cells, leaders = read_inputs(spark, data_dir, "allocations", "leaders")
    return allocations.sum_allocations_by_leader(
        cells, leaders, rules=load_rules(data_dir)
    )


def join_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join Saturday cells to the matching Wednesday cells, keeping unmatched cells from both batches."""
    return allocations.join_batches(
        read_table(spark, data_dir, "allocations"), rules=load_rules(data_dir)
    )


def sku_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each allocation cell with its SKU's total in that column, which reveals duplicate SKU entries."""
    return allocations.with_sku_totals(
        read_table(spark, data_dir, "allocations"), rules=load_rules(data_dir)
    )


def count_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact SKU counts per product line and week, broken down by the batches that list them."""
    return allocations.count_skus(
        read_table(spark, data_dir, "allocations"), rules=load_rules(data_dir)
    )


def join_additional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join additional cartons to every report row. Grants for unlisted SKUs are dropped."""
    cells, additional, leaders = read_inputs(
        spark, data_dir, "allocations", "additional", "leaders"
    )
    listing_df = allocations.listing(cells, load_rules(data_dir))
    return balance.join_measure_to_listing(
        listing_df, get_credited_grants(additional, leaders), leaders, "additional"
    )


def join_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cartons sold to every report row. Sales of unlisted SKUs are dropped."""
    cells, orders, roster, leaders = read_inputs(
        spark, data_dir, "allocations", *SALES_TABLES
    )
    listing_df = allocations.listing(cells, load_rules(data_dir))
    return balance.join_measure_to_listing(
        listing_df,
        credited_lines(orders, roster, leaders, load_rules(data_dir)),
        leaders,
        "sold",
    )


def net_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the key and net total of each report row. A negative total means the team has oversold."""
    return allocation_balance(spark, data_dir).select(*balance.BALANCE_KEY, "total")


def locations_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the balance by location so that a SKU's CA and TX measures are on one row."""
    inputs = read_balance_inputs(spark, data_dir)
    listing_df = balance.build_nested_listing(
        inputs.allocations, inputs.leaders, inputs.rules
    )
    pivoted_df = balance.pivot_locations(
        balance.with_movements(listing_df, inputs.moved), inputs.leaders
    )
    return pivoted_df.select(
        *(name for name in report.REPORT_COLUMNS if name != "row_no")
    )


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listed SKU its row number on the report sheet."""
    return report.add_sku_row_numbers(
        allocations.listing(
            read_table(spark, data_dir, "allocations"), rules=load_rules(data_dir)
        )
    )


def project_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each location's five measures by row number, without SKU and flavor, for side-by-side layout."""
    inputs = read_balance_inputs(spark, data_dir)
    unpivoted_df = balance.unpivot_locations(
        report.build_allocation_report(inputs.packed_report(), inputs.leaders)
    )
    return unpivoted_df.select(*report.SHEET_KEYS, "location", "row_no", *MEASURES)


def label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the balance measures and label each with its bilingual report header."""
    return report.unpivot_labelled_measures(
        allocation_balance(spark, data_dir).drop("flavor")
    )
