"""Summary, historical and approximate analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from cartonledger.analytics import catalog, positions, sales, sketches
from cartonledger.operators.sales import credited_lines
from cartonledger.plans.inputs import (
    SALES_TABLES,
    read_balance_inputs,
    read_attributed_sales,
)
from cartonledger.sources.tables import (
    read_inputs,
    read_table,
    load_rules,
    collect_distinct_weeks,
)


def balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the balance by week, leader, location and product line, with sell-through, for management reporting."""
    return positions.balance_rollup(read_balance_inputs(spark, data_dir).balance())


def top_oversold_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most oversold SKUs per leader and week."""
    return positions.get_top_oversold(
        read_balance_inputs(spark, data_dir).active_positions()
    )


def oversold_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams that oversell a SKU in consecutive weeks."""
    return positions.oversold_streaks(
        read_balance_inputs(spark, data_dir).active_positions()
    )


def carry_forward_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry each position's unsold cartons forward to later weeks and report any overselling they cannot cover."""
    return positions.carry_forward_stock(
        read_balance_inputs(spark, data_dir).positions()
    )


def midweek_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day a team ran out of a SKU, even if a later replenishment masked the stockout."""
    inputs = read_balance_inputs(spark, data_dir)
    return positions.midweek_shortfalls(
        inputs.allocations, inputs.grants, inputs.credited, inputs.leaders, inputs.rules
    )


def idle_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams that are still allocated a SKU they no longer sell."""
    inputs, weekly_sales = read_balance_inputs(spark, data_dir).with_weekly_sales()
    return positions.idle_allocations(inputs.active_positions(), weekly_sales)


def salesperson_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each team's salespeople by weekly cartons sold."""
    return sales.salesperson_leaderboard(read_attributed_sales(spark, data_dir))


def sku_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each location's SKUs as A, B or C by their share of cartons sold."""
    return sales.classify_abc(read_attributed_sales(spark, data_dir))


def weekly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cartons per SKU and location, with week-over-week change and a four-week moving average."""
    orders, roster, leaders = read_inputs(spark, data_dir, *SALES_TABLES)
    return sales.compute_weekly_trend(
        credited_lines(orders, roster, leaders, rules=load_rules(data_dir)),
        collect_distinct_weeks(orders),
    )


def sku_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each SKU was listed on a product line's sheets."""
    return catalog.get_listing_periods(
        read_table(spark, data_dir, "allocations"), rules=load_rules(data_dir)
    )


def linked_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product lines that share SKUs and therefore deduct the same sales."""
    return catalog.group_linked_product_lines(
        read_table(spark, data_dir, "allocations"), rules=load_rules(data_dir)
    )


def approx_distinct_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct SKUs each team sells per week, over four weeks and to date."""
    return sketches.estimate_distinct_skus(read_attributed_sales(spark, data_dir))


def approx_carton_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order size quantiles, in cartons, per team and location."""
    return sketches.estimate_carton_quantiles(read_attributed_sales(spark, data_dir))


def approx_heavy_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: SKUs that account for roughly 0.5% or more of a team's order lines."""
    return sketches.find_frequent_skus(read_attributed_sales(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw an unbiased, reproducible sample of 25 order lines per team and week for manual review."""
    return sketches.draw_audit_sample(read_attributed_sales(spark, data_dir))
