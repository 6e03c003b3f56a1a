"""Queries for each step of attributing order lines and grants to teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lower

from cartonledger.functions.cartons import pack_size
from cartonledger.functions.numbers import sum_or_zero
from cartonledger.operators import grants, sales, teams
from cartonledger.plans.inputs import SALES_TABLES, read_attributed_sales
from cartonledger.rules import BOX
from cartonledger.sources.tables import read_inputs, read_table, load_rules


def dedupe_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the roster by name, keeping each name's first position and last team."""
    return teams.dedupe_roster(read_table(spark, data_dir, "roster"))


def match_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every roster name that is a literal substring of each salesperson string."""
    orders, roster = read_inputs(spark, data_dir, "sales_orders", "roster")
    return teams.find_all_roster_matches(teams.spellings(orders), roster)


def assign_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order line the team of the first roster name found in its salesperson string."""
    assigned = teams.assign_team(
        *read_inputs(spark, data_dir, "sales_orders", "roster")
    )
    return assigned.select("line_id", "sales_person", "matched_name", "team")


def lower_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's normalized keys: team and warehouse lowercased, SKU and unit unchanged."""
    assigned = teams.assign_team(
        *read_inputs(spark, data_dir, "sales_orders", "roster")
    )
    return assigned.select(
        "line_id", "team", lower("warehouse").alias("warehouse"), "sku", "usage_unit"
    )


def filter_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines sold by a team whose leader receives a report."""
    return sales.attribute_to_leaders(
        *read_inputs(spark, data_dir, *SALES_TABLES)
    ).select("line_id", "sales_person", "leader")


def filter_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines shipped from a CA or TX warehouse."""
    return sales.map_warehouse_locations(
        read_table(spark, data_dir, "sales_orders")
    ).select("line_id", "warehouse", "location")


def extract_pack_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pack size (bars per box) from each distinct item name and count its order lines."""
    item_counts = (
        read_table(spark, data_dir, "sales_orders")
        .groupBy("item_name")
        .agg(expr("count(*) AS lines"))
    )
    return item_counts.withColumn("pack_size", pack_size(col("item_name")))


def boxes_to_cartons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines sold by the box, with their quantity converted to whole cartons."""
    box_orders = read_table(spark, data_dir, "sales_orders").filter(
        col("usage_unit") == BOX
    )
    converted = sales.with_cartons(box_orders, load_rules(data_dir))
    return converted.selectExpr("line_id", "pack_size", "quantity AS boxes", "cartons")


def convert_box_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines, with box quantities converted to cartons."""
    converted = sales.convert_box_rows(
        read_table(spark, data_dir, "sales_orders"), rules=load_rules(data_dir)
    )
    return converted.select("line_id", "pack_size", "usage_unit", "quantity")


def filter_carton_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines attributed to a team, with quantities in cartons."""
    return read_attributed_sales(spark, data_dir).select(
        "line_id", *sales.POSITION_KEYS, "cartons"
    )


def sold_by_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the cartons sold per team, week, location and SKU."""
    return sales.sold_by_leader(read_attributed_sales(spark, data_dir))


def sum_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the cartons sold per team, location and SKU across all weeks."""
    return (
        read_attributed_sales(spark, data_dir)
        .groupBy("leader", "location", "sku")
        .agg(sum_or_zero("cartons").alias("sold"))
    )


def filter_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additional grants made to a leader who receives a report."""
    return grants.match_grants_to_leaders(
        *read_inputs(spark, data_dir, "additional", "leaders")
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manually entered grant cell with its parsed number, or null for non-numeric text."""
    cells = grants.unpivot_grants(read_table(spark, data_dir, "additional"))
    return cells.select("entry_id", "location", "raw_value", "cartons")


def additional_by_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the additional cartons granted per leader, week, location and SKU."""
    return grants.sum_grants_by_leader(
        grants.get_credited_grants(
            *read_inputs(spark, data_dir, "additional", "leaders")
        )
    )


def sum_additional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the additional cartons granted per leader, location and SKU across all weeks."""
    credited_grants = grants.get_credited_grants(
        *read_inputs(spark, data_dir, "additional", "leaders")
    )
    return credited_grants.groupBy("leader", "location", "sku").agg(
        sum_or_zero("cartons").alias("additional")
    )
