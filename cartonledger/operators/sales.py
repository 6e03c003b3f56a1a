"""Aggregate exported order lines into cartons sold per team."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from cartonledger.functions.cartons import boxes_to_cartons, pack_size
from cartonledger.functions.numbers import sum_or_zero
from cartonledger.functions.text import location_of
from cartonledger.operators.teams import assign_team
from cartonledger.rules import BOX, CARTON, DEFAULT_RULES, Rules
from cartonledger.sources.tables import require_columns

ORDER_COLUMNS = (
    "sku",
    "item_name",
    "sales_person",
    "warehouse",
    "usage_unit",
    "quantity",
)

# A series is one team, location and SKU across all weeks. A position is a single week of a series.
SERIES_KEYS = ("leader", "location", "sku")
POSITION_KEYS = ("week_start", *SERIES_KEYS)


def convert_box_rows(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``pack_size`` and convert box lines to cartons. Other lines keep their unit and quantity."""
    is_box = col("usage_unit") == BOX
    cartons = boxes_to_cartons(col("pack_size"), col("quantity"), rules)
    return orders.withColumn("pack_size", pack_size(col("item_name"))).withColumns(
        {
            "quantity": when(is_box, cartons).otherwise(col("quantity")),
            "usage_unit": when(is_box, CARTON).otherwise(col("usage_unit")),
        }
    )


def with_cartons(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``cartons`` (null for units other than box or carton) and ``pack_size`` for box lines.

    The exported unit and quantity are unchanged, and item names are parsed only for box lines.
    """
    unit = col("usage_unit")
    quantity = col("quantity")
    is_box = unit == BOX
    cartons = when(is_box, boxes_to_cartons(col("pack_size"), quantity, rules)).when(
        unit == CARTON, quantity
    )
    return orders.withColumn(
        "pack_size", pack_size(when(is_box, col("item_name")))
    ).withColumn("cartons", cartons)


def is_countable_unit() -> Column:
    """Return a predicate that is true for lines sold by the box or by the carton."""
    return col("usage_unit").isin(BOX, CARTON)


def map_warehouse_locations(orders: DataFrame) -> DataFrame:
    """Map each line's warehouse to a ``location``, dropping lines with an unmapped warehouse."""
    return orders.withColumn("location", location_of(col("warehouse"))).filter(
        "location IS NOT NULL"
    )


def attribute_to_leaders(
    orders: DataFrame,
    roster: DataFrame,
    leaders: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the lines sold by the teams of ``leaders``, adding ``leader`` and ``matched_name``."""
    assigned_orders = assign_team(orders, roster, scope).withColumnRenamed(
        "team", "leader"
    )
    return assigned_orders.filter(col("leader").isin(list(leaders)))


def filter_countable_lines(
    orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep lines with a SKU, a countable unit and a ``location``, and add ``cartons``. Supports streaming input."""
    return with_cartons(
        map_warehouse_locations(orders).filter(
            col("sku").isNotNull() & is_countable_unit()
        ),
        rules,
    )


def credited_lines(
    orders: DataFrame,
    roster: DataFrame,
    leaders: Sequence[str],
    rules: Rules = DEFAULT_RULES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the countable order lines attributed to a team, with ``leader``, ``location`` and ``cartons``.

    Rows are not deduplicated, so a line exported twice counts twice. Boxes are rounded to cartons per line.
    """
    require_columns(orders, "sales_orders", [*scope, *ORDER_COLUMNS])
    return filter_countable_lines(
        attribute_to_leaders(orders, roster, leaders, scope), rules
    )


def sold_by_leader(order_lines: DataFrame) -> DataFrame:
    """Aggregate credited order lines by position into a line count (``lines``) and total cartons (``sold``)."""
    return order_lines.groupBy(*POSITION_KEYS).agg(
        expr("count(*) AS lines"), sum_or_zero("cartons").alias("sold")
    )


def get_dedupe_order_columns(order_columns: Sequence[str]) -> list[str]:
    """Return the sort columns for deduplicating order lines: arrival time, quantity, then the rest in schema order."""
    priority_cols = ["received_at", "quantity"]
    return [
        *priority_cols,
        *(name for name in order_columns if name not in ("line_id", *priority_cols)),
    ]


def get_latest_lines(orders: DataFrame) -> DataFrame:
    """Return the latest record for each ``line_id``, with all values taken from the same row."""
    latest = orders.groupBy("line_id").agg(
        F.max(struct(*get_dedupe_order_columns(orders.columns))).alias("state")
    )
    return latest.select("line_id", "state.*").select(*orders.columns)
