"""Catalog analytics: SKU listing periods and product lines that share SKUs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from cartonledger.analytics.weeks import with_streak_id
from cartonledger.operators.allocations import listing
from cartonledger.rules import DEFAULT_RULES, Rules
from cartonledger.runtime import materialize
from cartonledger.scaling.components import connected_components
from cartonledger.scaling.joins import splittable_join


def get_listing_periods(
    allocations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each SKU's contiguous listing periods per product line, flagging those that include the latest week."""
    series_keys = ["product_line", "sku"]
    latest_week = allocations.select(F.max("week_start")).scalar()
    return (
        with_streak_id(listing(allocations, rules), series_keys)
        .groupBy(*series_keys, "run")
        .agg(
            expr("min(week_start) AS first_week"),
            expr("max(week_start) AS last_week"),
            expr("count(*) AS weeks"),
        )
        .withColumn("is_current", col("last_week") == latest_week)
        .drop("run")
    )


def group_linked_product_lines(
    allocations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group each week's product lines into families that share SKUs, directly or transitively.

    Product lines that share a SKU each get an edge to the minimum line among them, rather than pairwise edges.
    """
    listings = materialize(
        listing(allocations, rules).selectExpr(
            "week_start", "product_line AS node", "sku"
        )
    )
    shared_skus = (
        listings.groupBy("week_start", "sku")
        .agg(expr("min(node) AS neighbour"), expr("count(*) AS sheets"))
        .filter("sheets > 1")
    )
    edges = splittable_join(listings, shared_skus, ["week_start", "sku"], "left")
    nodes = materialize(
        edges.groupBy("week_start", "node")
        .agg(expr("count(neighbour) AS shared_skus"))
        .join(
            connected_components(edges, ["week_start"]), ["week_start", "node"], "left"
        )
        .withColumn("component", coalesce("component", "node"))
    )
    family_keys = ["week_start", "component"]
    families = nodes.groupBy(*family_keys).agg(
        expr("min(node) AS family"), expr("count(*) AS family_lines")
    )
    return splittable_join(nodes, families, family_keys).selectExpr(
        "week_start", "node AS product_line", "family", "family_lines", "shared_skus"
    )
