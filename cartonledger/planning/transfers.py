"""Propose transfers that cover oversold positions with surplus from other locations or teams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartonledger.scaling.task_size import repartition_for_sort

# A pool contains all teams' positions for one week, location and SKU, with one row per leader.
POOL_KEYS = ("week_start", "location", "sku")
POOL_PARTITION_CLAUSE = f"PARTITION BY {', '.join(POOL_KEYS)}"


def location_transfers(positions: DataFrame) -> DataFrame:
    """Transfer a team's surplus at one location to its shortfall at the other, up to the smaller of the two."""
    group_keys = ["week_start", "leader", "sku"]
    return (
        positions.filter("remaining <> 0")
        .groupBy(*group_keys)
        .agg(
            expr("max(struct(remaining, location)) AS giver"),
            expr("min(struct(remaining, location)) AS taker"),
        )
        .filter("giver.remaining > 0 AND taker.remaining < 0")
        .withColumn("cartons", expr("least(giver.remaining, -taker.remaining)"))
        .selectExpr(
            *group_keys,
            "giver.location AS from_location",
            "taker.location AS to_location",
            "cartons",
            "giver.remaining - cartons AS from_after",
            "taker.remaining + cartons AS to_after",
        )
    )


def team_rebalancing(positions: DataFrame) -> DataFrame:
    """Greedily match surpluses to shortfalls within each pool, largest first, until either side is exhausted.

    The running totals of both sides are merged into one sorted sequence. Each interval between consecutive totals is
    one transfer, from the surplus team to the shortfall team whose totals come next. This avoids joining the two sides.
    """
    running_total_window = (
        f"{POOL_PARTITION_CLAUSE}, remaining > 0 ORDER BY abs(remaining) DESC, leader"
    )
    descending_window = (
        f"{POOL_PARTITION_CLAUSE} ORDER BY reach DESC, abs(remaining), leader DESC"
    )
    return (
        repartition_for_sort(positions.filter("remaining <> 0"), *POOL_KEYS)
        .selectExpr(
            *POOL_KEYS,
            "leader",
            "remaining",
            f"sum(abs(remaining)) OVER ({running_total_window}) AS reach",
        )
        .selectExpr(
            *POOL_KEYS,
            f"last(IF(remaining > 0, leader, NULL)) IGNORE NULLS OVER ({descending_window}) AS from_leader",
            f"last(IF(remaining < 0, leader, NULL)) IGNORE NULLS OVER ({descending_window}) AS to_leader",
            f"reach - lead(reach, 1, 0D) OVER ({descending_window}) AS cartons",
        )
        .filter("cartons > 0 AND from_leader IS NOT NULL AND to_leader IS NOT NULL")
    )
