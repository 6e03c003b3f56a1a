"""Allocate a SKU's cartons across teams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, greatest, least, lit

from cartonledger.analytics.weeks import lookback_window
from cartonledger.functions.text import string_array
from cartonledger.operators.sales import POSITION_KEYS, SERIES_KEYS
from cartonledger.planning.transfers import POOL_PARTITION_CLAUSE, POOL_KEYS
from cartonledger.scaling.task_size import repartition_for_sort

RECENT_DAYS = 28


def with_recent_sales(positions: DataFrame, sold: DataFrame) -> DataFrame:
    """Add a ``recent`` column to each position: the team's sales over the previous four weeks, floored at 0."""
    recent_sales = greatest(
        F.sum("_sold").over(lookback_window(SERIES_KEYS, RECENT_DAYS, 1)), lit(0.0)
    )
    sales_df = sold.selectExpr(*POSITION_KEYS, "sold AS _sold")
    combined_df = positions.withColumn("_asked", lit(True)).unionByName(
        sales_df, allowMissingColumns=True
    )
    return (
        repartition_for_sort(combined_df, "sku")
        .withColumn("recent", recent_sales)
        .filter("_asked")
        .drop("_asked", "_sold")
    )


def propose_allocation(
    positions: DataFrame, sold: DataFrame, leaders: Sequence[str]
) -> DataFrame:
    """Apportion each pool's Saturday cartons by recent sales, in whole cartons, using the largest remainder method.

    Remainders are compared before dividing so that equal values tie exactly; ties are broken by order in ``leaders``.
    A pool that would overflow an integer carton count raises an error identifying the pool.
    """
    pool_total = f"sum(sat) OVER ({POOL_PARTITION_CLAUSE})"
    overflow_error = f"raise_error(concat_ws(' ', 'Too many Saturday cartons to split:', {', '.join(POOL_KEYS)}))"
    unassigned_cartons = f"pool - sum(whole) OVER ({POOL_PARTITION_CLAUSE})"
    remainder_rank = f"row_number() OVER ({POOL_PARTITION_CLAUSE} ORDER BY remainder DESC, seniority)"
    return (
        with_recent_sales(positions.select(*POSITION_KEYS, "sat"), sold)
        .withColumn("seniority", array_position(string_array(leaders), col("leader")))
        .selectExpr(
            "*",
            f"IF({pool_total} < 9E18, floor(greatest({pool_total}, 0D)), {overflow_error}) AS pool",
            f"IF(max(recent) OVER ({POOL_PARTITION_CLAUSE}) > 0, recent, 1D) AS weight",
        )
        .filter("pool > 0")
        .selectExpr("*", f"sum(weight) OVER ({POOL_PARTITION_CLAUSE}) AS all_weights")
        .selectExpr("*", "pool * weight % all_weights AS remainder")
        .selectExpr(
            "*", "bigint(rint((pool * weight - remainder) / all_weights)) AS whole"
        )
        .selectExpr(
            *POOL_KEYS,
            "leader",
            "sat",
            "weight",
            f"whole + IF({remainder_rank} <= {unassigned_cartons}, 1, 0) AS proposed",
        )
    )


def allocate_fair_share(positions: DataFrame) -> DataFrame:
    """Compute max-min fair shares for pools where demand exceeds supply, capping each team at a common ``level``.

    Meeting the smallest demands in full and splitting the rest equally gives one candidate level per team. Every
    candidate is a lower bound on the true level and one equals it, so the maximum is the true level.
    """
    demand_window = f"{POOL_PARTITION_CLAUSE} ORDER BY demand, leader"
    preceding_demand = f"coalesce(sum(demand) OVER ({demand_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0D)"
    remaining_team_count = f"count(*) OVER ({POOL_PARTITION_CLAUSE}) - row_number() OVER ({demand_window}) + 1"
    return (
        positions.filter("allocated <> 0 OR sold > 0")
        .selectExpr(
            *POOL_KEYS,
            "leader",
            f"greatest(sum(allocated) OVER ({POOL_PARTITION_CLAUSE}), 0D) AS pool",
            "sold AS demand",
            f"sum(greatest(sold, 0D)) OVER ({POOL_PARTITION_CLAUSE}) AS all_demand",
        )
        .filter("demand > 0 AND all_demand > pool")
        .selectExpr(
            "*", f"(pool - {preceding_demand}) / ({remaining_team_count}) AS candidate"
        )
        .selectExpr(
            *POOL_KEYS,
            "leader",
            "pool",
            "demand",
            f"max(candidate) OVER ({POOL_PARTITION_CLAUSE}) AS level",
        )
        .withColumn("granted", least("demand", "level"))
    )
