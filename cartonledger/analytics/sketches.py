"""Approximate aggregations and sampling of credited order lines, using bounded memory per team and week."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    row_number,
    xxhash64,
)

from cartonledger.analytics.weeks import lookback_window


def estimate_distinct_skus(credited: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate each team's distinct SKU count per week, over a rolling four weeks and to date.

    One HyperLogLog sketch is built per team and week and merged for the longer windows, so the input is scanned once.
    The standard error is about ``1.04 / sqrt(2 ** precision)``, or 0.8% by default.
    """
    cumulative_window = Window.partitionBy("leader").orderBy("week_start")
    weekly_sketches = credited.groupBy("week_start", "leader").agg(
        expr("count(*) AS lines"),
        hll_sketch_agg(xxhash64("sku"), precision).alias("sketch"),
    )
    return weekly_sketches.select(
        "week_start",
        "leader",
        "lines",
        _estimate_cardinality(col("sketch")).alias("skus_week"),
        _estimate_cardinality(
            hll_union_agg("sketch").over(lookback_window(["leader"], 21, 0))
        ).alias("skus_4_weeks"),
        _estimate_cardinality(hll_union_agg("sketch").over(cumulative_window)).alias(
            "skus_to_date"
        ),
    )


def estimate_carton_quantiles(credited: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 order size per team and location, by week and overall (null ``week_start``).

    Each estimate is an observed value with a rank error of at most ``lines / accuracy``.
    """
    team_keys = ["leader", "location"]
    return (
        credited.selectExpr(
            *team_keys, "week_start", "IF(cartons > 0, cartons, NULL) AS size"
        )
        .groupingSets([[*team_keys, "week_start"], team_keys], *team_keys, "week_start")
        .agg(
            expr("count(size) AS lines"),
            percentile_approx("size", [0.5, 0.9, 0.99], accuracy).alias("sizes"),
        )
        .filter("lines > 0")
        .selectExpr(
            *team_keys,
            "week_start",
            "lines",
            "sizes[0] AS p50",
            "sizes[1] AS p90",
            "sizes[2] AS p99",
        )
    )


def find_frequent_skus(credited: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find SKUs that make up at least ``min_share`` of a team's order lines, using one frequent-items sketch per team.

    The sketch is sized for an error below 10% of ``min_share``, and the threshold is lowered by the same amount. No SKU
    at or above ``min_share`` is missed, and none below 80% of it is reported.
    """
    max_error = min_share / 10
    top_k = int(1 / (min_share - 2 * max_error)) + 1
    max_items_tracked = int(4 / max_error)
    return (
        credited.groupBy("leader")
        .agg(
            expr("count(*) AS team_lines"),
            expr(f"approx_top_k(sku, {top_k}, {max_items_tracked}) AS frequent"),
        )
        .selectExpr(
            "leader", "team_lines", "inline(frequent) AS (sku, estimated_lines)"
        )
        .filter(col("estimated_lines") >= col("team_lines") * (min_share - max_error))
        .select("leader", "sku", "team_lines", "estimated_lines")
    )


def draw_audit_sample(credited: DataFrame, size: int = 25, seed: int = 0) -> DataFrame:
    """Draw a stratified sample of up to ``size`` distinct order lines per team and week.

    Lines are deduplicated so that each is equally likely, then ordered by hash so that the sample is deterministic for
    a given input and seed. Spark limits each task to ``size`` lines per stratum before the shuffle.
    """
    strata_keys = ["week_start", "leader"]
    population = credited.select(*strata_keys, "line_id").distinct()
    strata_sizes = population.groupBy(*strata_keys).agg(expr("count(*) AS population"))
    window = Window.partitionBy(*strata_keys).orderBy(
        xxhash64(*strata_keys, "line_id", lit(seed)), "line_id"
    )
    return (
        population.withColumn("draw_no", row_number().over(window))
        .filter(col("draw_no") <= size)
        .join(strata_sizes, strata_keys)
        .selectExpr(
            *strata_keys,
            "draw_no",
            "line_id",
            "population",
            f"population / least(population, {size}) AS weight",
        )
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count of an HLL sketch deterministically.

    An unmerged sketch's estimate depends on update order. The self-union makes it depend only on the contents.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
