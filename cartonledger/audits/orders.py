"""Data quality checks for order line errors that distort cartons sold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from cartonledger.functions.cartons import boxes_to_cartons, pack_size
from cartonledger.functions.numbers import round_half_even, sum_or_zero
from cartonledger.functions.text import location_of, named_location
from cartonledger.operators.sales import (
    POSITION_KEYS,
    credited_lines,
    get_latest_lines,
    with_cartons,
)
from cartonledger.rules import BOX, CARTON, DEFAULT_RULES, Rules
from cartonledger.runtime import materialize
from cartonledger.scaling.joins import join_lookup, splittable_join
from cartonledger.scaling.running import compute_weighted_medians


def rounding_drift(credited: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the accumulated error from rounding each box line to cartons, per week, team and location."""
    bars = col("bars")
    return (
        credited.filter(col("usage_unit") == BOX)
        .withColumn("bars", expr("IF(cartons IS NULL, NULL, pack_size * quantity)"))
        .groupBy("week_start", "leader", "location")
        .agg(
            expr("count(cartons) AS lines"),
            expr("sum(bars) AS bars"),
            expr("sum(cartons) AS cartons"),
            round_half_even(F.sum(bars) / rules.bars_per_carton).alias(
                "cartons_rounded_once"
            ),
            (F.sum("cartons") * rules.bars_per_carton - F.sum(bars)).alias(
                "drift_bars"
            ),
            expr("count_if(bars <> 0 AND cartons = 0) AS vanished_lines"),
        )
        .filter("lines > 0")
    )


def misread_warehouses(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find warehouse names whose prefix-matched ``location`` differs from the location they contain as a whole word.

    ``Cairnfoot Depot`` maps to CA although it names no location, while ``Main TX``, ``Texas DC`` and ``ＣＡ Main``
    map to no location.
    """
    warehouse = col("warehouse")
    return (
        with_cartons(orders, rules)
        .withColumns(
            {"location": location_of(warehouse), "named": named_location(warehouse)}
        )
        .filter("location IS DISTINCT FROM named")
        .groupBy("warehouse", "location", col("named").alias("named_location"))
        .agg(expr("count(*) AS lines"), sum_or_zero("cartons").alias("cartons"))
    )


def repair_pack_sizes(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each SKU's most common pack size and the cartons recovered by imputing it on box lines that lack one."""
    line_counts = materialize(
        orders.filter((col("usage_unit") == BOX) & isnotnull("sku"))
        .select("sku", "quantity", pack_size(col("item_name")).alias("pack_size"))
        .groupBy(
            "sku",
            "pack_size",
            expr("IF(pack_size IS NULL, quantity, NULL) AS sizeless_boxes"),
        )
        .agg(expr("count(*) AS lines"))
    )
    modal_pack_sizes = (
        line_counts.filter("pack_size IS NOT NULL")
        .groupBy("sku")
        .agg(expr("min(struct(-lines, pack_size)).pack_size AS usual_pack_size"))
    )
    recovered_cartons = boxes_to_cartons(
        col("usual_pack_size"), col("sizeless_boxes"), rules
    ) * col("lines")
    return (
        splittable_join(line_counts, modal_pack_sizes, ["sku"], "left")
        .groupBy("sku", "usual_pack_size")
        .agg(
            expr("count(pack_size) AS sizes"),
            expr("sum(lines) AS box_lines"),
            expr("sum(IF(pack_size <> usual_pack_size, lines, 0)) AS odd_lines"),
            expr("sum(IF(pack_size IS NULL, lines, 0)) AS sizeless_lines"),
            sum_or_zero(recovered_cartons).alias("recovered_cartons"),
        )
    )


def repeated_line_overcount(
    orders: DataFrame,
    roster: DataFrame,
    leaders: Sequence[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return positions whose sales change when order lines are deduplicated to their latest export."""
    # Most lines are exported only once, so look up the duplicate IDs and deduplicate just those lines.
    duplicate_ids = (
        orders.groupBy("line_id")
        .agg(expr("count(*) > 1 AS repeated"))
        .filter("repeated")
    )
    flagged = join_lookup(orders, materialize(duplicate_ids), ["line_id"])
    reported_lines = flagged.selectExpr(
        *orders.columns, "true AS reported", "repeated IS NULL AS latest"
    )
    deduplicated = get_latest_lines(flagged.filter("repeated").select(*orders.columns))
    combined = reported_lines.unionByName(
        deduplicated.selectExpr("*", "false AS reported", "true AS latest")
    )
    return (
        credited_lines(combined, roster, leaders, rules)
        .groupBy(*POSITION_KEYS)
        .agg(
            expr("count_if(reported) AS lines_reported"),
            expr("count_if(latest) AS lines_latest"),
            expr("coalesce(sum(cartons) FILTER (WHERE reported), 0D) AS sold_reported"),
            expr("coalesce(sum(cartons) FILTER (WHERE latest), 0D) AS sold_latest"),
        )
        .filter("lines_reported <> lines_latest")
        .withColumn("overcount", expr("sold_reported - sold_latest"))
    )


def quantity_outliers(
    orders: DataFrame, min_lines: int = 20, max_score: float = 15.0
) -> DataFrame:
    """Find order lines whose quantity is more than ``max_score`` MADs above the median for their SKU and unit.

    The median absolute deviation (MAD) is floored at 1 and returned as ``spread``. Both medians are exact and computed
    from counts per distinct quantity rather than from individual lines. Groups under ``min_lines`` lines are skipped.
    """
    keys = ["sku", "usage_unit"]
    valid_lines = orders.filter(
        isnotnull("sku") & (col("quantity") > 0) & col("usage_unit").isin(BOX, CARTON)
    )
    counts = materialize(
        valid_lines.groupBy(*keys, "quantity").agg(expr("count(*) AS lines"))
    )
    medians = compute_weighted_medians(counts, keys, "quantity", "lines").filter(
        col("lines") >= min_lines
    )
    deviations = splittable_join(
        counts, medians.selectExpr(*keys, "median AS centre"), keys
    ).selectExpr(*keys, "centre", "abs(quantity - centre) AS distance", "lines")
    group_stats = compute_weighted_medians(
        deviations, [*keys, "centre"], "distance", "lines"
    ).selectExpr(*keys, "lines", "centre AS median", "greatest(median, 1D) AS spread")
    return (
        join_lookup(valid_lines, materialize(group_stats), keys, uses="lines")
        .selectExpr(
            "line_id",
            *keys,
            "quantity",
            "median",
            "spread",
            "(quantity - median) / spread AS score"
        )
        .filter(col("score") > max_score)
    )
