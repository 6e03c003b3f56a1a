"""Aggregations and time-series analytics for the balance and net positions."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from cartonledger.analytics.weeks import with_streak_id
from cartonledger.operators.allocations import get_listed_skus, get_reported_cells
from cartonledger.operators.sales import POSITION_KEYS, SERIES_KEYS
from cartonledger.rules import DEFAULT_RULES, Rules
from cartonledger.runtime import materialize
from cartonledger.scaling.task_size import repartition_for_sort

# Zero-based offset from the start of the week to the day each batch arrives.
ARRIVAL_DAY_OFFSETS = {"sat": 0, "wed": 3}
_LAST_DAY_OFFSET = 6


def balance_rollup(balance: DataFrame) -> DataFrame:
    """Roll up the balance by week, leader, location and product line. ``level`` is a row's number of grouping keys."""
    group_keys = ["week_start", "leader", "location", "product_line"]
    # Pre-aggregate so that the rollup does not duplicate every balance row once per level.
    base_totals = balance.groupBy(*group_keys).agg(
        expr("sum(sat + wed + additional) AS allocated"),
        expr("sum(sold) AS sold"),
        expr("sum(total) AS total"),
        expr("count_if(total < 0) AS oversold_rows"),
    )
    metrics = base_totals.columns[len(group_keys) :]
    return (
        base_totals.rollup(*group_keys)
        .agg(
            expr(f"{len(group_keys)} - bit_count(grouping_id()) AS level"),
            *(F.sum(c).alias(c) for c in metrics),
        )
        .selectExpr(
            "level",
            *group_keys,
            *metrics,
            "IF(allocated > 0, sold / allocated, NULL) AS sell_through",
        )
    )


def get_top_oversold(positions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most oversold positions per leader and week, with their ``share`` of the leader's total shortfall."""
    group_keys = ["week_start", "leader"]
    oversold = materialize(
        positions.filter("remaining < 0").selectExpr(
            *POSITION_KEYS, "allocated", "sold", "-remaining AS shortfall"
        )
    )
    totals = oversold.groupBy(*group_keys).agg(expr("sum(shortfall) AS team_shortfall"))
    # Spark also applies the rank limit before the shuffle, so no single task receives all of a team's positions.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("shortfall"), "sku", "location"
    )
    ranked = oversold.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= top_n
    )
    return ranked.join(totals, group_keys).selectExpr(
        *group_keys,
        "rank",
        "location",
        "sku",
        "allocated",
        "sold",
        "shortfall",
        "shortfall / team_shortfall AS share",
    )


def oversold_streaks(positions: DataFrame, min_weeks: int = 2) -> DataFrame:
    """Return streaks of at least ``min_weeks`` consecutive weeks in which a team oversold a SKU."""
    return (
        with_streak_id(positions.filter("remaining < 0"), SERIES_KEYS)
        .groupBy(*SERIES_KEYS, "run")
        .agg(
            expr("min(week_start) AS first_week"),
            expr("max(week_start) AS last_week"),
            expr("count(*) AS weeks"),
            expr("-sum(remaining) AS shortfall"),
            expr("min(struct(remaining, week_start)).week_start AS worst_week"),
        )
        .filter(col("weeks") >= min_weeks)
        .drop("run")
    )


def carry_forward_stock(positions: DataFrame) -> DataFrame:
    """Carry surplus stock into later weeks, floored at zero. Any shortfall beyond the surplus is ``uncovered``.

    Each series is scanned once in week order. Deriving the stock from the running total would avoid the Python step,
    but one very large shortfall would cause later surpluses to be lost to floating-point rounding.
    """

    def append_carried_in(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stock = 0.0
        for batch in batches:
            opening_stocks = []
            for week_no, change in zip(
                batch["week_no"].to_numpy().tolist(),
                batch["remaining"].to_numpy().tolist(),
            ):
                opening_stocks.append(stock if week_no > 1 else 0.0)
                stock = max(opening_stocks[-1] + change, 0.0)
            yield batch.append_column(
                "carried_in", pa.array(opening_stocks, pa.float64())
            )

    over_sql = f"OVER (PARTITION BY {', '.join(SERIES_KEYS)} ORDER BY week_start)"
    sorted_df = (
        repartition_for_sort(positions, "sku")
        .selectExpr(
            *POSITION_KEYS,
            "remaining",
            f"sum(remaining) {over_sql} AS running_total",
            f"row_number() {over_sql} AS week_no",
        )
        .sortWithinPartitions(*SERIES_KEYS, "week_start")
    )
    carryover_df = sorted_df.mapInArrow(
        append_carried_in, sorted_df.withColumn("carried_in", lit(0.0)).schema
    )
    return carryover_df.selectExpr(
        *POSITION_KEYS,
        "remaining",
        "carried_in",
        "greatest(carried_in + remaining, 0D) AS carried_out",
        "IF(carried_in + remaining < 0, -(carried_in + remaining), 0D) AS uncovered",
        "running_total",
    )


def midweek_shortfalls(
    allocations: DataFrame,
    grants: DataFrame,
    credited: DataFrame,
    leaders: Sequence[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return positions with negative end-of-day stock on any day of their week.

    Timestamps before the week count toward its first day; null timestamps and those after it count toward its last.
    """

    def day_offset_sql(time_col: str) -> str:
        return f"least(coalesce(datediff({time_col}, week_start), {_LAST_DAY_OFFSET}), {_LAST_DAY_OFFSET}) AS day"

    arrival_cases = " ".join(
        f"WHEN '{batch}' THEN {day}" for batch, day in ARRIVAL_DAY_OFFSETS.items()
    )
    cells = get_reported_cells(allocations, leaders, rules)
    events = (
        cells.selectExpr(
            *POSITION_KEYS, f"CASE batch {arrival_cases} END AS day", "qty AS change"
        )
        .unionByName(
            grants.selectExpr(
                *POSITION_KEYS, day_offset_sql("granted_at"), "cartons AS change"
            )
        )
        .unionByName(
            credited.selectExpr(
                *POSITION_KEYS, day_offset_sql("ordered_at"), "-cartons AS change"
            )
        )
    )
    daily_stock = ", ".join(
        f"coalesce(sum(IF(day <= {day}, change, 0D)), 0D)"
        for day in range(_LAST_DAY_OFFSET + 1)
    )
    # Force a sort-merge join: Spark estimates size from the compressed allocations and would broadcast a large table.
    listed_skus = get_listed_skus(allocations, rules).hint("merge")
    return (
        events.groupBy(*POSITION_KEYS)
        .agg(expr(f"array({daily_stock}) AS stocks"))
        .filter("array_min(stocks) < 0")
        .join(listed_skus, ["week_start", "sku"])
        .selectExpr(
            "*",
            f"filter(sequence(0, {_LAST_DAY_OFFSET}), day -> stocks[day] < 0) AS short",
        )
        .selectExpr(
            *POSITION_KEYS,
            "short[0] AS first_short_day",
            "size(short) AS short_days",
            "array_min(stocks) AS lowest_stock",
            f"stocks[{_LAST_DAY_OFFSET}] AS remaining",
        )
    )


def idle_allocations(
    positions: DataFrame, weekly_sales: DataFrame, min_weeks: int = 3
) -> DataFrame:
    """Return teams that were allocated a SKU in at least ``min_weeks`` weeks since their last sale of it, if any."""
    last_sales = (
        weekly_sales.filter("sold > 0")
        .groupBy(*SERIES_KEYS)
        .agg(expr("max(week_start) AS last_sold_week"))
    )
    return (
        positions.filter("allocated > 0")
        .join(last_sales, list(SERIES_KEYS), "left")
        .filter("last_sold_week IS NULL OR week_start > last_sold_week")
        .groupBy(*SERIES_KEYS, "last_sold_week")
        .agg(
            expr("max(week_start) AS last_allocated_week"),
            expr("count(*) AS idle_weeks"),
            expr("sum(allocated) AS idle_cartons"),
        )
        .filter(col("idle_weeks") >= min_weeks)
    )
