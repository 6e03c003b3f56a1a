"""Compute each team's remaining balance: ``total = sat + wed + additional - sold``.

A report has a row for every leader, location and listed SKU, and many of those rows are all zero. To avoid shuffling
them, amounts are aggregated, nested into one small map per SKU and joined at that grain. The maps are exploded into
per-leader rows only in the final stage.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, when

from cartonledger.functions.labels import AMOUNT_COLUMNS
from cartonledger.functions.numbers import sum_or_zero
from cartonledger.functions.text import string_array
from cartonledger.operators.allocations import (
    ALLOCATION_COLUMNS,
    BATCH_AMOUNTS,
    get_listed_cells,
    filter_saturday_lines,
    filter_sku_cells,
)
from cartonledger.operators.grants import GRANT_COLUMNS, get_credited_grants
from cartonledger.operators.sales import ORDER_COLUMNS, POSITION_KEYS, credited_lines
from cartonledger.rules import BATCHES, LOCATIONS, MEASURES, DEFAULT_RULES, Rules
from cartonledger.scaling.joins import splittable_join
from cartonledger.scaling.task_size import repartition_for_sort
from cartonledger.sources.tables import require_columns

BALANCE_KEY = ("week_start", "leader", "product_line", "sku", "location")

# Measures that do not come from the allocation sheets and therefore have no product line.
MOVEMENTS = ("additional", "sold")

_AMOUNT_COLUMNS = (*BATCHES, *MOVEMENTS)
_ENTRIES_TO_MAP_SQL = "map_from_entries(collect_list(entry))"


def compute_allocation_balance(
    allocations: DataFrame,
    additional: DataFrame,
    orders: DataFrame,
    roster: DataFrame,
    leaders: Sequence[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each team's remaining cartons per week, product line, listed SKU and location.

    A SKU listed on two product lines has its grants and sales applied to both. Unlisted SKUs are excluded.

    Raises:
        MissingColumnsError: If an input is missing a required column.
    """
    require_columns(allocations, "allocations", ALLOCATION_COLUMNS)
    return apply_movements(
        allocations,
        get_weekly_movements(additional, orders, roster, leaders, rules),
        leaders,
        rules,
    )


def apply_movements(
    allocations: DataFrame,
    movements_df: DataFrame,
    leaders: Sequence[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the balance from the allocations and the given :func:`movements`."""
    report = pivot_locations(
        with_movements(build_nested_listing(allocations, leaders, rules), movements_df),
        leaders,
    )
    return unpivot_locations(report).select(*BALANCE_KEY, "flavor", *MEASURES)


def get_weekly_movements(
    additional: DataFrame,
    orders: DataFrame,
    roster: DataFrame,
    leaders: Sequence[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the :func:`movements` from the grant and order tables."""
    require_columns(additional, "additional", ["week_start", *GRANT_COLUMNS])
    require_columns(orders, "sales_orders", ["week_start", *ORDER_COLUMNS])
    return movements(
        get_credited_grants(additional, leaders),
        credited_lines(orders, roster, leaders, rules),
    )


def movements(
    grants: DataFrame, order_lines: DataFrame, period_col: str = "week_start"
) -> DataFrame:
    """Union credited grants and order lines, mapping their ``cartons`` to ``additional`` and ``sold`` respectively."""
    keys = [period_col, "leader", "location", "sku"]
    return grants.selectExpr(*keys, "cartons AS additional", "0D AS sold").unionByName(
        order_lines.selectExpr(*keys, "0D AS additional", "cartons AS sold")
    )


def sum_movements(movements_df: DataFrame) -> DataFrame:
    """Sum movements per position into ``new_additional`` and ``new_sold``, the deltas to apply to a stored balance."""
    return movements_df.groupBy(*POSITION_KEYS).agg(
        *(F.sum(name).alias(f"new_{name}") for name in MOVEMENTS)
    )


def nest_allocations(
    cells: DataFrame, report_keys: Sequence[str], leaders: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per report, product line and SKU, with its Saturday ``flavor`` and a map of allocations by leader.

    Args:
        cells: Allocation cells with the ``report_keys`` columns, ``product_line``, ``sku``, ``flavor``, ``batch``,
            ``leader``, ``location`` and ``qty``. A cell whose leader is not in ``leaders`` lists its SKU but
            contributes no quantity.
        report_keys: The columns that identify a report.
    """
    keys = [*report_keys, "product_line", "sku"]
    flavor = expr("min(IF(batch = 'sat', flavor, NULL)) AS flavor")
    sums = _sum_per_leader(
        _prepare_leader_amounts(cells, leaders), keys, BATCHES, flavor
    )
    return sums.groupBy(*keys).agg(
        F.min("flavor").alias("flavor"), expr(f"{_ENTRIES_TO_MAP_SQL} AS _allocated")
    )


def build_nested_listing(
    allocations: DataFrame, leaders: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows common to all reports of a week, nested by :func:`nest_allocations`."""
    return filter_saturday_lines(
        nest_allocations(filter_sku_cells(allocations, rules), ["week_start"], leaders),
        allocations,
    )


def with_movements(
    nested_df: DataFrame, movements_df: DataFrame, period_col: str = "week_start"
) -> DataFrame:
    """Join the :func:`movements` to nested rows. ``period_col`` is the join key that links grants and sales to a report."""
    return _join_leader_map(
        nested_df, movements_df, [period_col, "sku"], MOVEMENTS, "_moved"
    )


def pivot_locations(nested_df: DataFrame, leaders: Sequence[str]) -> DataFrame:
    """Explode :func:`with_movements` output to one row per leader, with the five measures in ``ca_`` and ``tx_`` columns."""
    exploded_df = _explode_leader_maps(
        nested_df, leaders, _allocated=BATCHES, _moved=MOVEMENTS
    )
    totals = (
        f"{loc}_sat + {loc}_wed + {loc}_additional - {loc}_sold AS {loc}_total"
        for loc in LOCATIONS
    )
    return exploded_df.selectExpr("*", *totals).select(
        "leader", *nested_df.drop("_allocated", "_moved").columns, *AMOUNT_COLUMNS
    )


def unpivot_locations(
    report: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Unpivot the ``ca_`` and ``tx_`` columns into one row per ``location``."""
    location_cols = {
        location: [f"{location}_{measure}" for measure in measures]
        for location in LOCATIONS
    }
    stack_args = ", ".join(
        f"'{location}', {', '.join(cols)}" for location, cols in location_cols.items()
    )
    stacked = report.selectExpr(
        "*",
        f"stack({len(location_cols)}, {stack_args}) AS (location, {', '.join(measures)})",
    )
    return stacked.drop(*(name for cols in location_cols.values() for name in cols))


def join_measure_to_listing(
    listing_df: DataFrame, credited_df: DataFrame, leaders: Sequence[str], measure: str
) -> DataFrame:
    """Compute one balance measure by summing the ``cartons`` of credited grants or order lines for every report row."""
    joined_df = _join_leader_map(
        listing_df,
        credited_df.withColumn(measure, col("cartons")),
        ["week_start", "sku"],
        [measure],
        "_moved",
    )
    return unpivot_locations(
        _explode_leader_maps(joined_df, leaders, _moved=[measure]), [measure]
    ).select(*BALANCE_KEY, measure)


def net_positions(
    allocations: DataFrame,
    movements_df: DataFrame,
    leaders: Sequence[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the balance netted across product lines, so that grants and sales count once per SKU.

    ``remaining`` is the team's actual balance; ``reported_total`` is the sum of the totals shown on its ``sheets``.

    The result is partitioned by SKU, so windows over a series or over the teams need no further shuffle. Skew is not a
    concern: after aggregation, even the best-selling SKU has only one row per week and leader.
    """
    keys = ["week_start", "sku"]
    # Emit each cell twice so one aggregation yields both the leader sums and, with a null leader, the product lines.
    amounts = (
        _prepare_leader_amounts(get_listed_cells(allocations, rules), leaders)
        .selectExpr(
            *keys,
            "location",
            *BATCHES,
            "stack(2, leader, NULL, NULL, product_line) AS (leader, sheet)",
        )
        .unionByName(movements_df, allowMissingColumns=True)
    )
    nested_df = (
        repartition_for_sort(
            _sum_per_leader(amounts, [*keys, "sheet"], _AMOUNT_COLUMNS), "sku"
        )
        .groupBy(*keys)
        .agg(expr("count(sheet) AS sheets"), expr(f"{_ENTRIES_TO_MAP_SQL} AS _amounts"))
        .filter("sheets > 0")
    )
    return _compute_net_balance(
        unpivot_locations(
            _explode_leader_maps(nested_df, leaders, _amounts=_AMOUNT_COLUMNS),
            _AMOUNT_COLUMNS,
        )
    )


def active_positions(
    allocations: DataFrame,
    movements_df: DataFrame,
    leaders: Sequence[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the :func:`net_positions` that have an allocation cell, a grant or an order line. All others are zero."""
    listed_cells = get_listed_cells(allocations, rules)
    sheet_counts = listed_cells.groupBy("week_start", "sku").agg(
        expr("count(DISTINCT product_line) AS sheets")
    )
    leader_cells = listed_cells.filter(col("leader").isin(list(leaders))).selectExpr(
        *POSITION_KEYS, *BATCH_AMOUNTS
    )
    amounts = leader_cells.unionByName(movements_df, allowMissingColumns=True)
    sums = amounts.groupBy(*POSITION_KEYS).agg(
        *(sum_or_zero(name).alias(name) for name in _AMOUNT_COLUMNS)
    )
    # Force a sort-merge join: Spark estimates size from the compressed allocations and would broadcast large sheet counts.
    return _compute_net_balance(
        sums.join(sheet_counts.hint("merge"), ["week_start", "sku"])
    )


def _prepare_leader_amounts(cells: DataFrame, leaders: Sequence[str]) -> DataFrame:
    leader = col("leader")
    return cells.withColumn(
        "leader", when(leader.isin(list(leaders)), leader)
    ).selectExpr("*", *BATCH_AMOUNTS)


def _compute_net_balance(positions: DataFrame) -> DataFrame:
    return positions.selectExpr(
        *POSITION_KEYS,
        "sheets",
        "sat",
        "wed",
        "additional",
        "sat + wed + additional AS allocated",
        "sold",
        "sat + wed + additional - sold AS remaining",
        "sat + wed + sheets * additional - sheets * sold AS reported_total",
    )


def _sum_per_leader(
    amounts: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Group by ``keys`` and leader, building a map ``entry`` from the leader to the per-location sums of ``measures``."""
    sums_sql = ", ".join(
        f"sum(IF(location = '{location}', {measure}, NULL)) AS {location}_{measure}"
        for location in LOCATIONS
        for measure in measures
    )
    entry = expr(
        f"IF(leader IS NULL, NULL, struct(leader, struct({sums_sql}))) AS entry"
    )
    return amounts.groupBy(*keys, "leader").agg(entry, *extra_aggs)


def _join_leader_map(
    df: DataFrame,
    amounts: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    map_col: str,
) -> DataFrame:
    """Add ``map_col``, a map from leader to the per-location sums of ``measures``."""
    leader_maps = (
        _sum_per_leader(amounts, keys, measures)
        .groupBy(*keys)
        .agg(expr(f"{_ENTRIES_TO_MAP_SQL} AS {map_col}"))
    )
    return splittable_join(df, leader_maps, keys, "left")


def _explode_leader_maps(
    df: DataFrame, leaders: Sequence[str], **measures_by_map: Sequence[str]
) -> DataFrame:
    """Explode the map columns named in ``measures_by_map`` into one row per leader, filling missing amounts with 0."""
    exploded_df = df.withColumn("leader", explode(string_array(leaders))).withColumns(
        {map_col: expr(f"{map_col}[leader]") for map_col in measures_by_map}
    )
    amount_exprs = (
        f"coalesce({map_col}.{location}_{measure}, 0D) AS {location}_{measure}"
        for map_col, measures in measures_by_map.items()
        for location in LOCATIONS
        for measure in measures
    )
    return exploded_df.selectExpr("*", *amount_exprs).drop(*measures_by_map)
