"""Transformations on the long-format allocation table: one row per batch, product line, SKU, leader and location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, when

from cartonledger.functions.numbers import sum_or_zero
from cartonledger.functions.text import is_sku
from cartonledger.rules import BATCHES, DEFAULT_RULES, Rules
from cartonledger.runtime import materialize, spread
from cartonledger.scaling.joins import broadcast_if_small, splittable_join

ALLOCATION_COLUMNS = (
    "week_start",
    "batch",
    "product_line",
    "sku",
    "flavor",
    "leader",
    "location",
    "qty",
)

# Identifies a cell of a product sheet, regardless of batch.
CELL_KEY = ("week_start", "product_line", "sku", "leader", "location")

# Identifies a product line within a week.
_LINE_KEY = ("week_start", "product_line")

# SQL expressions that pivot ``qty`` into one column per batch.
BATCH_AMOUNTS = tuple(
    f"IF(batch = '{batch}', qty, NULL) AS {batch}" for batch in BATCHES
)

# A duplicate key that produces more Saturday-Wednesday pairs than this is salted across multiple tasks.
PAIRS_PER_TASK = 1_000_000


def filter_sku_cells(allocations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop rows whose SKU column holds a caption, remark or blank."""
    return allocations.filter(is_sku(col("sku"), rules))


def filter_saturday_lines(df: DataFrame, allocations: DataFrame) -> DataFrame:
    """Keep the rows of ``df`` whose product line has a Saturday sheet that week; reports exclude the others."""
    return splittable_join(
        df,
        allocations.filter("batch = 'sat'").select(*_LINE_KEY).distinct(),
        _LINE_KEY,
        "left_semi",
    )


def get_listed_cells(allocations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the cells that pass both :func:`filter_sku_cells` and :func:`filter_saturday_lines`.

    The set of Saturday lines quickly becomes too large to broadcast, so a semi join would shuffle every cell before
    aggregation. Instead, anti join against the much smaller set of lines without a Saturday sheet, which needs a
    shuffle only if that set is also too large to broadcast.
    """
    line_counts = allocations.groupBy(*_LINE_KEY).agg(
        expr("count_if(batch = 'sat') AS saturday_cells")
    )
    unlisted_lines = broadcast_if_small(
        materialize(line_counts.filter("saturday_cells = 0").select(*_LINE_KEY))
    )
    return splittable_join(
        filter_sku_cells(allocations, rules).dropna(subset=_LINE_KEY),
        unlisted_lines,
        _LINE_KEY,
        "left_anti",
    )


def get_reported_cells(
    allocations: DataFrame, leaders: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the cells included in reports: those with a valid SKU, a leader in ``leaders`` and a Saturday sheet."""
    return get_listed_cells(allocations, rules).filter(
        col("leader").isin(list(leaders))
    )


def listing(allocations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the rows common to all reports: each week's SKUs by product line, with the minimum Saturday ``flavor``."""
    grouped = filter_sku_cells(allocations, rules).groupBy(
        "week_start", "product_line", "sku"
    )
    return filter_saturday_lines(
        grouped.agg(expr("min(IF(batch = 'sat', flavor, NULL)) AS flavor")), allocations
    )


def get_listed_skus(allocations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each week's listed SKUs, with the number of ``sheets`` that list them."""
    return (
        listing(allocations, rules)
        .groupBy("week_start", "sku")
        .agg(expr("count(*) AS sheets"))
    )


def sum_allocations_by_leader(
    allocations: DataFrame, leaders: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum each leader's ``sat`` and ``wed`` cartons per week, reported product line, SKU and location."""
    keys = ["week_start", "leader", "product_line", "sku", "location"]
    sums = (
        filter_sku_cells(allocations, rules)
        .filter(col("leader").isin(list(leaders)))
        .selectExpr(*keys, *BATCH_AMOUNTS)
        .groupBy(*keys)
        .agg(*(sum_or_zero(batch).alias(batch) for batch in BATCHES))
    )
    return filter_saturday_lines(sums, allocations).select(*keys, *BATCHES)


def join_batches(
    allocations: DataFrame,
    rules: Rules = DEFAULT_RULES,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Full outer join the Saturday and Wednesday cells on ``CELL_KEY``.

    Duplicate keys produce a cross product. Skewed keys are salted to distribute the join across tasks: Saturday rows
    are hashed into salt buckets (``lane``) and Wednesday rows are replicated to every bucket.
    """
    # Exact duplicates differ only in row_id. Materialize it so that a retried task assigns the same salts.
    cells = materialize(
        filter_sku_cells(allocations, rules).withColumn(
            "row_id", monotonically_increasing_id()
        )
    )
    skewed_keys = (
        cells.groupBy(*CELL_KEY)
        .agg(*(expr(f"count_if(batch = '{batch}') AS {batch}") for batch in BATCHES))
        .selectExpr(
            *CELL_KEY, f"least(sat, ceil(sat / {pairs_per_task} * wed)) AS lanes"
        )
        .filter("lanes > 1")
    )
    cells = splittable_join(cells, skewed_keys, CELL_KEY, "left").fillna(1, ["lanes"])

    def salt_batch(batch: str, salt_sql: str) -> DataFrame:
        values = (f"{name} AS {name}_{batch}" for name in ("lanes", "flavor", "qty"))
        return spread(
            cells.filter(f"batch = '{batch}'").selectExpr(
                *CELL_KEY, f"{salt_sql} AS lane", *values
            ),
            *CELL_KEY,
            "lane",
        )

    saturday = salt_batch("sat", "pmod(xxhash64(row_id), lanes)")
    wednesday = salt_batch("wed", "explode(sequence(0, lanes - 1))")
    found_in = "CASE WHEN lanes_wed IS NULL THEN 'sat' WHEN lanes_sat IS NULL THEN 'wed' ELSE 'both' END AS found_in"
    # Drop Wednesday replicas in buckets with no Saturday row; their matches are in the other buckets.
    return (
        saturday.join(wednesday, [*CELL_KEY, "lane"], "full")
        .filter("lanes_sat IS NOT NULL OR lanes_wed = 1")
        .selectExpr(
            *CELL_KEY, found_in, "flavor_sat", "qty_sat", "flavor_wed", "qty_wed"
        )
    )


def with_sku_totals(allocations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add to each cell the sum (``sku_qty``) and count (``sku_rows``) of its SKU's cells in the same sheet column.

    The totals are aggregated and joined back, since a window would send all duplicates of a key to one task.
    """
    keys = ["week_start", "batch", "product_line", "sku", "leader", "location"]
    cells = filter_sku_cells(allocations, rules).select(*keys, "qty")
    totals = cells.groupBy(*keys).agg(
        sum_or_zero("qty").alias("sku_qty"), expr("count(*) AS sku_rows")
    )
    return splittable_join(cells, totals, keys)


def count_skus(allocations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count distinct SKUs per week and product line, broken down by the batches they occur in."""
    sku = col("sku")
    batch_flags = allocations.groupBy(
        "week_start", "product_line", when(is_sku(sku, rules), sku).alias("sku")
    ).agg(*(expr(f"bool_or(batch = '{batch}') AS {batch}") for batch in BATCHES))
    return batch_flags.groupBy("week_start", "product_line").agg(
        expr("count(sku) AS skus"),
        expr("count(sku) FILTER (WHERE NOT wed) AS sat_only"),
        expr("count(sku) FILTER (WHERE NOT sat) AS wed_only"),
        expr("count(sku) FILTER (WHERE sat AND wed) AS in_both"),
    )
