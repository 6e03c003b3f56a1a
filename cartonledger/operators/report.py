"""Format balances as reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from cartonledger.functions.labels import (
    AMOUNT_COLUMNS,
    KEY_LABELS,
    get_location_labels,
    measure_label,
)
from cartonledger.operators.balance import (
    build_nested_listing,
    pivot_locations,
    with_movements,
)
from cartonledger.rules import MEASURES, DEFAULT_RULES, Rules
from cartonledger.scaling.running import add_row_numbers

# Key columns that identify one sheet of a leader's report.
SHEET_KEYS = ("leader", "week_start", "product_line")
REPORT_COLUMNS = (*SHEET_KEYS, "sku", "row_no", "flavor", *AMOUNT_COLUMNS)


def add_sku_row_numbers(listing: DataFrame) -> DataFrame:
    """Add a 1-based ``row_no`` within each week and product line, ordered by SKU in code point order."""
    numbered = add_row_numbers(
        listing, ["week_start", "product_line"], ["sku"], "row_no"
    )
    return numbered.withColumn("row_no", col("row_no").cast("int"))


def packed_report(
    allocations: DataFrame,
    movements: DataFrame,
    leaders: Sequence[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return numbered report rows with all leaders' measures nested. Numbering materializes them for cheap reuse."""
    return add_sku_row_numbers(
        with_movements(build_nested_listing(allocations, leaders, rules), movements)
    )


def build_allocation_report(
    nested_report: DataFrame, leaders: Sequence[str]
) -> DataFrame:
    """Flatten a :func:`packed_report` for some or all of its leaders, with locations pivoted into columns."""
    return pivot_locations(nested_report, leaders).select(*REPORT_COLUMNS)


def build_labelled_block(
    balance: DataFrame, leader: str, location: str, show_skus: bool = True
) -> DataFrame:
    """Return one leader's measures at one location, ordered by SKU, with the report labels as column names.

    Intended for inspecting a single week and product line. If ``show_skus`` is false, only the five measures are kept.
    """
    labels = (KEY_LABELS if show_skus else {}) | dict(
        zip(MEASURES, get_location_labels(leader, location))
    )
    block = balance.filter(
        (col("leader") == leader) & (col("location") == location)
    ).orderBy("sku")
    return block.select(*labels).toDF(*labels.values())


def unpivot_labelled_measures(balance: DataFrame) -> DataFrame:
    """Unpivot each balance row into one row per ``measure``, with its report ``label`` and value in ``cartons``."""
    measure_structs = (
        struct(
            lit(measure).alias("measure"),
            measure_label(measure, "leader", "location").alias("label"),
            col(measure).alias("cartons"),
        )
        for measure in MEASURES
    )
    return balance.select("*", inline(array(*measure_structs))).drop(*MEASURES)
