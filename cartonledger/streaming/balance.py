"""Incrementally update each team's balance as orders and grants arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cartonledger.functions.text import string_array
from cartonledger.operators.balance import (
    BALANCE_KEY,
    MOVEMENTS,
    unpivot_locations,
    movements,
    build_nested_listing,
    pivot_locations,
    with_movements,
)
from cartonledger.operators.sales import POSITION_KEYS
from cartonledger.rules import BATCHES, LOCATIONS, MEASURES, DEFAULT_RULES, Rules
from cartonledger.sinks.stored_table import StoredTable
from cartonledger.streaming.arrivals import StreamAttributor
from cartonledger.streaming.runner import foreach_batch_idempotent

_AMOUNT_FIELDS = ",".join(
    f"{location}_{batch}:DOUBLE" for location in LOCATIONS for batch in BATCHES
)
LISTING_SCHEMA = (
    "week_start DATE, product_line STRING, sku STRING, leaders ARRAY<STRING>, "
    f"_allocated MAP<STRING,STRUCT<{_AMOUNT_FIELDS}>>"
)
MOVEMENTS_SCHEMA = "week_start DATE, leader STRING, location STRING, sku STRING, additional DOUBLE, sold DOUBLE"


class IncrementalBalance:
    """Stores the balance in two tables: allocations, written once, and movements, to which each batch appends sums.

    Allocations have one row per listed SKU. The tables are joined at that grain, so the exploded rows for each leader
    and location are never shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        roster: DataFrame,
        leaders: Sequence[str],
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        self.path = path
        self.arrivals = StreamAttributor(roster, leaders, rules)
        self.listing = StoredTable(spark, f"{path}/listing", LISTING_SCHEMA)
        self.movements = StoredTable(
            spark, f"{path}/movements", MOVEMENTS_SCHEMA, fold=_aggregate_by_position
        )

    def open(self, allocations: DataFrame) -> None:
        """Initialize the allocations with no grants or sales, unless a previous run already did."""
        nested_listing = build_nested_listing(
            allocations, self.arrivals.leaders, self.arrivals.rules
        )
        self.listing.initialize(
            nested_listing.drop("flavor").withColumn(
                "leaders", string_array(self.arrivals.leaders)
            )
        )

    def follow(self, additional: DataFrame, orders: DataFrame) -> DataStreamWriter:
        """Return a stream writer that applies both streams to the stored balance, including arbitrarily late rows."""
        stream = self.arrivals.combine(additional, orders)
        return foreach_batch_idempotent(
            stream, self.movements, f"{self.path}/checkpoint", self._book
        )

    def read(self) -> DataFrame:
        """Return the balance as of the last committed micro-batch."""
        listing = self.listing.read()
        (leaders,) = listing.select("leaders").first() or ([],)
        # Movements are pre-aggregated, so no SKU is skewed and all the nesting aggregations can share one shuffle.
        movements_df = self.movements.read().repartition("week_start", "sku")
        report = pivot_locations(
            with_movements(listing.drop("leaders"), movements_df), leaders
        )
        return unpivot_locations(report).select(*BALANCE_KEY, *MEASURES)

    def _book(self, batch_df: DataFrame, label: str) -> None:
        self.movements.append(
            _aggregate_by_position(movements(*self.arrivals.separate(batch_df))), label
        )


def _aggregate_by_position(moved: DataFrame) -> DataFrame:
    return moved.groupBy(*POSITION_KEYS).agg(
        *(F.sum(name).alias(name) for name in MOVEMENTS)
    )
