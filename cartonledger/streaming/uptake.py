"""Track whether a team sells an additional grant soon after receiving it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from cartonledger.functions.numbers import sum_or_zero
from cartonledger.operators.sales import SERIES_KEYS
from cartonledger.rules import DEFAULT_RULES, Rules
from cartonledger.runtime import run_concurrently, materialize
from cartonledger.scaling.joins import join_lookup
from cartonledger.scaling.running import running_sums
from cartonledger.sinks.stored_table import StoredTable
from cartonledger.streaming.arrivals import StreamAttributor
from cartonledger.streaming.runner import foreach_batch_idempotent

# Number of days a team has to sell a grant.
WINDOW_DAYS = 3

GRANT_COLUMNS = ("entry_id", "location", "leader", "sku", "granted", "granted_at")
GRANTS_SCHEMA = (
    "entry_id BIGINT, location STRING, leader STRING, sku STRING, granted DOUBLE, granted_at TIMESTAMP_NTZ, "
    "lines BIGINT, sold DOUBLE, used_up BOOLEAN"
)
SALES_SCHEMA = "leader STRING, location STRING, sku STRING, ordered_at TIMESTAMP_NTZ, lines BIGINT, sold DOUBLE"

# Days per partition in both tables. A window is shorter than this, so it extends at most into the next partition.
_PARTITION_DAYS = 14


def grant_uptake(grants: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the number of ``lines`` and cartons ``sold`` within each grant's window, and a ``used_up`` flag.

    A range join would pair every grant of a popular SKU with every nearby sale. Instead, time is bucketed into blocks
    of one window length, so each window covers the end of one block and the start of the next. The two window
    boundaries are sorted together with the sales, and running sums go backward in the first block and forward in the
    second.
    """
    window_end_expr = f"granted_at + INTERVAL {WINDOW_DAYS} DAYS"
    boundaries = grants.selectExpr(
        *GRANT_COLUMNS,
        f"stack(2, -1, granted_at, 1, {window_end_expr}) AS (direction, ordered_at)",
    )
    exploded_sales = sales.selectExpr("*", "explode(array(-1, 1)) AS direction")
    block = expr(_time_bucket_expr("ordered_at", WINDOW_DAYS))
    boundaries = boundaries.withColumn("block", block)
    exploded_sales = exploded_sales.withColumn("block", block)

    block_keys = [*SERIES_KEYS, "block", "direction"]
    needed_blocks = materialize(
        boundaries.selectExpr(*block_keys, "true AS needed").distinct()
    )
    timeline = boundaries.unionByName(
        join_lookup(exploded_sales, needed_blocks, block_keys).filter("needed"),
        allowMissingColumns=True,
    )
    # Break ties so that a boundary chronologically precedes sales with the same timestamp.
    order_by = [
        expr(
            "direction * ((ordered_at - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL 1 MICROSECOND)"
        ),
        expr("direction * int(entry_id IS NULL)"),
        "entry_id",
    ]
    return (
        running_sums(timeline, block_keys, order_by, "lines", "sold")
        .filter("entry_id IS NOT NULL")
        .groupBy(*GRANT_COLUMNS)
        .agg(expr("sum(lines_before) AS lines"), expr("sum(sold_before) AS sold"))
        .withColumn("used_up", expr("sold >= granted"))
    )


class GrantUptake:
    """Maintains a table of grants with their uptake, and the sales history needed for late-arriving grants."""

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
        self.grants = StoredTable(
            spark,
            f"{path}/grants",
            GRANTS_SCHEMA,
            _time_bucket_expr("granted_at", _PARTITION_DAYS),
        )
        self.sales = StoredTable(
            spark,
            f"{path}/sales",
            SALES_SCHEMA,
            _time_bucket_expr("ordered_at", _PARTITION_DAYS),
        )

    def follow(self, additional: DataFrame, orders: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates grant uptake, regardless of the arrival order of grants and orders."""
        stream = self.arrivals.combine(additional, orders).filter(
            "coalesce(granted_at, ordered_at) IS NOT NULL"
        )
        return foreach_batch_idempotent(
            stream, self.grants, f"{self.path}/checkpoint", self._match
        )

    def read(self) -> DataFrame:
        """Return all grants processed so far with their uptake."""
        return self.grants.read().drop("granted_at")

    def _match(self, batch_df: DataFrame, label: str) -> None:
        batch_grants, batch_lines = self.arrivals.separate(batch_df)
        new_grants = (
            batch_grants.filter("cartons > 0")
            .withColumnRenamed("cartons", "granted")
            .select(*GRANT_COLUMNS)
        )
        new_sales = batch_lines.groupBy(*SERIES_KEYS, "ordered_at").agg(
            expr("count(*) AS lines"), sum_or_zero("cartons").alias("sold")
        )
        grant_partitions, sales_partitions, _ = run_concurrently(
            batch_df.sparkSession,
            lambda: self.grants.partitions_of(new_grants),
            lambda: self.sales.partitions_of(batch_lines),
            lambda: self.sales.append(new_sales, label),
        )
        affected_partitions = grant_partitions | _add_adjacent_partitions(
            sales_partitions, -1
        )
        grants = (
            self.grants.read(affected_partitions)
            .select(*GRANT_COLUMNS)
            .unionByName(new_grants)
        )
        self.grants.replace(
            grant_uptake(
                grants,
                self.sales.read(_add_adjacent_partitions(affected_partitions, 1)),
            ),
            label,
        )


def _time_bucket_expr(timestamp_col: str, days: int) -> str:
    return f"floor(unix_date(date({timestamp_col})) / {days})"


def _add_adjacent_partitions(partitions: set[str], offset: int) -> set[str]:
    return partitions | {str(int(partition) + offset) for partition in partitions}
