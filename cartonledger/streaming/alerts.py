"""Alert a leader when incoming orders exceed the team's allocation for a SKU."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from cartonledger.functions.numbers import coalesce_zero, sum_or_zero
from cartonledger.operators.allocations import get_listed_skus, get_reported_cells
from cartonledger.operators.grants import get_credited_grants
from cartonledger.operators.sales import (
    POSITION_KEYS,
    filter_countable_lines,
    attribute_to_leaders,
)
from cartonledger.rules import DEFAULT_RULES, Rules
from cartonledger.runtime import run_concurrently, materialize
from cartonledger.scaling.running import running_sums
from cartonledger.sinks.stored_table import StoredTable
from cartonledger.streaming.runner import foreach_batch_idempotent

_LINE_COLUMNS = (
    "week_start",
    "location",
    "sku",
    "sales_person",
    "received_at",
    "cartons",
)
_POSITION_SCHEMA = "week_start DATE, leader STRING, location STRING, sku STRING"
ALERTS_SCHEMA = f"{_POSITION_SCHEMA}, received_at TIMESTAMP_NTZ, allocated DOUBLE, sold_so_far DOUBLE"
# Summing a position's rows gives its limit and its settled sales (null before its first step). Rows with open_at are
# open steps. A single row with null position keys stores the watermark (settled_to) up to which steps are settled.
LIMITS_SCHEMA = f"{_POSITION_SCHEMA}, allocated DOUBLE, sold DOUBLE, open_at TIMESTAMP_NTZ, open_step DOUBLE, settled_to TIMESTAMP_NTZ"

# Sentinel partition for the latest timestamp in both tables, overwritten by every micro-batch. No date maps to it.
_OPEN_PARTITION = str(2**40)

# Skew threshold: the steps of a position with more lines than this in one batch are sorted across multiple tasks.
LINES_PER_TASK = 500_000
# Number of hash buckets for skew detection. Counting lines per bucket is much cheaper than counting per position.
_NUM_GROUPS = 2**14
# Position keys with the highest-cardinality column first, so that it decides most sort comparisons.
_SORT_KEY = ["sku", "week_start", "leader", "location"]
_ALERT_COLUMNS = (*POSITION_KEYS, "received_at", "allocated", "sold_so_far")


class OutOfOrderError(ValueError):
    """Raised when a micro-batch contains lines at or before the ``settled_to`` watermark."""


class OversellAlerts:
    """Maintains an alerts table and a state table with each position's limit and cumulative sales.

    A step is the set of a position's lines that share a ``received_at``. Micro-batches must arrive in ``received_at``
    order but may be split anywhere: steps at the latest timestamp stay open, since a return in the next batch could
    still belong to them. A batch with lines at or before the ``settled_to`` watermark fails the job with
    :class:`OutOfOrderError`. A batch only writes rows for the positions it has lines for.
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
        self.roster = roster
        self.leaders = leaders
        self.rules = rules
        self.alerts = StoredTable(spark, f"{path}/alerts", ALERTS_SCHEMA, "part")
        partition_expr = f"IF(open_at IS NULL AND week_start IS NOT NULL, unix_date(week_start), {_OPEN_PARTITION})"
        self.limits = StoredTable(
            spark,
            f"{path}/limits",
            LIMITS_SCHEMA,
            partition_expr,
            _aggregate_by_position,
        )
        self.listed = StoredTable(
            spark, f"{path}/listed", "week_start DATE, sku STRING"
        )

    def open(self, allocations: DataFrame, additional: DataFrame) -> None:
        """Initialize the position limits and listed SKUs, unless a previous run already did."""
        cells = get_reported_cells(allocations, self.leaders, self.rules).selectExpr(
            *POSITION_KEYS, "qty AS cartons"
        )
        amounts = cells.unionByName(
            get_credited_grants(additional, self.leaders).select(
                *POSITION_KEYS, "cartons"
            )
        )
        limits = amounts.groupBy(*POSITION_KEYS).agg(
            sum_or_zero("cartons").alias("allocated")
        )
        limits = limits.withColumn("open_at", lit(None).cast("timestamp_ntz"))
        run_concurrently(
            allocations.sparkSession,
            lambda: self.limits.initialize(limits),
            lambda: self.listed.initialize(
                get_listed_skus(allocations, self.rules).drop("sheets")
            ),
        )

    def follow(self, orders: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends an alert for every settled step that crosses a limit."""
        lines = filter_countable_lines(orders, self.rules).select(*_LINE_COLUMNS)
        return foreach_batch_idempotent(
            lines, self.limits, f"{self.path}/checkpoint", self._check, by_column=True
        )

    def finish(self) -> DataFrame:
        """Flush the alerts for open steps at the end of the stream and return all stored alerts.

        This method is idempotent. If the stream resumes later, the open steps are settled as usual.
        """
        open_rows = self.limits.read({_OPEN_PARTITION}).filter("open_at IS NOT NULL")
        steps = open_rows.selectExpr(
            *POSITION_KEYS, "open_at AS received_at", "open_step AS step"
        )
        limits = self._limits_of(steps).withColumnRenamed("sold", "previous")
        steps = (
            self._listed_only(steps)
            .join(limits, list(POSITION_KEYS), "left")
            .fillna(0.0, ["allocated"])
        )
        alerts = (
            _flag_limit_crossings(steps)
            .filter("crosses")
            .select(*_ALERT_COLUMNS)
            .withColumn("part", expr(_OPEN_PARTITION))
        )
        self.alerts.append(
            alerts, f"end-of-{self.limits.labels()[-1]}", replacing={_OPEN_PARTITION}
        )
        return self.alerts.read()

    def _check(self, batch_df: DataFrame, label: str) -> None:
        lines, watermark_df = self._lines(batch_df)
        previous_sold = expr(
            "IF(steps_before = 0, sold, coalesce(sold, 0D) + step_before)"
        )
        # Use a sort-merge join: steps are already sorted by position, and limits are far larger in memory than on disk.
        steps = (
            _compute_running_totals(lines)
            .join(self._limits_of(lines).hint("merge"), _SORT_KEY, "left")
            .withColumns(
                {"allocated": coalesce_zero("allocated"), "previous": previous_sold}
            )
        )
        # A position's last step carries its total for the batch and is the only step that can be open.
        steps = materialize(
            _flag_limit_crossings(steps)
            .filter("crosses OR is_last")
            .drop("sold", "previous")
        )

        alerts = self._listed_only(steps.filter("settled AND crosses")).select(
            *_ALERT_COLUMNS
        )
        self.alerts.append(
            alerts.withColumn("part", lit(0)), label, replacing={_OPEN_PARTITION}
        )

        settled_sales = steps.filter(
            "is_last AND (settled OR steps_before > 0)"
        ).selectExpr(
            *POSITION_KEYS,
            "double(NULL) AS allocated",
            "step_before + IF(settled, step, 0D) AS sold",
        )
        open_steps = steps.filter("NOT settled").selectExpr(
            *POSITION_KEYS, "received_at AS open_at", "step AS open_step"
        )
        updates = settled_sales.unionByName(
            open_steps, allowMissingColumns=True
        ).unionByName(watermark_df, allowMissingColumns=True)
        self.limits.append(updates, label, replacing={_OPEN_PARTITION})

    def _lines(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the batch's attributed lines plus open steps, with a ``settled`` flag, and the new watermark."""
        previous_state = self.limits.read({_OPEN_PARTITION})
        settled_to = previous_state.select(F.max("settled_to"))
        if late_row := batch_df.filter(
            col("received_at") <= settled_to.scalar()
        ).first():
            raise OutOfOrderError(
                f"A line received at {late_row.received_at} comes after the alerts up to {settled_to.first()[0]} were "
                "settled. Run all exports again, in order of arrival, into a new output folder."
            )

        open_steps = previous_state.filter("open_at IS NOT NULL").selectExpr(
            *POSITION_KEYS, "open_at AS received_at", "open_step cartons"
        )
        timestamps = batch_df.select("received_at").union(
            open_steps.select("received_at")
        )
        is_settled = (
            col("received_at") < timestamps.select(F.max("received_at")).scalar()
        )
        lines = (
            attribute_to_leaders(batch_df, self.roster, self.leaders)
            .select(*open_steps.columns)
            .union(open_steps)
        )
        watermark_df = (
            timestamps.filter(is_settled)
            .union(settled_to)
            .select(F.max("received_at").alias("settled_to"))
        )
        return (
            lines.filter("received_at IS NOT NULL").withColumn("settled", is_settled),
            watermark_df,
        )

    def _limits_of(self, lines: DataFrame) -> DataFrame:
        """Return the stored ``allocated`` and ``sold`` totals, if any, for the positions in ``lines``.

        Large inputs also return the other positions in the same weeks, since filtering them out would need a shuffle.
        """
        week_partitions = self.limits.partitions_of(
            lines.withColumn("open_at", lit(None))
        )
        filter_keys = (
            lines.select(*POSITION_KEYS) if lines.count() <= LINES_PER_TASK else None
        )
        return self.limits.read(week_partitions, filter_keys).select(
            *POSITION_KEYS, "allocated", "sold"
        )

    def _listed_only(self, positions: DataFrame) -> DataFrame:
        return positions.join(self.listed.read(), ["week_start", "sku"], "left_semi")


def _aggregate_by_position(rows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("allocated", "sold", "open_step"))
    return rows.groupBy(*POSITION_KEYS, "open_at").agg(
        *sums, F.max("settled_to").alias("settled_to")
    )


def _compute_running_totals(lines: DataFrame) -> DataFrame:
    """Return each ``step`` with the sum (``step_before``) and count (``steps_before``) of prior steps, and ``is_last``.

    The aggregation and the window share one shuffle by position. Skewed positions are pre-aggregated and then
    range-partitioned.
    """

    def aggregate_steps(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*_SORT_KEY, "received_at", "settled").agg(
            sum_or_zero("cartons").alias("step")
        )

    bucket = pmod(xxhash64(*POSITION_KEYS), _NUM_GROUPS)
    skewed_buckets = [
        bucket_id
        for bucket_id, _ in lines.groupBy(bucket)
        .count()
        .filter(col("count") > LINES_PER_TASK)
        .collect()
    ]
    window_spec = f"PARTITION BY {', '.join(_SORT_KEY)} ORDER BY received_at"
    steps = aggregate_steps(
        lines.filter(~bucket.isin(skewed_buckets)).repartition(*_SORT_KEY)
    ).selectExpr(
        "*",
        f"coalesce(sum(step) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0D) AS step_before",
        f"row_number() OVER ({window_spec}) - 1L AS steps_before",
        f"lead(received_at) OVER ({window_spec}) IS NULL AS is_last",
    )
    if not skewed_buckets:
        return steps
    skewed_steps = aggregate_steps(
        lines.filter(bucket.isin(skewed_buckets))
    ).withColumn("steps", lit(1))
    skewed_steps = running_sums(
        skewed_steps, POSITION_KEYS, ["received_at"], "step", "steps"
    )
    return steps.union(
        skewed_steps.withColumn(
            "is_last", expr("steps_before + 1 = steps_overall")
        ).select(*steps.columns)
    )


def _flag_limit_crossings(steps: DataFrame) -> DataFrame:
    """Set ``crosses`` where cumulative sales exceed the limit and ``previous`` sales were null or within it."""
    crosses = expr(
        "sold_so_far > allocated AND (previous IS NULL OR previous <= allocated)"
    )
    return steps.withColumn(
        "sold_so_far", expr("coalesce(previous, 0D) + step")
    ).withColumn("crosses", crosses)
