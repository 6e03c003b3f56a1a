"""Publish each team's daily carton totals after a grace period and quarantine late lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr
from pyspark.sql.streaming import DataStreamWriter

from cartonledger.functions.numbers import sum_or_zero
from cartonledger.operators.sales import filter_countable_lines, attribute_to_leaders
from cartonledger.rules import DEFAULT_RULES, Rules
from cartonledger.sinks.stored_table import StoredTable
from cartonledger.sources.tables import SCHEMAS
from cartonledger.streaming.runner import foreach_batch_idempotent

# Lines are accepted for this many full days after their order date.
ALLOWED_LATENESS_DAYS = 2

DAILY_SCHEMA = "sale_day DATE, leader STRING, location STRING, lines BIGINT, sold DOUBLE, received_at TIMESTAMP_NTZ"
QUARANTINE_SCHEMA = (
    SCHEMAS["sales_orders"]
    + ", leader STRING, location STRING, cartons DOUBLE, reason STRING"
)


class DailyCartons:
    """Maintains daily totals and a quarantine table for late or undated lines.

    Lateness is based on each line's own ``received_at`` rather than a watermark, so the totals do not depend on
    micro-batch boundaries and no line is silently dropped.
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
        self.days = StoredTable(
            spark, f"{path}/days", DAILY_SCHEMA, fold=_aggregate_by_day
        )
        self.set_aside = StoredTable(spark, f"{path}/set_aside", QUARANTINE_SCHEMA)

    def follow(self, orders: DataFrame) -> DataStreamWriter:
        """Return a stream writer that routes incoming lines to the daily totals or the quarantine table."""
        return foreach_batch_idempotent(
            filter_countable_lines(orders, self.rules),
            self.days,
            f"{self.path}/checkpoint",
            self._count,
        )

    def figures(self, closed_only: bool = False) -> DataFrame:
        """Return line counts and carton totals per day, team and location.

        Args:
            closed_only: Exclude days whose grace period had not ended when the latest counted line was received.
        """
        daily_totals = self.days.read()
        if closed_only:
            max_received_at = self.days.read().select(F.max("received_at")).scalar()
            daily_totals = daily_totals.filter(
                datediff(max_received_at, "sale_day") > ALLOWED_LATENESS_DAYS
            )
        return daily_totals.drop("received_at")

    def _count(self, batch_df: DataFrame, label: str) -> None:
        reason_expr = f"""CASE
            WHEN ordered_at IS NULL THEN 'undated'
            WHEN datediff(received_at, ordered_at) > {ALLOWED_LATENESS_DAYS} THEN 'late'
        END AS reason"""
        lines = (
            attribute_to_leaders(batch_df, self.roster, self.leaders)
            .drop("matched_name", "pack_size")
            .selectExpr("*", reason_expr)
        )
        self.set_aside.append(
            lines.filter("reason IS NOT NULL").hint("rebalance"), label
        )

        on_time_lines = lines.filter("reason IS NULL").selectExpr(
            "date(ordered_at) AS sale_day",
            "leader",
            "location",
            "1L AS lines",
            "cartons AS sold",
            "received_at",
        )
        self.days.append(_aggregate_by_day(on_time_lines), label)


def _aggregate_by_day(lines: DataFrame) -> DataFrame:
    return lines.groupBy("sale_day", "leader", "location").agg(
        expr("sum(lines) AS lines"),
        sum_or_zero("sold").alias("sold"),
        expr("max(received_at) AS received_at"),
    )
