"""Balance snapshots for closed weeks, restated for late-arriving orders and grants."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartonledger.functions.numbers import coalesce_zero
from cartonledger.operators.balance import (
    BALANCE_KEY,
    MOVEMENTS,
    compute_allocation_balance,
    sum_movements,
    get_weekly_movements,
)
from cartonledger.operators.sales import POSITION_KEYS
from cartonledger.rules import DEFAULT_RULES, Rules
from cartonledger.runtime import materialize
from cartonledger.scaling.joins import join_sparse_lookup
from cartonledger.sinks.stored_table import StoredTable

SCHEMA = (
    "week_start DATE, leader STRING, product_line STRING, sku STRING, location STRING, flavor STRING, sat DOUBLE, "
    "wed DOUBLE, additional DOUBLE, sold DOUBLE, total DOUBLE, additional_at_close DOUBLE, sold_at_close DOUBLE, "
    "late_additional DOUBLE, late_sold DOUBLE"
)


def is_late(timestamp_column: str) -> Column:
    """Check whether a row arrived at or after the close of its week. A null timestamp counts as on time."""
    return F.expr(
        f"({timestamp_column} >= CAST(date_add(week_start, 7) AS TIMESTAMP_NTZ)) IS TRUE"
    )


class BalanceSnapshotStore:
    """A balance table that stores each row's current values alongside a snapshot taken at week close."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        roster: DataFrame,
        leaders: Sequence[str],
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        self.table = StoredTable(spark, path, SCHEMA, "week_start")
        self._crediting = (roster, leaders, rules)

    def close(
        self, allocations: DataFrame, additional: DataFrame, orders: DataFrame
    ) -> None:
        """Write each week's balance as of week close, excluding late-arriving rows."""
        on_time_inputs = additional.filter(~is_late("granted_at")), orders.filter(
            ~is_late("received_at")
        )
        balance = compute_allocation_balance(
            allocations, *on_time_inputs, *self._crediting
        )
        snapshot_exprs = (
            expr
            for name in MOVEMENTS
            for expr in (f"{name} AS {name}_at_close", f"0D AS late_{name}")
        )
        self.table.replace(balance.selectExpr("*", *snapshot_exprs), "close")

    def refresh(self, additional: DataFrame, orders: DataFrame) -> None:
        """Restate the weeks that have late-arriving rows. The inputs must include all late rows to date for them.

        Each measure is recomputed as its value at close plus the late rows, so reruns never double-count.
        """
        late_inputs = additional.filter(is_late("granted_at")), orders.filter(
            is_late("received_at")
        )
        late_totals = materialize(
            sum_movements(get_weekly_movements(*late_inputs, *self._crediting))
        )
        restated = (
            join_sparse_lookup(
                self.table.read(self.table.partitions_of(late_totals)),
                late_totals,
                POSITION_KEYS,
            )
            .withColumns(
                {f"late_{name}": coalesce_zero(f"new_{name}") for name in MOVEMENTS}
            )
            .withColumns(
                {name: F.expr(f"{name}_at_close + late_{name}") for name in MOVEMENTS}
            )
            .withColumn("total", F.expr("sat + wed + additional - sold"))
        )
        self.table.replace(restated.drop("new_additional", "new_sold"), "refresh")

    def restatements(self) -> DataFrame:
        """Return the rows changed by late-arriving grants or orders, with their totals before and after."""
        changed_rows = self.table.read().filter(
            "late_additional <> 0 OR late_sold <> 0"
        )
        return changed_rows.selectExpr(
            *BALANCE_KEY,
            "sat + wed + additional_at_close - sold_at_close AS total_at_close",
            "late_additional",
            "late_sold",
            "total",
        ).withColumn("newly_oversold", F.expr("total < 0 AND total_at_close >= 0"))
