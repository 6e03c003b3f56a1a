"""Deduplicate order lines and corrections across overlapping exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from cartonledger.sinks.stored_table import StoredTable
from cartonledger.sources.tables import SCHEMAS
from cartonledger.streaming.runner import foreach_batch_idempotent

SCHEMA = SCHEMAS["sales_orders"].removesuffix(", received_at TIMESTAMP_NTZ")


class OrderEvents:
    """Maintains a table of order events, deduplicated on all columns except ``received_at``.

    The output table also serves as the deduplication state. Duplicates always share a week, so each micro-batch is
    compared only with stored events for the same weeks and line IDs.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.events = StoredTable(spark, f"{path}/events", SCHEMA, "week_start")

    def follow(self, orders: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends only events that are not already stored."""
        events = orders.drop("received_at")
        return foreach_batch_idempotent(
            events,
            self.events,
            f"{self.path}/checkpoint",
            self._pass_on,
            by_column=True,
        )

    def _pass_on(self, batch_df: DataFrame, label: str) -> None:
        # Deduplicate map-side first, so that a heavily duplicated event does not skew the join.
        new_events = batch_df.distinct()
        if self.events.labels():
            # The range predicate is pushed down to the Parquet scan, which skips files outside the range.
            in_range = col("line_id").between(
                *batch_df.agg(F.min("line_id"), F.max("line_id")).first()
            )
            existing_events = self.events.read(
                self.events.partitions_of(batch_df), only=batch_df.select("line_id")
            )
            new_events = new_events.subtract(existing_events.filter(in_range))
        self.events.append(new_events, label)
