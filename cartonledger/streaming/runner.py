"""Shared streaming helpers: idempotent micro-batch processing and running a job over all available input.

The jobs keep their state in stored tables rather than in Spark's state store. Arbitrarily late rows still count, so no
watermark could ever evict that state, and stateful operators would send all rows of a hot key to one task.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cartonledger.runtime import materialize, save
from cartonledger.scaling.task_size import tune_partition_sizes
from cartonledger.sinks.stored_table import StoredTable
from cartonledger.storage import get_folder_size, scratch_folder


def foreach_batch_idempotent(
    stream: DataFrame,
    table: StoredTable,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, str], None],
    by_column: bool = False,
) -> DataStreamWriter:
    """Return a stream writer that calls ``process_batch`` with each micro-batch and its commit label.

    ``process_batch`` must finish with a commit to ``table`` under that label. Spark replays the last micro-batch after
    a restart; it is skipped if the table already has its label. The batch is read from its source only once, so
    ``process_batch`` can reuse it freely.

    Args:
        by_column: Stage the batch as Parquet, for a ``process_batch`` that often reads only a few columns. Partition
            sizes are then tuned to the batch itself, which may be far larger than the source was at stream start.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if label in table.labels():
            return
        if by_column:
            with scratch_folder(table.spark, "micro-batch") as staging_path:
                staged_df = save(batch_df, staging_path)
                tune_partition_sizes(
                    staged_df.sparkSession, get_folder_size(table.spark, staging_path)
                )
                process_batch(staged_df, label)
        else:
            process_batch(materialize(batch_df), label)

    return stream.writeStream.foreachBatch(process_if_uncommitted).option(
        "checkpointLocation", checkpoint_path
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available input, then stop. A later call resumes from the checkpoint."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
