"""Scale the partition count with table size to keep partitions small.

Spark sizes partitions by compressed bytes. Orders and allocations consist of short, low-cardinality strings, so they
expand 10 to 30 times in a hash table or a sort, and a partition of Spark's default size needs gigabytes of memory.
"""

import re
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Target compressed bytes per task, whether read from files or from a shuffle.
TASK_BYTES = 16 * 2**20

# Approximate ratio of shuffle size to Parquet size.
_SHUFFLE_EXPANSION_FACTOR = 4

# Rows that compress far better than the largest table get this many tasks per TASK_BYTES of that table.
_SORT_TASK_MULTIPLIER = 2

_PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_lock = Lock()


def tune_partition_sizes(spark: SparkSession, table_bytes: int) -> None:
    """Tune the session's partition settings for a table of ``table_bytes``. No-op if it fits in a single task.

    Partition sizes only decrease and partition counts only increase; adaptive query execution (AQE) coalesces small
    partitions. The settings are not restored, because DataFrames are evaluated lazily, after the caller has returned.
    """
    if table_bytes <= TASK_BYTES:
        return
    with _lock:
        for key in _PARTITION_SIZE_CONFS:
            if _parse_byte_size(spark.conf.get(key)) > TASK_BYTES:
                spark.conf.set(key, TASK_BYTES)
        initial_partitions = _SHUFFLE_EXPANSION_FACTOR * table_bytes // TASK_BYTES
        if initial_partitions > int(
            spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
            or spark.conf.get("spark.sql.shuffle.partitions")
        ):
            spark.conf.set(_INITIAL_PARTITIONS_CONF, initial_partitions)
        min_partitions = _SORT_TASK_MULTIPLIER * table_bytes // TASK_BYTES
        if min_partitions > int(
            spark.conf.get(_MIN_PARTITIONS_CONF, None)
            or spark.sparkContext.defaultParallelism
        ):
            spark.conf.set(_MIN_PARTITIONS_CONF, min_partitions)


def repartition_for_sort(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the sizes passed to :func:`tune_partition_sizes`.

    Use this before sorting rows that are much larger in memory than in the shuffle. AQE would coalesce their
    partitions based on the smaller shuffle size, so it chooses the count only while the tables are small.
    """
    num_partitions = df.sparkSession.conf.get(_MIN_PARTITIONS_CONF, None)
    return (
        df.repartition(int(num_partitions), *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
