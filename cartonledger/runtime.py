"""Helpers for shared scratch storage, checkpointing, Python row transforms and concurrent actions."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, chain, islice, starmap
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

_ROWS_PER_BATCH = 2_000

log = logging.getLogger(__name__)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local_master(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cartonledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    log.info("Writing %s to %s", prefix, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def drop_size_estimates(df: DataFrame) -> DataFrame:
    """Return the same rows without the optimizer's size estimate.

    Checkpoints inherit the estimate and joins multiply those of both sides, so in a loop it grows until planning hangs.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.javaRDD(), df._jdf.schema()), spark
    )


def save(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if ``path`` already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores before a stage that is expensive relative to its input size.

    The partition count is explicit because adaptive query execution (AQE) would coalesce small partitions. A cluster
    may still be scaling up, so outside local mode the count is at least ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    num_partitions = spark.sparkContext.defaultParallelism
    if not _is_local_master(spark):
        num_partitions = max(
            num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    return df.repartition(num_partitions, *keys)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator, using Arrow batches for both input and output."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*map(_to_python_values, batch.columns)) for batch in batches
        )
        for chunk in batched(func(rows), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    return df.mapInArrow(process_batches, from_arrow_schema(schema))


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    """Like :func:`map_rows`, but ``func`` takes the column values of one row and yields zero or more rows."""
    return map_rows(df, lambda rows: chain.from_iterable(starmap(func, rows)), schema)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _to_python_values(column: pa.Array) -> list:
    """Convert ``column`` like ``to_pylist``, but avoid creating an Arrow scalar per value for common types."""
    dtype = column.type
    has_no_nulls = not column.null_count
    if (
        pa.types.is_string(dtype)
        or has_no_nulls
        and (pa.types.is_integer(dtype) or pa.types.is_floating(dtype))
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_floating(dtype):
        values = column.to_numpy(zero_copy_only=False).astype(object)
        values[column.is_null().to_numpy(zero_copy_only=False)] = None
        return values.tolist()
    if has_no_nulls and pa.types.is_list(dtype):
        items = iter(_to_python_values(column.flatten()))
        return [
            list(islice(items, length))
            for length in _to_python_values(column.value_lengths())
        ]
    return column.to_pylist()


def _is_local_master(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
