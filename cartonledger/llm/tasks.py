"""Apply NumPy functions to size-bounded text batches and checkpoint the results between shuffles."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartonledger.runtime import materialize

# Target bytes of text per batch; a single longer text is never split. Working arrays take about 30x as much memory.
SLICE_BYTES = 2**21

# Applied while checkpointing: clean up shuffle files on completion and cap Arrow batches at the text batch size.
# Auto-broadcast is disabled so that only join sides with a measured size are broadcast.
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
_conf_lock = Lock()
_conf_ref_counts: dict[SparkSession, tuple[int, dict[str, str]]] = {}


def map_text_batches(
    df: DataFrame, batch_func: Callable[[pa.RecordBatch], Iterable], schema: str
) -> DataFrame:
    """Apply ``batch_func`` to size-bounded batches of rows and return its output columns with the given ``schema``.

    A null ``text`` is passed as an empty string, and invalid UTF-8 bytes as replacement characters.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            ):
                yield pa.record_batch(
                    list(batch_func(batch[row_slice])), schema=arrow_schema
                )

    return df.withColumn("text", make_valid_utf8(coalesce("text", lit("")))).mapInArrow(
        process_partition, schema
    )


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows, selected and ordered by the hash of ``key_col``, independent of partitioning."""
    # Pre-filter so that each partition does not send its own ``max_rows`` rows to the final sort.
    candidates_df = df.where(
        pmod(xxhash64(key_col), max(1, df.count())) < 2 * max_rows + 100
    )
    return candidates_df.orderBy(xxhash64(key_col), key_col).limit(max_rows)


def find_frequency_cutoff(df: DataFrame, max_rows: int) -> int:
    """Return the lowest ``uses`` cutoff that keeps at most ``max_rows`` rows.

    If ``uses`` sums to n, fewer than √(2n) values are collected to the driver.
    """
    cumulative_rows = 0
    for frequency, row_count in sorted(
        df.groupBy("uses").count().collect(), reverse=True
    ):
        cumulative_rows += row_count
        if cumulative_rows > max_rows:
            return frequency + 1
    return 0


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices whose ``sizes`` sum to at most ``limit`` plus one item."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the offsets of their runs."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    offsets = np.flatnonzero(is_boundary)
    return sorted_values[offsets[:-1]], offsets


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of integers or booleans. An empty run sums to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array, which must not contain nulls."""
    return pc.list_flatten(column).to_numpy(), sizes_to_offsets(
        pc.list_value_length(column).to_numpy()
    )


@contextmanager
def lean_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce scratch disk and executor memory use. The config is restored when the last thread exits."""

    def apply_conf(conf: dict[str, str]) -> None:
        for key, value in conf.items():
            spark.conf.set(key, value)

    with _conf_lock:
        ref_count, original_conf = _conf_ref_counts.get(spark) or (
            0,
            {key: spark.conf.get(key) for key in _LOW_FOOTPRINT_CONF},
        )
        _conf_ref_counts[spark] = ref_count + 1, original_conf
        apply_conf(_LOW_FOOTPRINT_CONF)
    try:
        yield
    finally:
        with _conf_lock:
            ref_count, original_conf = _conf_ref_counts.pop(spark)
            if ref_count > 1:
                _conf_ref_counts[spark] = ref_count - 1, original_conf
            else:
                apply_conf(original_conf)


def store(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files."""
    # Arrow's memory pool retains memory from previously collected tables, such as a model, until explicitly released.
    pa.default_memory_pool().release_unused()
    with lean_settings(df.sparkSession):
        # The shuffle cleanup mode is fixed when a DataFrame is created, so a new DataFrame is needed.
        return materialize(df.select("*"))
