"""Pack tokenised documents into training sequences, splitting only those that do not fit (Ding et al., 2024)."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    struct,
)

from cartonledger.llm.bins import best_fit_decreasing, improve_packing
from cartonledger.llm.encoding import ID_BYTES, Encoder
from cartonledger.llm.tasks import (
    map_text_batches,
    sizes_to_offsets,
    offsets_to_run_ids,
    store,
)
from cartonledger.runtime import spread


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each text without truncation, append ``end_id``, and split it into chunks of ``capacity`` tokens.

    Only a document's first chunk can be shorter. A null or empty text produces one chunk containing only ``end_id``.
    Rows are processed independently, so duplicates and null ``doc_id`` values are preserved. Empty input returns no
    rows, and other columns are ignored.

    Args:
        tokenizer_path: Path to a ``tokenizers`` library file. It only needs to be readable from the calling machine.

    Returns:
        ``doc_id``, the 0-based chunk index ``piece``, the ``start`` offset in the document's token ids, ``length``, and
        the token ``ids`` as little-endian unsigned 32-bit integers.
    """
    encoder = Encoder(tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> tuple:
        token_ids, offsets = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4", copy=False)
        doc_lengths = np.diff(offsets) + 1
        chunk_offsets = sizes_to_offsets(-(-doc_lengths // capacity))
        doc_indices = offsets_to_run_ids(chunk_offsets)
        chunk_indices = np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
        chunk_ends = (
            (doc_lengths[doc_indices] - 1) % capacity + 1 + chunk_indices * capacity
        )
        chunk_lengths = np.minimum(chunk_ends, capacity)
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(chunk_lengths) * ID_BYTES),
            pa.py_buffer(token_ids),
        ]
        chunk_bytes = pa.Array.from_buffers(
            pa.large_binary(), len(doc_indices), buffers
        )
        return (
            batch["doc_id"].take(doc_indices),
            chunk_indices,
            chunk_ends - chunk_lengths,
            chunk_lengths,
            chunk_bytes,
        )

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return map_text_batches(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), chunk_batch, schema
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, group_size: int = 50_000
) -> DataFrame:
    """Bin-pack chunks into sequences of at most ``capacity`` tokens, heuristically minimising the sequence count.

    A full chunk forms its own sequence and skips the shuffle. The rest are distributed round-robin, in length order,
    into groups of about ``group_size``, so that every group has the same length distribution. Each group is packed in
    one task by best-fit decreasing, then improved by local search (see :mod:`cartonledger.llm.bins`).

    Every row is packed, including duplicates; chunks of equal length are processed in storage order. Empty input
    returns no rows. A ``length`` that is null or not between 1 and ``capacity`` raises ``ValueError``.

    Returns:
        ``chunks`` with ``sequence_id`` and ``offset`` added, replacing any existing columns of those names. Chunks are
        contiguous within a sequence.
    """
    rows = chunks.drop("sequence_id", "offset").select(
        struct("*").alias("row"), col("length").cast("bigint")
    )
    rows = store(
        rows.sortWithinPartitions("length").withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    n_short, n_invalid = rows.selectExpr(
        f"count_if(length < {capacity})",
        f"count_if((length BETWEEN 1 AND {capacity}) IS NOT TRUE)",
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} piece(s) have no length between 1 and {capacity}"
        )

    # The sequence id is the serial number of its first chunk, which is materialised and so stable across task retries.
    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("serial")
        lengths = group["length"].to_pylist()
        bins = improve_packing(
            best_fit_decreasing(lengths, capacity), lengths, capacity
        )
        group = group.take(np.concatenate(bins))
        bin_offsets = sizes_to_offsets([len(items) for items in bins])
        bin_starts = bin_offsets[offsets_to_run_ids(bin_offsets)]
        token_offsets = sizes_to_offsets(group["length"].to_numpy())[:-1]
        columns = {
            "row": group["row"],
            "sequence_id": group["serial"].take(bin_starts),
            "offset": token_offsets - token_offsets[bin_starts],
        }
        return pa.table(columns)

    full_chunks = rows.filter(col("length") == capacity).selectExpr(
        "row", "serial AS sequence_id", "0L AS offset"
    )
    # Offset each partition's round-robin by a hash of its partition id, which is in the serial's upper bits.
    group_id = expr(
        f"pmod(serial + hash(shiftright(serial, 33)), {max(1, ceil(n_short / group_size))})"
    )
    short_chunks = spread(
        rows.filter(col("length") < capacity).withColumn("group", group_id), "group"
    )
    packed = short_chunks.groupBy("group").applyInArrow(
        pack_group, full_chunks.schema.toNullable()
    )
    return packed.unionByName(full_chunks).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``length``, and the ``offsets`` and ``doc_ids`` of its chunks."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("length"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "length",
            "pieces.offset AS offsets",
            "pieces.doc_id AS doc_ids",
        )
    )
