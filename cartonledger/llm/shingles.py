"""Build sets of 64-bit word shingle hashes and find the shingles shared between documents."""

from collections.abc import Iterable
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, desc, expr, inline, zeroifnull
from xxhash import xxh3_128_digest

from cartonledger.llm.tasks import (
    from_list_array,
    map_text_batches,
    sizes_to_offsets,
    find_runs,
    to_list_array,
)
from cartonledger.llm.words import hash_words, split_words

# Target number of shingles per shard when counting.
SHINGLES_PER_SHARD = 2_000_000
# Maximum number of hot (most frequent) shingles shipped to every task, so they do not skew a single shard.
MAX_HOT_SHINGLES = 2**18

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIN_RECURRENCES = 3
# Constants for a document ID hash that both Spark and NumPy can compute.
_PRIME, _STRIDE = 2**31 - 1, 1_327_217_885


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``shingle_size``-word shingles, after ASCII lowercasing.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(words.distinct)[words.ids]
    shingle_hashes = _rolling_hash(word_hashes, shingle_size)
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= shingle_size:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
            shingle_sets.append(
                np.append(
                    sorted_hashes[:-1][sorted_hashes[:-1] != sorted_hashes[1:]],
                    sorted_hashes[-1],
                )
            )
        else:
            shingle_sets.append(
                _rolling_hash(word_hashes[start:end], max(end - start, 1))
            )
    return shingle_sets


def profile_shingle_sets(docs_df: DataFrame, shingle_size: int) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles`` and a 128-bit ``digest`` of the shingle set for each row.

    The first row of each batch also lists the shingles that recur in that batch, for :func:`find_hot_shingles`.
    """

    def profile_batch(batch: pa.RecordBatch) -> tuple:
        shingle_sets = build_shingle_sets(batch["text"], shingle_size)
        digests = [xxh3_128_digest(shingles) for shingles in shingle_sets]
        shingles, offsets = find_runs(
            np.sort(np.concatenate(list(dict(zip(digests, shingle_sets)).values())))
        )
        counts = np.diff(offsets)
        is_recurring = counts >= _MIN_RECURRENCES
        list_offsets = np.append(0, np.full(len(batch), is_recurring.sum()))
        recurring = to_list_array(shingles[is_recurring], list_offsets), to_list_array(
            counts[is_recurring], list_offsets
        )
        return (
            batch["doc_id"],
            batch["text_hash"],
            list(map(len, shingle_sets)),
            digests,
            *recurring,
        )

    schema = (
        "doc_id BIGINT, text_hash BIGINT, n_shingles BIGINT, digest BINARY, "
        "recurring ARRAY<BIGINT>, recurrences ARRAY<BIGINT>"
    )
    return map_text_batches(
        docs_df.select("doc_id", "text_hash", "text"), profile_batch, schema
    )


def find_hot_shingles(profiles_df: DataFrame, min_frequency: int) -> pd.Series:
    """Return the most frequent shingles, each with a lower bound on its document frequency."""
    hot_shingles = (
        profiles_df.select(inline(arrays_zip("recurring", "recurrences")))
        .groupBy("recurring")
        .agg(F.sum("recurrences").alias("frequency"))
        .where(col("frequency") >= min_frequency)
        .orderBy(desc("frequency"), "recurring")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )
    return pd.Series(
        hot_shingles["frequency"].to_numpy(), hot_shingles["recurring"].to_numpy()
    )


def find_shared_shingles(
    docs_df: DataFrame,
    sets_df: DataFrame,
    shingle_size: int,
    hot_shingles: pd.Series,
    min_overlap: Fraction,
) -> DataFrame:
    """Return the rows of ``sets_df`` that share at least ``min_overlap`` of their shingles with other documents.

    Shingles are sharded by hash and counted, packed into arrays rather than one per row. Most are unique and are
    dropped; the rest are reshuffled by document ID. ``hot_shingles`` are already known to be shared, so they are
    sharded by document ID in both shuffles.

    Args:
        sets_df: ``doc_id``, ``n_shingles`` and any other columns, with one row per row of ``docs_df``.

    Returns:
        The matching rows with their shared ``shingles`` and the corresponding document ``frequencies``.
    """
    n_shingles = sets_df.agg(zeroifnull(F.sum("n_shingles"))).first()[0]
    n_partitions = int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = n_partitions * max(
        1, ceil(n_shingles / SHINGLES_PER_SHARD / n_partitions)
    )

    def get_doc_shards(doc_ids: np.ndarray) -> np.ndarray:
        return doc_ids % _PRIME * _STRIDE % _PRIME % n_shards

    def pack_by_shard(shards: np.ndarray, **columns: np.ndarray) -> dict:
        order = np.argsort(shards.astype(np.min_scalar_type(n_shards)), kind="stable")
        shard_ids, offsets = find_runs(shards[order].astype(np.int32))
        return {"shard": shard_ids} | {
            name: to_list_array(values[order], offsets)
            for name, values in columns.items()
        }

    def build_postings(batch: pa.RecordBatch) -> Iterable:
        shingle_sets = build_shingle_sets(batch["text"], shingle_size)
        shingles = np.concatenate(shingle_sets)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, shingle_sets)))
        shards = shingles % n_shards
        is_hot = hot_shingles.index.get_indexer(shingles) >= 0
        shards[is_hot] = get_doc_shards(doc_ids[is_hot])
        return pack_by_shard(shards, shingles=shingles, owners=doc_ids).values()

    def count_shingles(postings: pa.Table) -> pa.Table:
        shingles, _ = from_list_array(postings["shingles"])
        distinct, offsets = find_runs(np.sort(shingles))
        counts = np.diff(offsets)
        repeated = pd.Series(counts[counts > 1], distinct[counts > 1])
        frequencies = pd.concat(
            [hot_shingles, repeated[~repeated.index.isin(hot_shingles.index)]]
        )
        indices = frequencies.index.get_indexer(shingles)
        doc_ids = from_list_array(postings["owners"])[0][indices >= 0]
        shared = frequencies.iloc[indices[indices >= 0]]
        return pa.table(
            pack_by_shard(
                get_doc_shards(doc_ids),
                shingles=shared.index.values,
                owners=doc_ids,
                frequencies=shared.values,
            )
        )

    def join_shared_shingles(shard_sets: pa.Table, postings: pa.Table) -> pa.Table:
        row_indices = pd.Index(shard_sets["doc_id"].to_numpy()).get_indexer(
            from_list_array(postings["owners"])[0]
        )
        counts = np.bincount(row_indices, minlength=len(shard_sets))
        has_min_overlap = (
            counts * min_overlap.denominator
            >= shard_sets["n_shingles"].to_numpy() * min_overlap.numerator
        )
        selected = np.flatnonzero(has_min_overlap[row_indices])
        order = selected[np.argsort(row_indices[selected], kind="stable")]
        offsets = sizes_to_offsets(counts[has_min_overlap])
        result = shard_sets.drop_columns("shard").filter(has_min_overlap)
        for name in ("shingles", "frequencies"):
            result = result.append_column(
                name, to_list_array(from_list_array(postings[name])[0][order], offsets)
            )
        return result

    def group_by_shard(df: DataFrame) -> GroupedData:
        return df.repartitionById(n_partitions, "shard").groupBy("shard")

    postings_schema = "shard INT, shingles ARRAY<BIGINT>, owners ARRAY<BIGINT>"
    postings_df = map_text_batches(
        docs_df.select("doc_id", "text"), build_postings, postings_schema
    )
    shared_df = group_by_shard(postings_df).applyInArrow(
        count_shingles, f"{postings_schema}, frequencies ARRAY<BIGINT>"
    )
    sharded_sets_df = sets_df.withColumn(
        "shard",
        expr(f"int(pmod(doc_id, {_PRIME}) * {_STRIDE} % {_PRIME} % {n_shards})"),
    )
    schema = f"{sets_df.schema.toNullable().toDDL()}, shingles ARRAY<BIGINT>, frequencies ARRAY<BIGINT>"
    return (
        group_by_shard(sharded_sets_df)
        .cogroup(group_by_shard(shared_df))
        .applyInArrow(join_shared_shingles, schema)
    )


def _rolling_hash(hashes: np.ndarray, window_size: int) -> np.ndarray:
    n_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        window_hashes = (
            window_hashes * _HASH_MULTIPLIER + hashes[offset : offset + n_windows]
        )
    return window_hashes.view(np.int64)
