"""Approximate maximum inner product search using an inverted multi-index."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
)

from cartonledger.llm.multi_index import Codebooks
from cartonledger.llm.tasks import (
    bounded_sample,
    from_list_array,
    sizes_to_offsets,
    offsets_to_run_ids,
    find_runs,
    store,
)
from cartonledger.runtime import flat_map, spread

# Target number of index entries, and of queries, per reranking task.
BLOCK_ROWS = 2**15
_MAX_SCORES_PER_BATCH = 2**21

_PROBE_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "query": pa.list_(pa.float64()),
        "slab": pa.int32(),
        "cells": pa.list_(pa.int32()),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "cell": pa.int32(),
    }
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VectorIndex:
    """An inverted multi-index over a table of embeddings.

    ``entries`` has the ``embedding`` and ``cell`` of each ``vec_id``. ``sizes`` is the number of entries per cell.
    """

    codebooks: Codebooks
    dimensions: int
    entries: DataFrame
    sizes: np.ndarray


def find_nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 20, target_recall: float = 0.95
) -> DataFrame:
    """Find the approximate top ``k`` rows of ``embeddings`` by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. Self-matches on ``vec_id`` are excluded. The search depth is
    calibrated to reach ``target_recall`` on a sample of the queries, measured against brute-force search.

    Rows are dropped if the id is null, or if the vector is null, all zeros, has a null or non-finite component, or
    differs from the most common length. Rows are deduplicated by id, keeping the smallest vector. Score ties are broken
    by the smaller ``vec_id``. Empty input returns no rows, and other columns are ignored.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the exact inner product in double precision.
    """
    index = build_index(embeddings)
    queries = store(_clean_embeddings(queries, index.dimensions))
    depth, measured_recall = calibrate_search_depth(index, queries, k, target_recall)
    log.info(
        "Reranking %d of %d entries per query, for a measured recall of %.3f",
        depth,
        index.sizes.sum(),
        measured_recall,
    )
    return search_index(index, queries, k, depth).drop("cell")


def build_index(
    embeddings: DataFrame, centroids: int = 64, sample_size: int = 20_000
) -> VectorIndex:
    """Fit both codebooks on at most ``sample_size`` vectors and assign every vector to a cell."""
    dimensions = (
        _clean_embeddings(embeddings).agg(mode(F.size("embedding"), True)).first()[0]
        or 1
    )
    vectors = store(_clean_embeddings(embeddings, dimensions))
    sample = _to_matrix(
        bounded_sample(vectors, "vec_id", sample_size).toArrow()["embedding"],
        dimensions,
    )
    codebooks = Codebooks.fit(
        sample if len(sample) else np.zeros((1, dimensions)), centroids
    )

    @arrow_udf("INT")
    def assign_cell(embedding: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(_to_matrix(embedding, dimensions)), pa.int32())

    entries = store(vectors.withColumn("cell", assign_cell("embedding")))
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.size**2, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return VectorIndex(codebooks, dimensions, entries, cell_sizes)


def calibrate_search_depth(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float,
    sample_size: int = 200,
) -> tuple[int, float]:
    """Return the minimum depth that reaches ``target_recall`` on ``sample_size`` queries, and the measured recall.

    The ground truth is computed by brute-force search over all entries.
    """
    sample = store(
        bounded_sample(queries.select("vec_id", "embedding"), "vec_id", sample_size)
    )
    ground_truth = (
        search_index(index, sample, k, int(index.sizes.sum()))
        .groupBy("query_id")
        .agg(collect_list("cell"))
    )
    true_cells = dict(ground_truth.collect())
    required_depths = []
    for vec_id, vector in sample.collect():
        probe_order = np.fromiter(index.codebooks.traverse(np.array(vector)), np.int64)
        entries_before = sizes_to_offsets(index.sizes[probe_order])[
            np.argsort(probe_order)
        ]
        required_depths += (entries_before[true_cells.get(vec_id, [])] + 1).tolist()
    required_depths = np.array(required_depths or [0])
    depth = max(
        k + 1, int(np.quantile(required_depths, target_recall, method="higher"))
    )
    return depth, float(np.mean(required_depths <= depth))


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    depth: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Probe each query's nearest cells until they contain ``depth`` candidates, then rerank them by exact score.

    A slab is the set of cells that share a centroid in the first codebook. Slabs are salted into parts, and queries
    split into blocks, of about ``block_rows`` rows each. This bounds the task size even if the cells are heavily skewed.
    """
    codebooks = index.codebooks
    cell_sizes = index.sizes.tolist()
    dimensions = index.dimensions

    def generate_probes(query_id: int, query: list[float]) -> Iterator[tuple]:
        cells_by_slab, num_candidates = {}, 0
        for cell in codebooks.traverse(np.array(query)):
            if cell_sizes[cell]:
                cells_by_slab.setdefault(cell // codebooks.size, []).append(cell)
                num_candidates += cell_sizes[cell]
                if num_candidates >= depth:
                    break
        return ((query_id, query, slab, cells) for slab, cells in cells_by_slab.items())

    def rerank(probes: pa.Table, entries: pa.Table) -> pa.Table:
        if not len(entries):
            return _RESULT_SCHEMA.empty_table()
        entries = entries.sort_by("cell").combine_chunks()
        batches = probes.to_batches(max(1, _MAX_SCORES_PER_BATCH // len(entries)))
        return pa.Table.from_batches(
            (
                _search_slab_top_k(batch, entries, dimensions, codebooks.size, k)
                for batch in batches
            ),
            _RESULT_SCHEMA,
        )

    slab_sizes = index.sizes.reshape(codebooks.size, -1).sum(axis=1)
    num_parts = lit([max(1, ceil(size / block_rows)) for size in slab_sizes.tolist()])[
        col("slab")
    ]
    num_blocks = max(1, ceil(queries.count() / block_rows))
    probes = (
        flat_map(
            spread(queries.select("vec_id", "embedding"), "vec_id"),
            generate_probes,
            _PROBE_SCHEMA,
        )
        .withColumn("part", explode(sequence(lit(0), num_parts - 1)))
        .withColumn("block", pmod(F.hash("query_id"), num_blocks))
    )
    entries = (
        index.entries.withColumn("slab", expr(f"int(cell DIV {codebooks.size})"))
        .withColumn("part", pmod(F.hash("vec_id"), num_parts))
        .withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
    )
    group_keys = ("slab", "part", "block")
    cogrouped = (
        spread(probes, *group_keys)
        .groupBy(*group_keys)
        .cogroup(spread(entries, *group_keys).groupBy(*group_keys))
    )
    candidates = cogrouped.applyInArrow(
        rerank, "query_id BIGINT, vec_id BIGINT, score DOUBLE, cell INT"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "cell"
    ).filter(col("rank") <= k)


def _search_slab_top_k(
    probes: pa.RecordBatch,
    entries: pa.Table,
    dimensions: int,
    cells_per_slab: int,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` entries from the cells it probes in one slab."""
    queries = _to_matrix(probes["query"], dimensions)
    vectors = _to_matrix(entries["embedding"], dimensions)
    query_ids = probes["query_id"].to_numpy()
    vec_ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    probed_cells, offsets = from_list_array(probes["cells"])
    probe_mask = np.zeros((cells_per_slab, len(queries)), bool)
    probe_mask[probed_cells % cells_per_slab, offsets_to_run_ids(offsets)] = True

    scores = np.full((len(queries), len(vectors)), -np.inf)
    cell_ids, offsets = find_runs(cells)
    for query_mask, (start, end) in zip(
        probe_mask[cell_ids % cells_per_slab], pairwise(offsets)
    ):
        scores[query_mask, start:end] = queries[query_mask] @ vectors[start:end].T
    scores[query_ids[:, None] == vec_ids] = -np.inf

    # Rounding in a matrix product depends on position. Recompute the scores in or near the top k with a fixed
    # summation order so that identical vectors tie.
    kth_score = np.partition(scores, -min(k, len(vectors)), axis=1)[
        :, -min(k, len(vectors))
    ]
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    rows, columns = np.nonzero(
        (scores >= (kth_score - tolerance)[:, None]) & (scores > -np.inf)
    )
    exact_scores = np.zeros(len(rows))
    for query_component, vector_component in zip(queries.T, vectors.T):
        exact_scores += query_component[rows] * vector_component[columns]
    sort_order = np.lexsort((vec_ids[columns], -exact_scores, rows))
    top_k = sort_order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    rows, columns = rows[top_k], columns[top_k]
    return pa.record_batch(
        [query_ids[rows], vec_ids[columns], exact_scores[top_k], cells[columns]],
        schema=_RESULT_SCHEMA,
    )


def _clean_embeddings(
    embeddings: DataFrame, dimensions: int | None = None
) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    df = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    if dimensions is None:
        return df
    return (
        df.filter(F.size("embedding") == dimensions)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return (
        from_list_array(column)[0]
        .astype(np.float64, copy=False)
        .reshape(-1, dimensions)
    )
