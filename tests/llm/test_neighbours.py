"""Test approximate nearest neighbour search against brute-force scoring."""

import numpy as np
import pytest

from cartonledger.llm.multi_index import Codebooks
from cartonledger.llm.neighbours import (
    build_index,
    calibrate_search_depth,
    find_nearest_neighbours,
    search_index,
)
from cartonledger.llm.queries import embedding_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support.tables import read_rows, collect_sorted


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    )


def brute_force(vectors, k):
    for query_id in range(0, len(vectors), 20):
        scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
        nearest = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ][:k]
        yield from ((query_id, rank, n, scores[n]) for rank, n in enumerate(nearest, 1))


def compute_recall(neighbours_df, vectors, k):
    ground_truth = {
        (query_id, n, score) for query_id, _, n, score in brute_force(vectors, k)
    }
    return len(
        ground_truth & set(collect_sorted(neighbours_df, "query_id", "vec_id", "score"))
    ) / len(ground_truth)


def test_traverse_orders_cells_by_summed_distance():
    rng = np.random.default_rng(1)
    codebooks = Codebooks.fit(rng.normal(size=(500, 7)), 9)
    query = rng.normal(size=7)
    distances = -np.add.outer(
        codebooks.first @ query[:4], codebooks.second @ query[4:]
    ).ravel()
    assert list(codebooks.traverse(query)) == np.argsort(distances).tolist()


def test_sample_search_has_high_recall_and_exact_scores(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    assert (
        compute_recall(
            embedding_neighbours(spark, sample_dir),
            np.array([row["embedding"] for row in rows]),
            20,
        )
        >= 0.9
    )


def test_clustered_vectors_reach_target_recall_at_low_search_depth(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(50, 16))[rng.integers(50, size=6_000)]
    vectors = (centres + rng.normal(0, 0.2, (6_000, 16))).astype("f4")
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(df, sample_size=2_000)
    queries = df.filter("vec_id % 20 = 0")
    depth, measured_recall = calibrate_search_depth(
        index, queries, 10, 0.95, sample_size=100
    )
    assert (
        index.sizes.sum() == len(vectors)
        and depth < len(vectors) / 10
        and measured_recall >= 0.95
    )
    assert compute_recall(search_index(index, queries, 10, depth), vectors, 10) >= 0.9


def test_exhaustive_search_is_exact_with_duplicate_vectors_and_small_blocks(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 33)).astype("f4")
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    actual = search_index(
        build_index(df, centroids=4),
        df.filter("vec_id % 20 = 0"),
        5,
        len(vectors),
        block_rows=8,
    )
    assert collect_sorted(actual, "query_id", "rank", "vec_id", "score") == list(
        brute_force(vectors, 5)
    )


@pytest.mark.parametrize("padding", [[], [0.0, 0.0]])
def test_invalid_vectors_are_excluded(spark, padding):
    first_components = [1.0, -2.0, 3.0, 0.0, None, float("nan"), float("-inf")]
    rows = [
        (n, [value, *padding])
        for n, value in [*enumerate(first_components), (2, 4.0), (None, 9.0)]
    ]
    df = embeddings(spark, [*rows, rows[1], (7, None), (8, []), (9, [1.0] * 9)])
    assert collect_sorted(find_nearest_neighbours(df, df)) == [
        *[(0, 1, 2, 3), (0, 2, 1, -2), (1, 1, 0, -2)],
        *[(1, 2, 2, -6), (2, 1, 0, 3), (2, 2, 1, -6)],
    ]
