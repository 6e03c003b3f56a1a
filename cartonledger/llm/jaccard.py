"""Cluster near-duplicate documents using an exact Jaccard self-join on word shingles."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    lit,
    min_by,
    pmod,
    sort_array,
    xxhash64,
)

from cartonledger.llm.prefixes import CLASS_BOUNDS, signatures
from cartonledger.llm.shingles import (
    find_hot_shingles,
    profile_shingle_sets,
    find_shared_shingles,
)
from cartonledger.llm.tasks import from_list_array, offsets_to_run_ids, store
from cartonledger.runtime import spread
from cartonledger.scaling.components import connected_components
from cartonledger.scaling.joins import broadcast_if_small, splittable_join

# Fixed overhead added to a set's shingle count to get its weight. It also bounds the number of sets per block.
_SET_WEIGHT = 256
_MAX_MATRIX_CELLS = 2**22


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    count_links: bool = True,
    class_bounds: Sequence[int] = CLASS_BOUNDS,
    block_weight: int = 2**18,
) -> DataFrame:
    """Cluster documents by linking every pair whose shingle sets have a Jaccard similarity of at least ``threshold``.

    1. Deduplicate documents with identical sets, keeping the smallest id as the representative.
    2. Count shingle frequencies across representatives and keep only the shared shingles.
    3. Treat sets with a common signature (see :mod:`cartonledger.llm.prefixes`) as candidates.
    4. Partition candidates into blocks of about ``block_weight`` shingles and verify them exactly, one block pair at a
       time. This emits link counts and a spanning forest rather than pairs, so a large cluster runs as many small tasks.

    There are no false negatives, barring 64-bit hash collisions. Words are split on ASCII whitespace, and A-Z is
    lowercased. A text with fewer than ``shingle_words`` words is a single shingle; a null or blank text has no shingles
    and no links. Rows are deduplicated by ``doc_id``, keeping the text with the smallest hash. Rows with a null
    ``doc_id`` are dropped, empty input returns no rows, and extra columns are ignored.

    Args:
        count_links: Whether to compute ``n_links``, which requires comparing all pairs of sets in a large cluster. If
            false, sets already known to be connected are not compared; the clusters are the same either way.

    Returns:
        One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component)
        and, with ``count_links``, ``n_links`` (the number of other similar documents, including exact duplicates).
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    ).dropna(subset="doc_id")
    profiles = store(profile_shingle_sets(texts, shingle_words))
    members = store(_group_exact_duplicates(profiles))

    representatives = members.filter("doc_id = representative")
    join_keys = ["doc_id", "text_hash"]
    redundant_rows = store(
        profiles.select(*join_keys).join(representatives, join_keys, "left_anti")
    )
    shared_shingles = find_shared_shingles(
        texts.join(broadcast_if_small(redundant_rows), join_keys, "left_anti"),
        representatives.select("doc_id", "n_shingles", "copies"),
        shingle_words,
        find_hot_shingles(profiles, max(class_bounds, default=2)),
        ratio,
    )
    shared_shingles = store(shared_shingles)
    postings = _filter_shared_signatures(
        store(_build_postings(shared_shingles, ratio, class_bounds))
    )
    candidates = postings.groupBy("doc_id").agg(
        F.min("family").alias("family"), F.min("weight").alias("weight")
    )
    blocks = _assign_blocks(
        candidates.withColumn("connected", lit(False)), block_weight
    )
    if count_links:
        verified = store(
            _verify(_build_tiles(postings, blocks), shared_shingles, ratio)
        )
    else:
        blocks = store(blocks)
        first_pass = store(
            _verify(_select_initial_tiles(blocks), shared_shingles, ratio)
        )
        regrouped_blocks = _assign_blocks(
            _with_large_components(blocks, first_pass, block_weight), block_weight
        )
        verified = first_pass.union(
            store(
                _verify(
                    _build_tiles(postings, regrouped_blocks), shared_shingles, ratio
                )
            )
        )

    components = _compute_components(verified)
    component_ids = components.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    link_counts = verified.groupBy(col("doc_id").alias("node")).agg(
        F.sum("links").alias("links")
    )
    # Every node has a link count. The left join lets Spark eliminate the join when its columns are unused.
    linked = splittable_join(components, component_ids, ["component"]).join(
        link_counts, "node", "left"
    )
    linked = linked.selectExpr("node AS representative", "component_id", "links")
    clusters = splittable_join(members, linked, ["representative"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, representative, doc_id) AS component_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
    )
    return clusters if count_links else clusters.drop("n_links")


def _group_exact_duplicates(profiles: DataFrame) -> DataFrame:
    """Return one row per document, with its set's ``representative`` and ``copies`` count (null for an empty set)."""
    agg_exprs = (
        min_by(name, "text_hash").alias(name)
        for name in ("text_hash", "n_shingles", "digest")
    )
    documents = profiles.groupBy("doc_id").agg(*agg_exprs)
    sets = documents.filter("n_shingles > 0").groupBy("digest")
    sets = sets.agg(F.min("doc_id").alias("representative"), count("*").alias("copies"))
    return splittable_join(documents, sets, ["digest"], "left").drop("digest")


def _build_postings(
    sets: DataFrame, ratio: Fraction, class_bounds: Sequence[int]
) -> DataFrame:
    """Build an inverted index with one row per set and ``signature``, including the set's ``doc_id`` and ``weight``."""

    @arrow_udf("ARRAY<BIGINT>")
    def compute_signatures(
        shingles: pa.Array, frequencies: pa.Array, sizes: pa.Array
    ) -> pa.Array:
        (shingles, offsets), (frequencies, _) = from_list_array(
            shingles
        ), from_list_array(frequencies)
        results = []
        for (start, end), size in zip(pairwise(offsets), sizes.to_pylist()):
            tokens, indices = np.unique(shingles[start:end], return_index=True)
            results.append(
                np.fromiter(
                    signatures(
                        tokens, frequencies[start + indices], size, ratio, class_bounds
                    ),
                    "i8",
                )
            )
        return pa.array(results, pa.list_(pa.int64()))

    weight = (F.size("shingles") + _SET_WEIGHT).alias("weight")
    with_signatures = sets.select(
        "doc_id",
        weight,
        compute_signatures("shingles", "frequencies", "n_shingles").alias("signatures"),
    )
    return with_signatures.selectExpr(
        "doc_id", "weight", "explode_outer(signatures) AS signature"
    ).dropna()


def _filter_shared_signatures(postings: DataFrame) -> DataFrame:
    """Keep postings whose signature occurs in multiple sets, adding the smallest ``doc_id`` of those as ``family``."""
    buckets = postings.groupBy("signature").agg(
        F.min("doc_id").alias("family"), count("*").alias("sets")
    )
    return store(
        splittable_join(
            postings, buckets.filter("sets > 1").drop("sets"), ["signature"]
        )
    )


def _assign_blocks(candidates: DataFrame, block_weight: int) -> DataFrame:
    """Hash-partition each ``family`` into as many ``parts`` as its weight requires; each ``part`` is one ``block``.

    The resulting links do not depend on the block assignment. Grouping by the smallest id among a set's candidates
    only serves to co-locate similar sets so that they are shuffled once.
    """
    part_counts = candidates.groupBy("family", "connected").agg(
        ceil(F.sum("weight") / block_weight).alias("parts")
    )
    joined = splittable_join(candidates, part_counts, ["connected", "family"])
    return joined.withColumn("part", pmod(xxhash64("doc_id"), "parts")).withColumn(
        "block", _block_id("part")
    )


def _block_id(part_expr: str) -> Column:
    return xxhash64("family", "connected", expr(part_expr))


def _build_tiles(postings: DataFrame, blocks: DataFrame) -> DataFrame:
    """Build a tile per block pair (``low``, ``high``) from the sets in either that share a signature with the other.

    Each set belongs to one block, so each candidate pair falls in exactly one tile. The blocks of a ``connected`` family
    share a ``side`` value and are never compared with each other; all other blocks have side 0.
    """
    sides = blocks.selectExpr(
        "doc_id", "block", "IF(connected, xxhash64(family) | 1, 0) AS side"
    )
    posting_lists = postings.join(sides, "doc_id").groupBy("signature", "side", "block")
    posting_lists = store(
        posting_lists.agg(sort_array(collect_list("doc_id")).alias("ids"))
    )
    other_blocks = posting_lists.selectExpr(
        "signature", "side AS other_side", "block AS other"
    )
    side_pairs = splittable_join(
        posting_lists, other_blocks.drop("other").distinct(), ["signature"]
    )
    return (
        splittable_join(
            side_pairs.filter("side = 0 OR side <> other_side"),
            other_blocks,
            ["other_side", "signature"],
        )
        .filter("block <> other OR size(ids) > 1")
        .groupBy("block", "other")
        .agg(array_distinct(flatten(collect_set("ids"))).alias("ids"))
        .selectExpr(
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "block",
            "explode(ids) AS doc_id",
        )
    )


def _select_initial_tiles(blocks: DataFrame) -> DataFrame:
    """Pair each part of a multi-part family with itself and with part 0, which connects most near duplicates."""
    part_pairs = "IF(part = 0, transform(sequence(0, parts - 1), n -> array(0, n)), array(array(0, part), array(part, part)))"
    tiles = blocks.filter("parts > 1").selectExpr("*", f"explode({part_pairs}) AS met")
    return tiles.select(
        _block_id("met[0]").alias("low"),
        _block_id("met[1]").alias("high"),
        "block",
        "doc_id",
    )


def _with_large_components(
    blocks: DataFrame, verified: DataFrame, block_weight: int
) -> DataFrame:
    """Assign each component whose total weight exceeds ``block_weight`` to its own ``connected`` family."""
    sets = blocks.join(
        _compute_components(verified).withColumnRenamed("node", "doc_id"),
        "doc_id",
        "left",
    )
    size_flags = sets.groupBy("component").agg(
        (F.sum("weight") > block_weight).alias("large")
    )
    return splittable_join(sets, size_flags, ["component"], "left").selectExpr(
        "doc_id",
        "weight",
        "IF(large, component, family) AS family",
        "large IS TRUE AS connected",
    )


def _compute_components(verified: DataFrame) -> DataFrame:
    return connected_components(
        verified.selectExpr("doc_id AS node", "root AS neighbour")
    )


def _verify(tiles: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Verify candidates by exact Jaccard similarity, returning one row per tile and matched set.

    Within the tile, ``links`` counts the documents similar to the set and ``root`` is the smallest id in its component.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids, sizes, copies, blocks = (
            tile[name].to_numpy()
            for name in ("doc_id", "n_shingles", "copies", "block")
        )
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)
        overlaps = _compute_intersection_sizes(
            *from_list_array(tile["shingles"]), left, right
        )
        is_similar = (
            overlaps * ratio.denominator
            >= (sizes[left, None] + sizes[right] - overlaps) * ratio.numerator
        )
        rows, columns = np.nonzero(
            np.triu(is_similar, 1) if low == high else is_similar
        )
        src = np.concatenate([left[rows], right[columns]])
        dst = np.concatenate([right[columns], left[rows]])
        links = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
        return pa.table(
            {
                "doc_id": ids,
                "links": links,
                "root": ids[_find_component_roots(src, dst, len(ids))],
            }
        ).filter(links > 0)

    tiles_with_shingles = splittable_join(tiles, sets.drop("frequencies"), ["doc_id"])
    grouped = spread(tiles_with_shingles, "low", "high").groupBy("low", "high")
    return grouped.applyInArrow(verify_tile, "doc_id BIGINT, links BIGINT, root BIGINT")


def _compute_intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes of the ``left`` and ``right`` sets by chunked incidence-matrix products."""
    vocabulary, columns = np.unique(shingles, return_inverse=True)
    rows = offsets_to_run_ids(offsets)
    n_sets = len(offsets) - 1
    chunk_width = min(len(vocabulary), _MAX_MATRIX_CELLS // n_sets)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(vocabulary), chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        chunk = np.zeros((n_sets, chunk_width), np.float32)
        chunk[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (chunk[left] @ chunk[right].T).astype(np.int64)
    return overlaps


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's connected component. Edges must be listed in both directions."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
