"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from math import ceil
from random import Random

import numpy as np
import pytest

from cartonledger.llm import jaccard
from cartonledger.llm.jaccard import group_near_duplicates
from cartonledger.llm.prefixes import signatures
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_words,
)
from tests.support.tables import collect_sorted


def brute_force(texts, threshold):
    shingle_sets = []
    for text in texts:
        words = tuple((text or "").encode().lower().split())
        shingle_sets.append(
            {words[start : start + 5] for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    components, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_id, max_id = sorted((components[a], components[b]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), components, link_counts)
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 4), Fraction(3, 10), Fraction(19, 20), Fraction(1)]
)
def test_sets_at_similarity_threshold_share_a_signature(threshold):
    rng = np.random.default_rng(1)
    for _ in range(1_500):
        union_size = int(rng.integers(1, 150))
        tokens = rng.integers(-(2**63), 2**63, union_size)
        frequencies = np.sort(
            rng.choice([2, 50, 5_000], union_size, p=rng.dirichlet([0.3] * 3))
        )
        # Worst case: the tokens outside the intersection are the rarest.
        shared_mask = np.arange(union_size) >= union_size - ceil(threshold * union_size)
        left_mask = rng.random(union_size) < rng.random()
        left, right = (
            signatures(
                tokens[mask], frequencies[mask], int(mask.sum()), threshold, (32, 1_024)
            )
            for mask in (shared_mask | left_mask, shared_mask | ~left_mask)
        )
        assert left & right


def test_single_shared_frequent_token_does_not_create_candidate_pair():
    left = np.arange(100)
    right = np.array([0, *range(200, 299)])
    for frequency, expected in ((5, {0}), (50, set())):
        signature_sets = [
            signatures(
                tokens, np.full(100, frequency), 100, Fraction(3, 4), (32, 1_024)
            )
            for tokens in (left, right)
        ]
        assert set.intersection(*signature_sets) == expected


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"threshold": 0.5, "class_bounds": (3, 6), "block_weight": 5_000},
        {"count_links": False, "block_weight": 3_000},
    ],
)
def test_components_and_link_counts_match_brute_force(spark, options):
    rng = Random(2)
    base = generate_words(rng, 90)
    shared_prefix = generate_words(rng, 60)
    long_doc = generate_words(rng, 30_000)
    distinct_words = list("abcdefghijkl")
    edit_chain = [generate_words(rng, 70)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    word_lists = [
        *(replace_random_words(rng, base, rng.randrange(4)) for _ in range(80)),
        *(shared_prefix + generate_words(rng, rng.randrange(60)) for _ in range(50)),
        *edit_chain,
        *[long_doc, replace_random_words(rng, long_doc, 500), base, base],
        *(distinct_words[:length] for length in range(1, 13)),
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A\tB  c",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *list(enumerate(texts))[:20], (None, texts[0])]
    actual = group_near_duplicates(documents(spark, rows), **options)
    expected = brute_force(texts, options.get("threshold", 0.75))
    assert collect_sorted(actual) == (
        expected if options.get("count_links", True) else [row[:3] for row in expected]
    )


def test_large_group_skips_all_pairs_comparison_without_link_counts(spark, monkeypatch):
    tile_row_counts = []
    original_verify = jaccard._verify
    monkeypatch.setattr(
        jaccard,
        "_verify",
        lambda tiles, *args: tile_row_counts.append(tiles.count())
        or original_verify(tiles, *args),
    )
    base = " ".join(generate_words(Random(3), 100))
    docs = documents(spark, ((n, f"{base} {n}") for n in range(1_000)))
    actual = group_near_duplicates(docs, count_links=False, block_weight=7_000)
    assert (
        set(collect_sorted(actual, "component_id")) == {(0,)}
        and sum(tile_row_counts) < 4_000
    )


def test_duplicate_id_with_different_texts_counts_as_one_document(spark):
    docs = documents(
        spark,
        [
            (1, "a b c d e f"),
            (1, "g h i j k l"),
            (2, "a b c d e f"),
            (3, "g h i j k l"),
        ],
    )
    assert collect_sorted(group_near_duplicates(docs), "n_shingles", "n_links") == [
        (2, 0),
        (2, 1),
        (2, 1),
    ]
