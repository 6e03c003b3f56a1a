"""Test SimHash fingerprints, blocking keys and leak search against their definitions. Benchmark items are synthetic."""

import re
from collections import Counter
from math import ceil, log2
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import arrays_overlap, col
from xxhash import xxh64_intdigest

from cartonledger.llm.decontamination import (
    MAX_SHINGLE_WEIGHT,
    LeakSettings,
    find_leaks,
    flag_contaminated,
)
from cartonledger.llm.simhash import (
    FINGERPRINT_BITS,
    build_block_keys,
    compute_window_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_words,
    with_conflicting_columns,
)
from tests.support.tables import sort_nulls_first, collect_sorted


def simhash(words):
    hashes = np.array(
        [xxh64_intdigest(word.encode(), seed=42) for word in words], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(FINGERPRINT_BITS)
        if 2 * (hashes >> bit & 1).sum() > len(words)
    )


def brute_force_window_matches(rows, items, settings):
    def tokenize(text):
        return tuple(re.findall(r"[^\W_]+", (text or "").upper()))

    def build_shingles(words):
        return set(zip(words, words[1:], words[2:]))

    distinct_items = {
        tokenize(text): item_id
        for item_id, text in reversed(items)
        if len(tokenize(text)) >= 3
    }
    shingle_counts = Counter(
        shingle for words in distinct_items for shingle in build_shingles(words)
    )

    def sum_weights(shingles):
        return sum(
            ceil(MAX_SHINGLE_WEIGHT / (1 + log2(shingle_counts[shingle] or 1)))
            for shingle in shingles
        )

    for doc_id, text in rows:
        words = tokenize(text)
        for item_words, item_id in distinct_items.items():
            item_shingles, matches = build_shingles(item_words), []
            for start in range(max(len(words) - len(item_words), 0) + 1):
                window = words[start : start + len(item_words)]
                if intersection := build_shingles(window) & item_shingles:
                    similarity = sum_weights(intersection) / sum_weights(
                        build_shingles(window) | item_shingles
                    )
                    if similarity >= settings.min_similarity:
                        matches.append(
                            (
                                start,
                                (simhash(window) ^ simhash(item_words)).bit_count(),
                                similarity,
                            )
                        )
            if within_radius := [
                match for match in matches if match[1] <= settings.radius
            ]:
                yield doc_id, item_id, *max(within_radius, key=lambda match: match[2])


def test_window_fingerprints_match_reference_simhash(spark):
    words = generate_words(Random(1), 40)
    passages = spark.createDataFrame(
        [(0, words, [1, 8, 99])], "key INT, words ARRAY<STRING>, sizes ARRAY<INT>"
    )
    expected = [
        (0, size, start, simhash(words[start : start + size]))
        for size in (1, 8, 99)
        for start in range(max(41 - size, 1))
    ]
    assert collect_sorted(compute_window_fingerprints(passages, "key")) == expected


@pytest.mark.parametrize(("blocks", "radius"), [(5, 14), (4, 3), (8, 15), (1, 1)])
def test_fingerprints_within_hamming_radius_share_a_block_key(spark, blocks, radius):
    rng = Random(2)
    evenly_spaced_bits = [
        range(start, FINGERPRINT_BITS, FINGERPRINT_BITS // radius)[:radius]
        for start in range(3)
    ]
    bit_flips = [
        *evenly_spaced_bits,
        *(rng.sample(range(FINGERPRINT_BITS), radius) for _ in range(500)),
    ]
    rows = [
        (a := rng.getrandbits(FINGERPRINT_BITS), a ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    ]
    keys_overlap = arrays_overlap(
        build_block_keys(col("a"), blocks, radius), build_block_keys(col("b"), blocks)
    )
    assert (
        spark.createDataFrame(rows, "a BIGINT, b BIGINT")
        .filter(~keys_overlap)
        .isEmpty()
    )


@pytest.mark.parametrize(
    "settings",
    [
        LeakSettings(),
        LeakSettings(radius=14),
        LeakSettings(min_similarity=0.4, radius=7, blocks=8),
    ],
)
def test_find_leaks_matches_brute_force(spark, settings):
    rng = Random(3)
    template = generate_words(rng, 12)
    word_lists = [
        *(generate_words(rng, n) for n in (3, 14, 30, 30, 59, 300)),
        *(template + generate_words(rng, 10) for _ in range(4)),
    ]
    items = list(
        enumerate(
            [
                *map(" ".join, word_lists),
                None,
                "",
                "too short",
                " ".join(word_lists[1]).upper(),
            ]
        )
    )

    def pad_with_random_words(words):
        return " ".join(
            [
                *generate_words(rng, rng.choice([0, 5, 240])),
                *words,
                *generate_words(rng, rng.choice([0, 30])),
            ]
        )

    texts = [
        pad_with_random_words(replace_random_words(rng, words, edits))
        for words in word_lists
        for edits in range(4)
    ]
    texts += [
        *(" ".join(words[2:]) for words in word_lists),
        *(pad_with_random_words(words[: len(words) * 4 // 5]) for words in word_lists),
    ]
    texts += [
        pad_with_random_words(template),
        pad_with_random_words(word_lists[1] * 3 + word_lists[2]),
        "!, ".join(word_lists[4]).upper(),
        *EDGE_CASE_TEXTS,
    ]
    texts.append("filler " * 20_000 + " ".join(word_lists[3]))
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[4])]

    benchmark = with_conflicting_columns(
        spark.createDataFrame(items, "item_id BIGINT, text STRING")
    )
    actual = collect_sorted(find_leaks(documents(spark, rows), benchmark, settings))
    assert actual == sort_nulls_first(brute_force_window_matches(rows, items, settings))
    assert {(4 * item_id, item_id) for item_id in range(len(word_lists))} <= {
        row[:2] for row in actual
    }


def test_finds_similar_windows_regardless_of_hamming_distance(spark):
    word_lists = [
        [f"q{item}w{position}" for position in range(20)] for item in range(30)
    ]
    items = list(enumerate(map(" ".join, word_lists)))
    rows = [
        (n, " ".join([*words[:16], *["blah"] * 4]))
        for n, words in enumerate(word_lists)
    ]
    actual = collect_sorted(
        find_leaks(
            documents(spark, rows),
            spark.createDataFrame(items, "item_id BIGINT, text STRING"),
        )
    )
    assert [row[:2] for row in actual] == [(n, n) for n in range(30)]
    assert actual == sort_nulls_first(
        brute_force_window_matches(rows, items, LeakSettings(radius=FINGERPRINT_BITS))
    )
    assert max(distance for *_, distance, _ in actual) > 20


def test_flag_contaminated_keeps_all_rows_and_reports_closest_item(spark):
    items = [(7, "one two three four five"), (5, "六七八九十")]
    docs = documents(
        spark,
        [
            (1, "One, two three four five: 是六七八九十吗"),
            (2, "one two and three"),
            (3, None),
        ],
    )
    flagged = flag_contaminated(
        docs, spark.createDataFrame(items, "item_id BIGINT, text STRING")
    )
    assert collect_sorted(
        flagged, "doc_id", "contaminated", "n_items", "item_id", "content"
    ) == [
        (1, True, 2, 5, "extra"),
        (2, False, 0, None, "extra"),
        (3, False, 0, None, "extra"),
    ]
