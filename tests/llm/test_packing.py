"""Test bin-packing local search against all possible swaps, and round-trip packed sequences to token IDs."""

import zlib
from itertools import combinations, permutations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartonledger.llm.bins import best_fit_decreasing, improve_packing
from cartonledger.llm.encoding import Encoder
from cartonledger.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from cartonledger.llm.queries import packed_sequences
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support.tables import sort_nulls_first, read_rows


def reference_token_ids(path, texts):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_local_search_uses_fewer_bins_than_best_fit():
    lengths = [4, 4, 3, 3, 3, 3]
    assert len(best_fit_decreasing(lengths, 10)) == 3
    assert len(improve_packing(best_fit_decreasing(lengths, 10), lengths, 10)) == 2


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(lengths=st.lists(st.integers(1, 40), max_size=25), start_well=st.booleans())
def test_local_search_reaches_local_optimum_of_squared_fill(lengths, start_well):
    initial_bins = (
        best_fit_decreasing(lengths, 60)
        if start_well
        else [[item] for item in range(len(lengths))]
    )
    bins = improve_packing(initial_bins, lengths, 60)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    sizes = [[lengths[item] for item in items] for items in bins]
    assert len(bins) <= len(initial_bins) and all(sum(items) <= 60 for items in sizes)
    for target_bin, source_bin in permutations(
        [items for items in sizes if sum(items) < 60], 2
    ):
        for n_from_source, n_from_target in ((1, 0), (1, 1), (2, 1), (1, 2)):
            deltas = {
                sum(a) - sum(b)
                for a in combinations(source_bin, n_from_source)
                for b in combinations(target_bin, n_from_target)
            }
            assert not any(
                delta > 0 and sum(source_bin) < sum(target_bin) + delta <= 60
                for delta in deltas
            )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_distinct_word_encoding_matches_reference_tokenizer(tokenizer_dir, name):
    rng = Random(1)
    fragments = [*"as'.,1é汉😀  \n\t\x1c\x85\xa0\u2003\u3000", "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5_000)]
    ids, offsets = Encoder(str(tokenizer_dir / name)).encode(pa.array(texts))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(tokenizer_dir / name, texts)


def test_chunks_round_trip_through_packed_sequences(spark, tokenizer_dir):
    path = tokenizer_dir / "byte_bpe_50k.json"
    capacity = 16
    texts = [*EDGE_CASE_TEXTS, *(" the" * n for n in range(50)), "long text " * 20_000]
    rows = [*enumerate(texts), (20, texts[20]), (None, "no id")]
    packed = pack_chunks(
        tokenize_and_chunk(documents(spark, rows), str(path), capacity, end_id=2),
        capacity,
        group_size=20,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    assert max(map(len, sequences.values())) == capacity

    expected = []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(path, (text for _, text in rows))
    ):
        ids.append(2)
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    max(end - capacity, 0),
                    ids[max(end - capacity, 0) : end],
                )
            )
    chunks = packed.collect()
    actual = [
        (
            *row[:3],
            sequences[row.sequence_id][row.offset : row.offset + row.length].tolist(),
        )
        for row in chunks
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(expected)


def test_sample_sequence_count_is_near_lower_bound(spark, sample_dir, tokenizer_dir):
    plan = (
        packed_sequences(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .sort_values(["sequence_id", "offset"])
    )
    end_offsets = plan.groupby("sequence_id").length.cumsum()
    assert (
        plan.offset + plan.length == end_offsets
    ).all() and end_offsets.max() <= 1024
    assert plan.sequence_id.nunique() <= 1.005 * plan.length.sum() / 1024

    first_doc = read_rows(sample_dir, "documents")[0]
    ids = np.array(
        [
            *reference_token_ids(
                tokenizer_dir / "byte_bpe_50k.json", [first_doc["text"]]
            )[0],
            2,
        ],
        "<u4",
    )
    for chunk in plan[plan.doc_id == first_doc["doc_id"]].itertuples():
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.start : chunk.start + chunk.length]
        )


def test_pack_chunks_rejects_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 piece"):
        pack_chunks(
            spark.createDataFrame(zip([None, 0, 8, 9]), "length INT"), capacity=8
        )
