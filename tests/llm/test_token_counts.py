"""Test token counts against the full unigram tokenizer from the ``tokenizers`` library."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from cartonledger.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support.tables import sort_nulls_first, read_rows, collect_sorted


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    scores=st.dictionaries(
        st.text("ab é", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    texts=st.lists(st.text("aab é😀", max_size=25), max_size=8),
    byte_fallback=st.booleans(),
)
def test_counts_match_tokenizer_for_ties_and_unknown_characters(
    scores, texts, byte_fallback
):
    vocab = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
        *scores.items(),
    ]
    tokenizer = Tokenizer(Unigram(vocab, 0, byte_fallback))
    counts = UnigramCounter(scores, byte_fallback).count(pa.array(texts, pa.string()))
    assert counts.tolist() == [len(tokenizer.encode(text)) for text in texts]


def test_tie_break_prefers_longer_last_piece():
    counter = UnigramCounter(
        {"a": -1.0, "b": -1.0, "ab": -2.0, "ba": -2.5}, byte_fallback=False
    )
    assert counter.count(pa.array(["ab", "ba", "a??b"])).tolist() == [1, 2, 3]


def test_document_token_counts_match_tokenizer(spark, sample_dir, tokenizer_dir):
    path = str(tokenizer_dir / "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    tokenizer = Tokenizer(
        Unigram(
            [(model.id_to_piece(n), model.get_score(n)) for n in range(len(model))],
            0,
            True,
        )
    )
    texts = [row["text"] for row in read_rows(sample_dir, "documents")][:200]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "\n".join(texts), "a" * 100_000]),
        (0, texts[0]),
        (None, "no id"),
    ]
    expected = (
        (doc_id, len(tokenizer.encode(model.normalize(text or ""))))
        for doc_id, text in rows
    )
    assert collect_sorted(
        count_tokens(documents(spark, rows), path)
    ) == sort_nulls_first(expected)
