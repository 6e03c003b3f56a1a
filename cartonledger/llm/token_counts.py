"""Count unigram tokenizer (Kudo, 2018) tokens without materialising them."""

from functools import cached_property
from itertools import pairwise
from math import inf
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cartonledger.llm.tasks import map_text_batches, sum_runs
from cartonledger.llm.words import SegmentCache, byte_mask, segment

# Out-of-vocabulary characters score this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
_SPACE_MARKER = "▁"


class UnigramCounter:
    """Count the pieces in the highest-scoring segmentation of normalised text.

    Follows the ``Unigram`` model of the ``tokenizers`` library. Scores are summed in double precision. Ties between
    paths to the same position go to the path with the longest final piece. With ``byte_fallback``, an unknown character
    counts as one piece per UTF-8 byte; otherwise, consecutive unknown characters count as a single piece.
    """

    def __init__(self, scores: dict[str, float], byte_fallback: bool) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback

        # A byte pair that occurs in no piece is a boundary in every segmentation, so texts can be split there and each
        # distinct segment solved once. One side must be a known character, to avoid splitting a run of unknowns.
        is_known = byte_mask(ord(char) for char in self._alphabet if char.isascii())
        self._breaks = is_known[:, None] | is_known[None, :]
        for pair in {pair for piece in scores for pair in pairwise(piece.encode())}:
            self._breaks[pair] = False
        self._counts = SegmentCache(lambda segments: map(self._viterbi, segments))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of pieces in each text."""
        segments = segment(texts, lambda data: self._breaks[data[:-1], data[1:]])
        return sum_runs(
            np.array(self._counts(segments.distinct), np.int64)[segments.ids],
            segments.offsets,
        )

    def _viterbi(self, text: str) -> int:
        # Matches are ordered by end position, longest first, so only a strictly higher score may replace a path.
        matches = self._automaton.iter(text)
        if not self._alphabet.issuperset(text):
            unknown_matches = (
                (
                    end,
                    (
                        1,
                        self._unknown_score,
                        len(char.encode()) if self._byte_fallback else 0,
                    ),
                )
                for end, char in enumerate(text)
                if char not in self._alphabet
            )
            matches = sorted([*matches, *unknown_matches], key=itemgetter(0))

        # Entry i describes the best path ending at character i; the sentinel at index -1 is the empty path.
        scores = [-inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        last_sizes = [1] * (len(text) + 1)
        for end, (length, score, size) in matches:
            score += scores[end - length]
            if score > scores[end]:
                scores[end], last_sizes[end] = score, size
                # Size 0 marks an unknown character, which merges into the preceding unknown piece if there is one.
                counts[end] = counts[end - length] + (size or last_sizes[end - length])
        return counts[len(text) - 1]


def count_tokens(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Count the unigram tokens in the full text of each document, without a shuffle.

    Pieces, scores and normalisation rules are loaded from a SentencePiece model file, which only needs to be readable
    on the driver. Unigram segmentation is always used, so for a BPE model the counts are those of a unigram tokenizer
    with the same vocabulary, not those of the BPE merges. Control and byte pieces such as ``<s>`` are not recognised in
    the text.

    Null or empty text has 0 tokens, and BOS/EOS tokens are not counted. Rows are processed independently, so duplicate
    rows are preserved, a null ``doc_id`` stays null and empty input returns no rows. Other columns are ignored.

    Returns:
        ``doc_id`` and ``n_tokens``.
    """
    task = _TokenCountTask(Path(model_path).read_bytes())
    return map_text_batches(
        docs_df.selectExpr("bigint(doc_id) AS doc_id", "text"),
        task,
        "doc_id BIGINT, n_tokens BIGINT",
    )


class _TokenCountTask:
    """Batch function that is serialised as the model file's bytes and builds its automaton lazily on the executor."""

    def __init__(self, model_bytes: bytes) -> None:
        self._model = model_bytes

    @cached_property
    def _pieces(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _counter(self) -> UnigramCounter:
        model = self._pieces
        ids = list(range(self._pieces.get_piece_size()))
        is_special = np.any(
            [
                model.is_control(ids),
                model.is_unknown(ids),
                model.is_unused(ids),
                model.is_byte(ids),
            ],
            0,
        )
        normal_ids = np.flatnonzero(~is_special).tolist()
        pieces = (
            piece.replace(_SPACE_MARKER, " ") for piece in model.id_to_piece(normal_ids)
        )
        return UnigramCounter(
            dict(zip(pieces, model.get_score(normal_ids))), any(model.is_byte(ids))
        )

    def __call__(self, batch: pa.RecordBatch) -> tuple:
        texts = [
            self._pieces.normalize(text).replace(_SPACE_MARKER, " ")
            for text in batch["text"].to_pylist()
        ]
        return batch["doc_id"], self._counter.count(pa.array(texts, pa.large_string()))
