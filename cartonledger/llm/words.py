"""Vectorised text splitting, so that Python code runs once per distinct word rather than once per occurrence."""

import string
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length
from xxhash import xxh3_64_intdigest

from cartonledger.llm.tasks import (
    find_frequency_cutoff,
    map_text_batches,
    sizes_to_offsets,
    store,
)

# Longer tokens are treated as data rather than natural language and are excluded from vocabularies.
MAX_WORD_LENGTH = 32


def byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each of ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


_PUNCTUATION_BYTES = byte_mask(string.punctuation.encode())
# UTF-8 lead bytes of the characters that start a new token: typographic marks, symbols, kana, Chinese and emoji.
_TOKEN_START_BYTES = _PUNCTUATION_BYTES | byte_mask(
    [*range(0xE2, 0xEA), *range(0xEF, 0xF5)]
)


class Segments(NamedTuple):
    """Dictionary-encoded text segments: text ``i`` consists of ``distinct[ids[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def segment(
    texts: pa.Array, find_splits: Callable[[np.ndarray], np.ndarray]
) -> Segments:
    """Split texts losslessly. ``find_splits`` maps n UTF-8 bytes to a mask of which of the n - 1 gaps to split at."""
    data, offsets = get_byte_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = find_splits(data)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    encoded = segments.dictionary_encode()
    return Segments(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def get_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | (data >= 0x09) & (data <= 0x0D)


def split_words(texts: pa.Array) -> Segments:
    """Split texts on ASCII whitespace. A word may appear in ``distinct`` more than once."""
    return _trim_segments(segment(texts, _find_whitespace_starts))


def split_tokens(texts: pa.Array) -> Segments:
    """Split like :func:`split_words`, but treat each punctuation mark and Chinese character as a separate token."""

    def find_token_boundaries(data: np.ndarray) -> np.ndarray:
        space_mask = is_space(data)
        return ~space_mask[:-1] & (
            space_mask[1:]
            | _PUNCTUATION_BYTES[data[:-1]]
            | _TOKEN_START_BYTES[data[1:]]
        )

    return _trim_segments(segment(texts, find_token_boundaries))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(words))


def get_frequent_tokens(docs_df: DataFrame, max_tokens: int) -> list[str]:
    """Return up to ``max_tokens`` top tokens, most frequent first. Tied tokens are included or excluded together."""

    def count_batch_tokens(batch: pa.RecordBatch) -> tuple:
        tokens = split_tokens(batch["text"])
        return tokens.distinct, np.bincount(tokens.ids, minlength=len(tokens.distinct))

    counts_df = map_text_batches(
        docs_df.select("text"), count_batch_tokens, "token STRING, uses BIGINT"
    )
    totals_df = (
        counts_df.filter(length("token").between(1, MAX_WORD_LENGTH))
        .groupBy("token")
        .agg(F.sum("uses").alias("uses"))
    )
    totals_df = store(totals_df)
    top_tokens = totals_df.filter(
        col("uses") >= find_frequency_cutoff(totals_df, max_tokens)
    ).toArrow()
    return top_tokens.sort_by([("uses", "descending"), ("token", "ascending")])[
        "token"
    ].to_pylist()


class SegmentCache:
    """Memoise ``compute`` per segment, clearing the cache once its keys exceed ``max_chars`` characters in total."""

    def __init__(
        self, compute: Callable[[list[str]], Iterable], max_chars: int = 2**22
    ) -> None:
        self._compute, self._limit = compute, max_chars
        self._known, self._held = {}, 0

    def __call__(self, segments: pa.Array) -> Sequence:
        if self._held > self._limit:
            self._known, self._held = {}, 0
        cache = self._known
        keys = segments.to_numpy(zero_copy_only=False).tolist()
        missing_keys = [key for key in keys if key not in cache]
        cache.update(zip(missing_keys, self._compute(missing_keys)))
        self._held += sum(map(len, missing_keys))
        return [cache[key] for key in keys]


def _find_whitespace_starts(data: np.ndarray) -> np.ndarray:
    space_mask = is_space(data)
    return ~space_mask[:-1] & space_mask[1:]


def _trim_segments(segments: Segments) -> Segments:
    words = pc.ascii_ltrim_whitespace(segments.distinct)
    is_non_empty = (pc.binary_length(words).to_numpy() > 0)[segments.ids]
    return Segments(
        words,
        segments.ids[is_non_empty],
        sizes_to_offsets(is_non_empty)[segments.offsets],
    )
