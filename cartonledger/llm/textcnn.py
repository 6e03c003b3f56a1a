"""A NumPy convolutional text classifier (Kim, 2014) over hashed word embeddings.

Each word vector is the sum of the embeddings of the word's hash and of its byte-prefix hashes, so unseen forms of a
known stem are recognised. Filters of several widths are convolved over the vectors and max-pooled, and a logistic
output layer produces a probability. A predictive phrase therefore has the same effect regardless of text length.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartonledger.llm.words import get_byte_buffers, hash_words, split_tokens

BUCKET_BITS = 20
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
PREFIX_BYTES = (4, 5, 6, 7, 8)

# Smaller training sets are repeated until an epoch has at least this many steps.
_EXAMPLES_PER_EPOCH = 1_000
# Buckets found in at least _COMMON training texts are initialised with Gaussian noise of scale _NOISE, so that the
# filters can distinguish their words.
_COMMON, _NOISE = 20, 0.01
_ATTRIBUTION_ITERATIONS = 10
_HALF_SATURATION = 0.2

_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
# All filters are padded to the maximum kernel width; this mask zeroes the weights beyond each filter's own width.
_KERNEL_MASK = (
    np.arange(_MAX_KERNEL_WIDTH * EMBEDDING_DIM)
    < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None] * EMBEDDING_DIM
)
_WINDOWS_PER_BATCH = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedText(NamedTuple):
    """``buckets`` holds one row of embedding indices per distinct word; ``words`` indexes those rows in text order."""

    buckets: np.ndarray
    words: np.ndarray


def encode_texts(texts: pa.Array) -> list[EncodedText]:
    """Hash each text's words into embedding buckets, after lowercasing and stripping punctuation."""
    tokens = split_tokens(texts)
    words = pc.utf8_lower(tokens.distinct)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(words))
    stripped = pc.replace_substring_regex(
        words.filter(has_non_alnum), r"[^\pL\pM\pN\p{So}]", ""
    )
    words = pc.replace_with_mask(words, has_non_alnum, stripped)
    data, offsets = get_byte_buffers(words)
    data = np.append(data, np.zeros(max(PREFIX_BYTES), np.uint8))
    lengths = np.diff(offsets)

    hashes = [hash_words(words)]
    prefix_hash = np.ones(len(words), np.uint64)
    for pos in range(max(PREFIX_BYTES)):
        prefix_hash = (
            prefix_hash ^ prefix_hash >> 29 ^ data[offsets[:-1] + pos] * (pos < lengths)
        ) * _HASH_MULTIPLIER
        if pos + 1 in PREFIX_BYTES:
            hashes.append(prefix_hash)
    buckets = (np.stack(hashes, axis=1) >> 64 - BUCKET_BITS).astype(np.int32)
    ids_per_text = (tokens.ids[start:end] for start, end in pairwise(tokens.offsets))
    return [
        EncodedText(buckets, token_ids[lengths[token_ids] > 0])
        for token_ids in ids_per_text
    ]


@dataclass
class TextCnn:
    """Network weights, with methods for inference and training."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    bias: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability for each text."""
        texts = encode_texts(texts)
        vectors = self._embed(texts[0].buckets) if texts else None
        return np.array(
            [self._forward(vectors, text.words)[0] for text in texts], np.float64
        )

    def learn(self, text: EncodedText, label: bool, rate: float) -> None:
        """Take one SGD step on the log loss. Only the windows selected by max pooling receive a gradient."""
        vectors = self._embed(text.buckets)
        probability, hidden, pooled_word_ids = self._forward(vectors, text.words)
        logit_grad = rate * (probability - label)
        pooled_grad = logit_grad * self.output * (1 - hidden**2)
        embedding_grad = (pooled_grad[:, None] * self.filters).reshape(
            -1, 1, EMBEDDING_DIM
        )
        is_word = pooled_word_ids.ravel() >= 0
        self.bias -= logit_grad
        self.output -= logit_grad * hidden
        self.filter_biases -= pooled_grad
        self.filters -= (
            pooled_grad[:, None]
            * vectors[pooled_word_ids].reshape(self.filters.shape)
            * _KERNEL_MASK
        )
        np.subtract.at(
            self.embeddings,
            text.buckets[pooled_word_ids.ravel()[is_word]],
            embedding_grad[is_word],
        )

    def _embed(self, buckets: np.ndarray) -> np.ndarray:
        """Return one vector per word, plus a trailing zero vector used to pad both ends of a text."""
        vectors = np.zeros((len(buckets) + 1, EMBEDDING_DIM), np.float32)
        for bucket_ids in buckets.T:
            vectors[:-1] += self.embeddings.take(bucket_ids, axis=0)
        return vectors

    def _forward(
        self, vectors: np.ndarray, word_ids: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        padded = np.concatenate(
            [[-1] * _MAX_KERNEL_WIDTH, word_ids, [-1] * (_MAX_KERNEL_WIDTH - 1)]
        )
        n_windows = len(word_ids) + _MAX_KERNEL_WIDTH
        filter_ids = np.arange(len(self.filters))
        kernel_offsets = np.arange(_MAX_KERNEL_WIDTH)
        pooled = np.zeros(len(filter_ids), np.float32)
        best_starts = np.zeros(len(filter_ids), np.int64)
        for batch_start in range(0, n_windows, _WINDOWS_PER_BATCH):
            windows = padded[
                np.arange(
                    batch_start, min(batch_start + _WINDOWS_PER_BATCH, n_windows)
                )[:, None]
                + kernel_offsets
            ]
            feature_maps = (
                self.filters @ vectors.take(windows, axis=0).reshape(len(windows), -1).T
            )
            max_indices = feature_maps.argmax(axis=1)
            best_starts = np.where(
                feature_maps[filter_ids, max_indices] > pooled,
                batch_start + max_indices,
                best_starts,
            )
            pooled = np.maximum(pooled, feature_maps[filter_ids, max_indices])
        hidden = np.tanh(pooled + self.filter_biases)
        logit = float(hidden @ self.output) + self.bias
        return (
            0.5 + 0.5 * float(np.tanh(logit / 2)),
            hidden,
            padded[best_starts[:, None] + kernel_offsets],
        )


def fit(
    texts: list[EncodedText],
    labels: np.ndarray,
    epochs: int = 5,
    rate: float = 0.05,
    seed: int = 0,
) -> TextCnn:
    """Train with stochastic gradient descent, decaying the learning rate linearly from ``rate`` to zero.

    Max pooling only propagates gradients to the words with the highest activations, so random initialisation would
    mostly memorise rare words. The first embedding dimension is therefore initialised from count-based evidence
    (Li et al., 2017). If there are no positive examples, every text scores 0.
    """
    rng = np.random.default_rng(seed)
    texts = [compact(text) for text in texts]
    filters = rng.normal(0, 0.1, _KERNEL_MASK.shape).astype(np.float32)
    filters[:, ::EMBEDDING_DIM] += rng.uniform(0.5, 1.5, (len(filters), 1))
    model = TextCnn(
        np.zeros((2**BUCKET_BITS, EMBEDDING_DIM), np.float32),
        filters * _KERNEL_MASK,
        rng.uniform(-2, 0, len(filters)).astype(np.float32),
        np.full(len(filters), 0.1, np.float32),
        0.0 if labels.any() else -np.inf,
    )
    if labels.any():
        counts = np.zeros((2, 2**BUCKET_BITS))
        for text, label in zip(texts, labels):
            counts[int(label), text.buckets] += 1
        is_common = counts.sum(axis=0) >= _COMMON
        model.embeddings[is_common] = rng.normal(
            0, _NOISE, (is_common.sum(), EMBEDDING_DIM)
        )
        model.embeddings[:, 0] = _compute_bucket_evidence(texts, labels, counts)
        n_passes = epochs * ceil(_EXAMPLES_PER_EPOCH / len(texts))
        order = np.concatenate(
            [rng.permutation(len(texts)) for _ in range(n_passes)]
        ).tolist()
        for step, index in enumerate(order):
            model.learn(
                texts[index], bool(labels[index]), rate * (1 - step / len(order))
            )
    return model


def compact(text: EncodedText) -> EncodedText:
    """Drop the bucket rows that the text does not use. If all are used, return the text without copying."""
    used_rows, word_ids = np.unique(text.words, return_inverse=True)
    return (
        text
        if len(used_rows) == len(text.buckets)
        else EncodedText(text.buckets[used_rows], word_ids.astype(np.int32))
    )


def _compute_bucket_evidence(
    texts: list[EncodedText], labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Score each bucket by its lift in positive rate, discounted if other buckets already explain those positives.

    In each iteration, every positive text distributes one unit of credit across its buckets in proportion to their
    evidence. The credit of a rare word that merely co-occurs with a predictive one quickly decays to zero.
    """
    positive_buckets = [
        np.unique(text.buckets) for text, label in zip(texts, labels) if label
    ]
    buckets = np.concatenate(positive_buckets)
    text_ids = np.repeat(
        np.arange(len(positive_buckets)), list(map(len, positive_buckets))
    )
    lift = np.maximum(counts[1] / (counts.sum(axis=0) + 1) - labels.mean(), 0) ** 2
    credit = counts[1]
    for _ in range(_ATTRIBUTION_ITERATIONS):
        weights = (lift * credit / (credit + _HALF_SATURATION))[buckets] + 1e-12
        credit = np.bincount(
            buckets, weights / np.bincount(text_ids, weights)[text_ids], len(lift)
        )
    return lift * credit / (credit + _HALF_SATURATION)
