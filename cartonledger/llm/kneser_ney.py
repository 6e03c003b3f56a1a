"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), stored as a DataFrame.

Each n-gram is identified by a 64-bit key derived from its token hashes, so no vocabulary is needed. Its probability and
back-off are collapsed into a single weight (Heafield et al., 2012). The log-probability of a text is then the
unknown-token log-probability times the token count, plus the weights of all known n-grams of every length in the text.
Scoring reduces to a join on the n-gram key and a sum per document.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    least,
    lit,
    ln,
    posexplode_outer,
    rint,
    shiftleft,
    shiftrightunsigned,
    when,
    zeroifnull,
)

from cartonledger.llm.tasks import (
    lean_settings,
    find_frequency_cutoff,
    map_text_batches,
    sum_runs,
    find_runs,
    store,
    to_list_array,
)
from cartonledger.llm.words import hash_words, split_tokens
from cartonledger.runtime import make_unique_path
from cartonledger.storage import scratch_folder

# Tokens never contain spaces, so these sentinel strings cannot match a real token.
START, END = hash_words(pa.array(["text start", "text end"])).view(np.int64).tolist()
# Each additional token can reduce the entropy of the 64-bit key by one bit.
MAX_ORDER = 8
# The unknown-token probability is divided among this many words; otherwise gibberish would get a low perplexity.
UNKNOWN_VOCAB_SIZE = 10**7
# Used when the counts are too sparse to estimate discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Weights are stored as fixed-point integers so that sums do not depend on summation order.
UNITS_PER_NAT = 2**20
# N-grams are sharded by the low bits of their keys and joined shard by shard, so that only one shard's shuffle files
# are on disk at a time.
_NUM_SHARDS = 2**2


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram language model.

    ``weights`` has one row per n-gram: its key (``gram``), its ``weight`` and its training frequency (``uses``).
    ``unknown`` is the log-probability of an out-of-vocabulary token, in the same units as the weights.
    """

    order: int
    unknown: int
    weights: DataFrame


def train_language_model(docs: DataFrame, order: int = 2) -> LanguageModel:
    """Train the model on all n-grams in the ``text`` column, without pruning any tokens or n-grams.

    The highest order uses raw counts, and lower orders use continuation counts (the number of distinct preceding
    tokens). Each order has three discounts. Empty input produces a uniform model.
    """
    if not 0 < order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}, unlike {order}")
    token_cols = [f"back{lag}" for lag in range(order)]

    def count_ngrams(batch: pa.RecordBatch) -> tuple:
        tokens, _ = _encode_texts(batch["text"], order)
        tokens = tokens[:, np.lexsort(tokens)]
        _, run_offsets = find_runs(_compute_ngram_keys(tokens)[:, -1])
        return *(row[run_offsets[:-1]] for row in tokens), np.diff(run_offsets)

    total_uses = F.sum("uses").alias("uses")
    schema = ", ".join(f"{name} BIGINT" for name in (*token_cols, "uses"))
    highest_order_counts = (
        map_text_batches(docs.select("text"), count_ngrams, schema)
        .groupBy(*token_cols)
        .agg(total_uses)
    )
    spark = docs.sparkSession
    with scratch_folder(spark, "ngram-counts") as scratch_dir:
        counts = {
            order: _write_ngram_table(
                [highest_order_counts], token_cols[::-1], f"{scratch_dir}/{order}"
            ).withColumn("count", col("uses"))
        }
        for length in range(order - 1, 0, -1):
            suffix_counts = (
                counts[length + 1]
                .groupBy(*token_cols[:length])
                .agg(total_uses, F.count("*").alias("count"))
            )
            counts[length] = _write_ngram_table(
                [suffix_counts], token_cols[:length][::-1], f"{scratch_dir}/{length}"
            )
        if counts[1].isEmpty():
            counts[1] = spark.range(1, numPartitions=1).selectExpr(
                f"{END}L AS back0", "0L AS uses", "0L AS count"
            )
        unknown_log_prob, weights = _compute_weights(counts, token_cols)
        shards = [weights.where(_is_in_shard(shard)) for shard in range(_NUM_SHARDS)]
        return LanguageModel(
            order,
            unknown_log_prob,
            _write_ngram_table(
                shards, ["gram"], make_unique_path(spark, "language-model")
            ),
        )


def compute_perplexities(
    docs: DataFrame, model: LanguageModel, local_ngrams: int = 2**20
) -> DataFrame:
    """Return ``n_tokens`` and the full-text ``perplexity`` for each ``doc_id``. Perplexity is null without tokens.

    Up to ``local_ngrams`` of the most frequent tokens and n-grams are shipped to the executors for a map-side lookup.
    This resolves most of each text, including the hot keys, before the shuffle. The remaining n-grams are joined to
    their model shard. ``docs`` is scanned once per shard.
    """
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    is_local = col("uses") >= find_frequency_cutoff(model.weights, local_ngrams)
    shard_totals = [
        store(_sum_shard_weights(docs, model, shard, is_local))
        for shard in range(_NUM_SHARDS)
    ]
    mean_log_prob = f"(total / predicted + {model.unknown}) / {UNITS_PER_NAT}"
    return (
        reduce(DataFrame.union, shard_totals)
        .groupBy("doc_id")
        .agg(
            F.sum("total").alias("total"),
            F.max("predicted").alias("predicted"),
            F.max("ends").alias("ends"),
        )
        .selectExpr(
            "doc_id",
            "(predicted - ends) DIV ends AS n_tokens",
            f"IF(predicted > ends, exp(-{mean_log_prob}), NULL) AS perplexity",
        )
    )


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3 or more from the number of n-grams with counts 1 to 4."""
    if not (n1 and n2 and n3):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _encode_texts(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of token hashes, with row ``i`` lagged by ``i`` positions, and the token offsets of each text.

    Each text is left-padded with start tokens and terminated by one end token.
    """
    words = split_tokens(texts)
    offsets = words.offsets + np.arange(len(words.offsets))
    tokens = np.empty((order, offsets[-1]), np.int64)
    tokens[0] = np.insert(
        hash_words(words.distinct).view(np.int64)[words.ids], words.offsets[1:], END
    )
    for lag in range(1, order):
        tokens[lag, 1:] = tokens[lag - 1, :-1]
        tokens[lag, offsets[:-1]] = START
    return tokens, offsets


def _compute_ngram_keys(tokens: np.ndarray) -> np.ndarray:
    """Return one row per token with the keys of the n-grams ending at that token, from shortest to longest."""
    hashes = tokens.view(np.uint64)
    keys = [hashes[0]]
    for lag in range(1, len(hashes)):
        keys.append(keys[-1] ^ (hashes[lag] << lag | hashes[lag] >> 64 - lag))
    return np.column_stack(keys).view(np.int64)


def _key(token_cols: Sequence[str]) -> Column:
    """Build the same key as :func:`_compute_ngram_keys`: the XOR of the token hashes, each rotated left by its lag."""
    key = col(token_cols[0])
    for lag, col_name in enumerate(token_cols[1:], 1):
        key = key.bitwiseXOR(
            shiftleft(col_name, lag).bitwiseOR(shiftrightunsigned(col_name, 64 - lag))
        )
    return key


def _is_in_shard(shard: int) -> Column:
    return col("gram").bitwiseAND(_NUM_SHARDS - 1) == shard


def _sum_shard_weights(
    docs: DataFrame, model: LanguageModel, shard: int, is_local: Column
) -> DataFrame:
    """Sum one shard's n-gram weights (``total``) and count ``predicted`` and end tokens (``ends``) per ``doc_id``."""
    order = model.order
    shard_weights = model.weights.where(_is_in_shard(shard))
    local_table = shard_weights.where(is_local).select("gram", "weight").toArrow()
    local_index = pd.Index(local_table["gram"].to_numpy())
    local_weights = np.append(local_table["weight"].to_numpy(), np.int32(0))

    def lookup_local_weights(batch: pa.RecordBatch) -> tuple:
        tokens, offsets = _encode_texts(batch["text"], order)
        ngrams = _compute_ngram_keys(tokens).ravel()
        shard_indices = np.flatnonzero(ngrams & (_NUM_SHARDS - 1) == shard)
        ngrams = ngrams[shard_indices]
        ngram_offsets = np.searchsorted(shard_indices, offsets * order)
        positions = local_index.get_indexer(ngrams)
        unmatched_indices = np.flatnonzero(positions < 0)
        unmatched_ngrams = to_list_array(
            ngrams[unmatched_indices], np.searchsorted(unmatched_indices, ngram_offsets)
        )
        return (
            batch["doc_id"],
            np.diff(offsets),
            sum_runs(local_weights[positions], ngram_offsets),
            unmatched_ngrams,
        )

    partial_scores = map_text_batches(
        docs,
        lookup_local_weights,
        "doc_id BIGINT, predicted BIGINT, settled BIGINT, others ARRAY<BIGINT>",
    )
    # Keep each text's map-side totals on its first exploded row only, so they are counted once.
    exploded = partial_scores.select(
        "doc_id",
        "predicted",
        "settled",
        posexplode_outer("others").alias("place", "gram"),
    )
    exploded = exploded.selectExpr(
        "doc_id", "gram", "IF(place > 0, NULL, struct(predicted, settled)) AS text"
    )
    return (
        exploded.join(
            shard_weights.where(~is_local).select("gram", "weight"), "gram", "left"
        )
        .where("weight IS NOT NULL OR text IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.sum(zeroifnull("text.settled") + zeroifnull("weight")).alias("total"),
            F.sum("text.predicted").alias("predicted"),
            F.count("text").alias("ends"),
        )
    )


def _compute_weights(
    counts: dict[int, DataFrame], token_cols: list[str]
) -> tuple[int, DataFrame]:
    """Return the unknown-token log-probability and the n-gram weights.

    An n-gram's weight is its log-probability gain over backing off, plus the log back-off it applies as the context of
    the next token. A unigram's gain is relative to the unknown token.
    """
    ngrams = counts[1].withColumn("discount", _discount(counts[1]))
    vocab_size, total_count, total_discount = ngrams.agg(
        F.count("*"), F.sum("count"), F.sum("discount")
    ).first()
    unseen_prob = (total_discount / total_count if total_count else 1) / (
        vocab_size + 1
    )
    unknown_log_prob = round(log(unseen_prob / UNKNOWN_VOCAB_SIZE) * UNITS_PER_NAT)
    ngrams = ngrams.withColumn(
        "p", expr("count - discount") / max(total_count, 1) + unseen_prob
    )
    gain = ln("p") - unknown_log_prob / UNITS_PER_NAT
    terms = [
        ngrams.select(_key(token_cols[:1]).alias("gram"), gain.alias("weight"), "uses")
    ]

    for length in range(2, len(token_cols) + 1):
        context_cols = token_cols[1:length]
        suffix_cols = token_cols[: length - 1]
        lower_order_probs = ngrams.select(*suffix_cols, col("p").alias("lower"))
        ngrams = counts[length].withColumn("discount", _discount(counts[length]))
        contexts = ngrams.groupBy(*context_cols).agg(
            F.sum("count").alias("total"), expr("sum(discount) / sum(count) AS backoff")
        )
        contexts = store(contexts)
        # A context of only start tokens is not an n-gram. Its back-off applies once per text, so add it to the end token.
        backoff_key = when(col(context_cols[0]) == START, END).otherwise(
            _key(context_cols)
        )
        terms.append(
            contexts.select(
                backoff_key.alias("gram"),
                expr("ln(backoff) AS weight"),
                expr("0L AS uses"),
            )
        )
        ngrams = ngrams.join(contexts, context_cols).join(
            store(lower_order_probs) if length > 2 else lower_order_probs, suffix_cols
        )
        ngrams = ngrams.withColumn(
            "p", expr("(count - discount) / total + backoff * lower")
        )
        gain = expr("ln(p / backoff / lower)")
        terms.append(
            ngrams.select(
                _key(token_cols[:length]).alias("gram"), gain.alias("weight"), "uses"
            )
        )

    *lower_order_terms, weights = terms
    if lower_order_terms:
        lower_order_weights = (
            reduce(DataFrame.union, lower_order_terms)
            .groupBy("gram")
            .agg(F.sum("weight"), F.sum("uses"))
        )
        weights = weights.union(lower_order_weights)
    return unknown_log_prob, weights.withColumn(
        "weight", rint(col("weight") * UNITS_PER_NAT).cast("int")
    )


def _discount(counts: DataFrame) -> Column:
    discounts = estimate_discounts(
        *counts.select(
            *(count_if(col("count") == count) for count in (1, 2, 3, 4))
        ).first()
    )
    return lit([0.0, *discounts])[least("count", lit(3)).cast("int")]


def _write_ngram_table(
    shards: Sequence[DataFrame], sort_cols: Sequence[str], path: str
) -> DataFrame:
    """Write n-grams to Parquet shard by shard and read them back. Sorting and delta encoding reduce the file size."""
    spark = shards[0].sparkSession
    options = {"compression": "zstd", "parquet.writer.version": "v2"}
    with lean_settings(spark):
        for shard in shards:
            shard.sortWithinPartitions(*sort_cols).write.options(**options).parquet(
                path, mode="append"
            )
    return spark.read.schema(shards[0].schema).parquet(path)
