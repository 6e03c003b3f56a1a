"""Detect exact and near-duplicate benchmark items in documents, using only built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    min_by,
    posexplode,
    regexp_extract_all,
    struct,
    upper,
    xxhash64,
    zeroifnull,
)

from cartonledger.llm.simhash import (
    FINGERPRINT_BITS,
    build_block_keys,
    compute_window_fingerprints,
)
from cartonledger.llm.tasks import store
from cartonledger.runtime import spread
from cartonledger.scaling.joins import broadcast_if_small

# Matches a single Chinese character, or a run of other letters, marks and digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^一-鿿]]+|[一-鿿]"
# Weight of a shingle that occurs in at most one item. For a shingle in n items, it is divided by 1 + log2(n).
MAX_SHINGLE_WEIGHT = 12

_CROWD_WORDS = 20
_PASSAGE_WORDS = 256
_PASSAGE_KEY = ("content", "first")


@dataclass(frozen=True)
class LeakSettings:
    """Criteria for matching a document window to a benchmark item.

    Attributes:
        min_similarity: Minimum weighted Jaccard similarity between the two shingle sets.
        shingle_words: Number of words per shingle. Shorter items are not evidence of a leak and are skipped.
        radius: Maximum Hamming distance between fingerprints. The default allows any, so only similarity applies.
        blocks: Number of fingerprint blocks to index when the radius is reduced. Affects performance, not results.
    """

    min_similarity: float = 0.6
    shingle_words: int = 3
    radius: int = FINGERPRINT_BITS
    blocks: int = 5


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per document and benchmark item found in it, with the best-matching window.

    Matching ignores case and punctuation. Each item is compared with a sliding window of the same word count over the
    full text; a shorter text is a single window. Windows that share enough shingles with the item to reach the
    threshold are verified by exact weighted similarity. With a reduced radius, the candidates are instead the windows
    whose SimHash is within that radius of the item's, found by multi-index hashing. A span of text is pruned only if
    it contains too few benchmark shingles for any of its windows to match.

    Null and empty texts never match, on either side. Items with identical words are deduplicated, keeping the smallest
    ``item_id``. Similarity ties go to the earliest window. Each row is evaluated on its own text, so duplicate rows and
    null ``doc_id`` values are preserved. Empty input returns no rows, and extra columns are ignored.

    Returns:
        ``doc_id``, ``item_id``, the zero-based ``start_word``, the Hamming ``distance`` and the ``similarity``.
    """
    leaks = broadcast_if_small(_compute_leaks(docs, benchmark, settings))
    return docs.select("doc_id", _content_hash()).join(leaks, "content").drop("content")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add contamination columns to ``docs``, with the same matching and edge-case handling as :func:`find_leaks`.

    Returns:
        ``docs`` with ``contaminated``, ``n_items``, and the ``item_id`` and ``similarity`` of the closest item (ties go
        to the smallest id; null if nothing matches). Existing columns with these names are overwritten.
    """
    leak_summary = (
        _compute_leaks(docs, benchmark, settings)
        .groupBy("content")
        .agg(
            count("*").alias("n_items"),
            F.max("similarity").alias("similarity"),
            min_by("item_id", struct(-col("similarity"), "item_id")).alias("item_id"),
        )
    )
    leak_summary = broadcast_if_small(store(leak_summary))
    joined = docs.select(struct("*").alias("row"), _content_hash()).join(
        leak_summary, "content", "left"
    )
    flagged_row = (
        col("row")
        .withField("contaminated", col("n_items").isNotNull())
        .withField("n_items", zeroifnull("n_items"))
        .withField("item_id", col("item_id"))
        .withField("similarity", col("similarity"))
    )
    return joined.select(flagged_row.alias("row")).select("row.*")


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> DataFrame:
    shingle_words = settings.shingle_words
    items = (
        benchmark.groupBy(_extract_words())
        .agg(F.min("item_id").alias("item_id"))
        .filter(F.size("words") >= shingle_words)
    )
    items = store(
        items.withColumns({"item": xxhash64("words"), "size": F.size("words")})
    )
    item_shingles = store(
        _explode_shingles(items, shingle_words, "item", "size").drop("place").distinct()
    )
    weight = ceil(MAX_SHINGLE_WEIGHT / (1 + log2(count("*")))).alias("weight")
    shingle_weights = broadcast_if_small(
        store(item_shingles.groupBy("shingle").agg(weight))
    )
    item_weights = (
        item_shingles.join(shingle_weights, "shingle")
        .groupBy("item")
        .agg(F.sum("weight").alias("item_weight"))
    )
    item_weights = broadcast_if_small(
        store(item_weights.join(items.select("item", "item_id"), "item"))
    )

    passages = store(
        _find_candidate_passages(
            docs.select(_content_hash(), "text"),
            item_shingles.join(item_weights, "item"),
            settings,
        )
    )
    if settings.radius < FINGERPRINT_BITS:
        candidates = _find_simhash_candidates(passages, items, settings)
    else:
        weighted_shingles = store(
            item_shingles.join(shingle_weights, "shingle")
            .join(item_weights, "item")
            .drop("item_id")
        )
        candidates = _with_hamming_distances(
            _find_overlap_candidates(passages, weighted_shingles, settings),
            passages,
            items,
        )
    windows = candidates.join(passages.drop("sizes"), list(_PASSAGE_KEY)).selectExpr(
        "content",
        "item",
        "first + start AS start_word",
        "distance",
        "slice(words, start + 1, size) AS words",
    )
    window_key = ("content", "item", "start_word", "distance")
    matches = (
        _explode_shingles(
            spread(windows, "content", "item"), shingle_words, *window_key
        )
        .drop("place")
        .distinct()
        .join(shingle_weights, "shingle", "left")
        .join(broadcast_if_small(item_shingles), ["item", "shingle"], "left")
        .groupBy(*window_key)
        .agg(
            expr(f"sum(coalesce(weight, {MAX_SHINGLE_WEIGHT})) AS own"),
            expr("sum(IF(size > 0, weight, 0)) AS shared"),
        )
        .join(item_weights, "item")
        .withColumn("similarity", expr("shared / (own + item_weight - shared)"))
        .filter(col("similarity") >= settings.min_similarity)
    )
    best_match = min_by(
        struct("start_word", "distance", "similarity"),
        struct(-col("similarity"), "start_word"),
    )
    leaks = matches.groupBy("content", "item", "item_id").agg(best_match.alias("best"))
    return store(leaks.select("content", "item_id", "best.*"))


def _find_candidate_passages(
    texts: DataFrame, item_shingles: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Return passages covering every possible match: their ``words``, offset ``first`` and candidate item ``sizes``.

    A matching window contains at least ``min_similarity`` of its item's weight, which gives a lower bound on the
    number of shared shingles. By the pigeonhole principle, some span of ``_CROWD_WORDS`` words in the window contains
    at least a proportional share of them. Passages are extracted around these dense spans; duplicate texts are
    searched only once.
    """
    shingle_words = settings.shingle_words
    # Safe to collect: with n words in total, there are fewer than √(2n) distinct item sizes.
    item_sizes = lit(
        sorted(size for (size,) in item_shingles.select("size").distinct().collect())
    ).cast("array<int>")
    min_overlap = (
        floor(col("item_weight") * settings.min_similarity) / MAX_SHINGLE_WEIGHT
    )
    shingle_stats = item_shingles.groupBy("shingle").agg(
        F.min(
            ceil(min_overlap / ceil((col("size") - shingle_words + 1) / _CROWD_WORDS))
        ).alias("needed"),
        F.min("size").alias("shortest"),
        F.max("size").alias("longest"),
    )
    lookahead_window = (
        Window.partitionBy("content").orderBy("place").rangeBetween(0, _CROWD_WORDS - 1)
    )
    passage_bounds = (
        _explode_shingles(
            texts.select("content", _extract_words()), shingle_words, "content"
        )
        .join(broadcast_if_small(store(shingle_stats)), "shingle")
        .drop("shingle")
        .distinct()
        .withColumn("crowd", count("*").over(lookahead_window))
        .filter("crowd >= needed")
        .groupBy("content", expr(f"place DIV {_PASSAGE_WORDS}"))
        .agg(
            expr(f"greatest(min(place + {shingle_words} - longest), 0) AS first"),
            expr("max(place + longest) AS last"),
            F.min("shortest").alias("shortest"),
            F.max("longest").alias("longest"),
        )
        .groupBy(*_PASSAGE_KEY)
        .agg(
            F.max("last").alias("last"),
            F.min("shortest").alias("shortest"),
            F.max("longest").alias("longest"),
        )
    )
    candidate_sizes = F.filter(
        item_sizes, lambda size: size.between(col("shortest"), col("longest"))
    )
    words = F.slice(_extract_words(), col("first") + 1, col("last") - col("first"))
    passages = texts.join(broadcast_if_small(store(passage_bounds)), "content")
    return passages.select(
        *_PASSAGE_KEY, words.alias("words"), candidate_sizes.alias("sizes")
    ).distinct()


def _find_overlap_candidates(
    passages: DataFrame, item_shingles: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Return (window, item) pairs where the window may contain at least ``min_similarity`` of the item's weight.

    No other pair can reach the threshold. Prefix filtering excludes each item's most frequent shingles from the lookup
    as long as their combined weight is too low to match, so a shared template does not join a passage to every item
    that uses it.
    """
    shingle_words = settings.shingle_words

    def meets_threshold(weight: Column) -> Column:
        return weight / col("item_weight") >= settings.min_similarity

    by_weight = Window.partitionBy("item").orderBy("weight", "shingle")
    prefixes = item_shingles.withColumn(
        "so_far", F.sum("weight").over(by_weight)
    ).filter(meets_threshold(col("so_far")))
    prefixes = broadcast_if_small(store(prefixes.select("shingle", "item")))
    pairs = (
        _explode_shingles(passages, shingle_words, *_PASSAGE_KEY)
        .join(prefixes, "shingle")
        .select(*_PASSAGE_KEY, "item")
        .distinct()
    )
    pairs = pairs.join(passages, list(_PASSAGE_KEY)).withColumn("n", F.size("words"))
    in_window = f"hit.place BETWEEN start AND start + size - {shingle_words}"
    return (
        _explode_shingles(pairs, shingle_words, *_PASSAGE_KEY, "item", "n")
        .join(broadcast_if_small(item_shingles), ["item", "shingle"])
        .groupBy(*_PASSAGE_KEY, "n", "item", "size", "item_weight")
        .agg(
            F.sum("weight").alias("held"),
            collect_list(struct("place", "weight")).alias("hits"),
        )
        .filter(meets_threshold(col("held")))
        .withColumn("start", expr("explode(sequence(0, greatest(n - size, 0)))"))
        .filter(
            meets_threshold(
                expr(
                    f"aggregate(hits, 0L, (total, hit) -> total + IF({in_window}, hit.weight, 0))"
                )
            )
        )
        .select(*_PASSAGE_KEY, "start", "size", "item")
    )


def _with_hamming_distances(
    windows: DataFrame, passages: DataFrame, items: DataFrame
) -> DataFrame:
    """Add the Hamming ``distance`` between each window's fingerprint and its item's fingerprint."""
    item_fingerprints = compute_window_fingerprints(
        items.withColumn("sizes", array("size")), "item"
    )
    return (
        compute_window_fingerprints(spread(passages, *_PASSAGE_KEY), *_PASSAGE_KEY)
        .join(store(windows), [*_PASSAGE_KEY, "start", "size"])
        .join(
            broadcast_if_small(
                store(item_fingerprints.selectExpr("item", "fingerprint AS wanted"))
            ),
            "item",
        )
        .selectExpr(
            *_PASSAGE_KEY,
            "start",
            "size",
            "item",
            "bit_count(fingerprint ^ wanted) AS distance",
        )
    )


def _find_simhash_candidates(
    passages: DataFrame, items: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Return (window, item) pairs of the same size whose fingerprints are within the Hamming radius."""
    fingerprint = col("fingerprint")
    item_index = compute_window_fingerprints(
        items.withColumn("sizes", array("size")), "item"
    ).select(
        "item",
        "size",
        fingerprint.alias("wanted"),
        explode(build_block_keys(fingerprint, settings.blocks, settings.radius)).alias(
            "key"
        ),
    )
    return (
        compute_window_fingerprints(spread(passages, *_PASSAGE_KEY), *_PASSAGE_KEY)
        .withColumn("key", explode(build_block_keys(fingerprint, settings.blocks)))
        .join(broadcast_if_small(store(item_index)), ["size", "key"])
        .selectExpr(
            *_PASSAGE_KEY,
            "start",
            "size",
            "item",
            "bit_count(fingerprint ^ wanted) AS distance",
        )
        .filter(col("distance") <= settings.radius)
        .distinct()
    )


def _explode_shingles(df: DataFrame, shingle_words: int, *keep_cols: str) -> DataFrame:
    """Explode ``words`` into one row per shingle, with ``keep_cols``, the shingle's offset (``place``) and its hash."""
    n_shingles = greatest(F.size("words") - shingle_words + 1, lit(0))
    ngrams = arrays_zip(
        *(
            F.slice("words", i + 1, n_shingles).alias(f"word{i}")
            for i in range(shingle_words)
        )
    )
    exploded = df.select(*keep_cols, posexplode(ngrams).alias("place", "run"))
    return exploded.select(*keep_cols, "place", xxhash64("run").alias("shingle"))


def _extract_words() -> Column:
    # Uppercasing folds more case variants than lowercasing: "ß" and "SS" compare equal.
    return regexp_extract_all(upper("text"), lit(WORD_PATTERN), 0).alias("words")


def _content_hash() -> Column:
    return array(xxhash64("text"), xxhash64(lit(1), "text")).alias("content")
