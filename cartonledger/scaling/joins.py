"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr

from cartonledger.runtime import materialize

BROADCAST_THRESHOLD_BYTES = 64 * 2**20
_BYTES_PER_FIELD = 16

# Maximum size of an entry eligible for partial broadcast when the full lookup is too large to broadcast.
_SMALL_ENTRY_BYTES = 256

# Size of one 64-bit Bloom filter word when stored as a row of a broadcast table.
_BYTES_PER_WORD = 64


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join whose hot keys adaptive query execution (AQE) can split across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A side that was just
    aggregated by ``keys`` would reuse its partitioning and pin every hot key to one task. Adding a redundant
    join key prevents that. Spark still broadcasts a side that turns out to be small.
    """
    key_hash = F.hash(col(keys[-1]).cast("string"))
    return (
        left.withColumn("_tag", key_hash)
        .join(right.withColumn("_tag", key_hash), [*keys, "_tag"], how)
        .drop("_tag")
    )


def broadcast_if_small(
    frame: DataFrame, budget: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``frame`` fits in ``budget`` bytes; otherwise leave it for a shuffle join.

    Estimating the size runs an action, so ``frame`` should be materialized or cheap. Array columns must be numeric.
    """
    return broadcast(frame) if _fits(frame, budget) else frame


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    uses: str | None = None,
    budget: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Left-join ``facts`` to a materialized lookup with one row per key, shuffling as few fact rows as possible.

    AQE would detect a small lookup only after it has started shuffling the facts, so the lookup's size is estimated
    up front. It is broadcast if it fits in ``budget`` bytes; otherwise a shuffle join is used.

    Args:
        uses: Lookup column with the number of fact rows per key, dropped from the result. If given, the most frequent
            entries of a large lookup are still broadcast, and only fact rows with rarer keys are shuffled.
    """
    keys = list(keys)
    entries = lookup.drop(uses) if uses else lookup
    if _fits(lookup, budget):
        return facts.join(broadcast(entries), keys, "left")
    if not uses:
        return splittable_join(facts, entries, keys, "left")

    small_entries = lookup.filter(_estimate_row_bytes(lookup) <= _SMALL_ENTRY_BYTES)
    hot_entries = materialize(
        small_entries.orderBy(desc(uses)).limit(budget // _SMALL_ENTRY_BYTES).drop(uses)
    )
    remaining_facts = facts.join(broadcast(hot_entries), keys, "left_anti")
    return facts.join(broadcast(hot_entries), keys).unionByName(
        splittable_join(remaining_facts, entries, keys, "left")
    )


def join_sparse_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    budget: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Like :func:`join_lookup`, but for a lookup that matches few of the fact rows.

    If the lookup exceeds ``budget``, a Bloom filter of that size is broadcast instead. Only fact rows that pass the
    filter are shuffled for the exact join; the rest cannot match and skip the shuffle. This scans ``facts`` twice.
    """
    if _fits(lookup, budget):
        return facts.join(broadcast(lookup), list(keys), "left")

    key_hash = f"xxhash64({', '.join(f'string({key})' for key in keys)})"
    word_index = expr(
        f"shiftrightunsigned({key_hash}, 18) % {max(1, budget // _BYTES_PER_WORD)}"
    )
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = materialize(
        lookup.groupBy(word_index.alias("_word")).agg(
            expr(f"bit_or({bit_mask}) AS _bits")
        )
    )
    facts_with_bits = facts.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = expr(f"(({bit_mask}) & ~coalesce(_bits, 0L)) = 0")
    candidates, unmatched = (
        facts_with_bits.filter(condition).select(*facts.columns)
        for condition in (might_match, ~might_match)
    )
    return splittable_join(candidates, lookup, keys, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _fits(frame: DataFrame, budget: int) -> bool:
    return (frame.agg(F.sum(_estimate_row_bytes(frame))).first()[0] or 0) <= budget


def _estimate_row_bytes(frame: DataFrame) -> Column:
    string_sizes = (
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in frame.dtypes
        if dtype in ("string", "binary")
    )
    array_sizes = (
        f"8L * coalesce(array_size({name}), 0)"
        for name, dtype in frame.dtypes
        if dtype.startswith("array")
    )
    return expr(
        " + ".join(
            [f"{_BYTES_PER_FIELD * len(frame.columns)}L", *string_sizes, *array_sizes]
        )
    )
