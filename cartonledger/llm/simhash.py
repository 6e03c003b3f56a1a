"""SimHash fingerprints of sliding windows, and an index that finds all near ones. Only built-in functions are used.

Bit b of a fingerprint is the majority of bit b in the hashes of the window's words (Charikar, 2002). The counts behind
it are differences of running sums, so a window costs the same whatever its size.
"""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    inline,
    posexplode,
    shiftright,
    transform,
)

# One 64-bit sum counts three fingerprint bits, in fields of 21 bits. That allows two million words in a row.
_FIELD_BITS = 21
_FIELD_LOW_BITS = 1 | 1 << _FIELD_BITS | 1 << 2 * _FIELD_BITS
FINGERPRINT_BITS = 3 * _FIELD_BITS


def compute_window_fingerprints(passages: DataFrame, *keys: str) -> DataFrame:
    """The ``fingerprint`` of every window of every size in ``sizes`` over the ``words`` of each passage.

    A passage that is shorter than a size is the only window of that size.

    Returns:
        ``keys``, which tell passages apart, ``size``, ``start`` and ``fingerprint``.
    """
    words = passages.select(*keys, "sizes", posexplode("words").alias("place", "word"))
    words = words.selectExpr(
        *keys, "place", "xxhash64(word) AS hash", "IF(place = 0, sizes, NULL) AS sizes"
    )
    so_far = (
        Window.partitionBy(*keys)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = array(
        *(
            F.sum(shiftright("hash", bit).bitwiseAND(_FIELD_LOW_BITS)).over(so_far)
            for bit in range(_FIELD_BITS)
        )
    )
    tallied = (
        words.withColumn("sums", sums)
        .groupBy(*keys)
        .agg(
            expr("sort_array(collect_list(struct(place, sums))).sums AS sums"),
            expr("int(count(*)) AS n"),
            F.max("sizes").alias("sizes"),
        )
        .withColumn(
            "sums", expr(f"array_prepend(sums, array_repeat(0L, {_FIELD_BITS}))")
        )
    )
    # Adding this to a count sets its field's top bit exactly if the count is more than half the window.
    bias = f"({2 ** (_FIELD_BITS - 1) - 1} - least(size, n) DIV 2) * {_FIELD_LOW_BITS}L"
    fingerprint = f"""aggregate(
        reverse(zip_with(sums[start], sums[least(start + size, n)], (before, through) -> through - before + {bias})),
        0L, (bits, counts) -> shiftleft(bits, 1) | shiftright(counts, {_FIELD_BITS - 1}) & {_FIELD_LOW_BITS}L)"""
    windows = f"""flatten(transform(sizes, size -> transform(sequence(0, greatest(n - size, 0)), start ->
        named_struct('size', size, 'start', start, 'fingerprint', {fingerprint}))))"""
    return tallied.select(*keys, inline(expr(windows)))


def build_block_keys(fingerprint: Column, blocks: int, radius: int = 0) -> Column:
    """The keys of multi-index hashing (Norouzi et al., 2012), as an array.

    If two fingerprints differ in at most ``radius`` bits, one of their ``blocks`` differs in at most
    ``radius // blocks``. So the keys of one with that radius always meet the keys of the other with radius 0.
    """
    keys = []
    for low, high in pairwise(
        FINGERPRINT_BITS * cut // blocks for cut in range(blocks + 1)
    ):
        bits = [1 << bit for bit in range(low, high)]
        key = fingerprint.bitwiseAND(sum(bits))
        flips = [
            f"{sum(some)}L"
            for count in range(radius // blocks + 1)
            for some in combinations(bits, count)
        ]
        near = transform(
            expr(f"array({', '.join(flips)})"), lambda flip: key.bitwiseXOR(flip)
        )
        keys.append(near if len(flips) > 1 else array(key))
    return concat(*keys)
