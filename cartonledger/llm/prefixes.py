"""Prefix-filter signatures for set similarity joins, based on token combinations (Wang et al., SIGMOD 2016).

Tokens are globally ordered by ascending frequency. At most ``n - ceil(t * n)`` tokens of a set of size n can be missing
from a set with similarity t, so standard prefix filtering indexes one token more than that. However, frequent tokens
produce many false-positive candidates. Tokens are therefore grouped into frequency classes, and class k is indexed by
combinations of k tokens. To keep the number of signatures linear, each class is hash-partitioned into cells and only
tokens in the same cell are combined.

Eliminating every combination in a cell of c tokens requires ``c - k + 1`` missing tokens. The prefix is extended until
eliminating the combinations of all its cells requires more missing tokens than the threshold allows. Two similar sets
therefore always share a signature.
"""

from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations
from math import ceil

import numpy as np

# Minimum document frequencies for the classes indexed by token pairs and by token triples.
CLASS_BOUNDS = (32, 1_024)


def signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    set_size: int,
    threshold: Fraction,
    class_bounds: Sequence[int],
) -> set[int]:
    """Return the signatures of a set of ``set_size`` tokens, of which only ``tokens`` also occur in other sets."""
    sort_order = np.lexsort((tokens, frequencies))
    classes = 1 + np.searchsorted(class_bounds, frequencies[sort_order], side="right")
    ranked_tokens = list(zip(tokens[sort_order].tolist(), classes.tolist()))
    min_overlap = ceil(threshold * set_size)

    result = set()
    # Both sets in a pair must use the same cells, so the smaller set's size band determines them. Emit signatures for
    # every band that the smaller set could be in.
    for band in range(min_overlap.bit_length(), set_size.bit_length() + 1):
        n_cells = _cells_per_class(2 ** (band - 1), threshold, len(class_bounds))
        cells = defaultdict(list)
        # Tokens unique to this set sort first. They are missing from every other set, so they need no signature.
        remaining_coverage = len(ranked_tokens) - min_overlap + 1
        for token, k in ranked_tokens:
            if remaining_coverage <= 0:
                break
            if k == 1 or not n_cells:
                result.add(token)
                remaining_coverage -= 1
            else:
                cell = cells[k, token % n_cells]
                result.update(
                    hash((band, *other_tokens, token))
                    for other_tokens in combinations(cell, k - 1)
                )
                cell.append(token)
                remaining_coverage -= len(cell) >= k
    return result


def _cells_per_class(
    min_set_size: int, threshold: Fraction, n_frequent_classes: int
) -> int:
    """Target about two covering tokens per cell, capped so that the band's smallest set can reach full coverage."""
    n_non_covering_tokens = sum(range(n_frequent_classes + 1))
    return int(
        min_set_size * min((1 - threshold) / 2, threshold / (n_non_covering_tokens + 1))
    )
