"""Bin packing for one group of items: best-fit decreasing, then local search on the sum of squared bin loads.

The objective (Falkenauer, 1996) increases whenever an exchange makes the loads of two bins less even. The search thus
concentrates free capacity in a few bins until they are empty, and it terminates because the objective is bounded.
"""

from collections import defaultdict
from collections.abc import Sequence
from heapq import heappop, heappush
from itertools import combinations

Bin = list[int]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the tightest bin that fits it. Bins hold indices into ``lengths``."""
    bins: list[Bin] = []
    bins_by_residual: dict[int, list[Bin]] = defaultdict(list)
    # Bit r is set while some bin has residual capacity r.
    residual_mask = 0
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        length = lengths[item]
        if feasible_mask := residual_mask >> length:
            residual = length + (feasible_mask & -feasible_mask).bit_length() - 1
            best_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(item)
        bins_by_residual[residual - length].append(best_bin)
        residual_mask |= 1 << residual - length
    return bins


def improve_packing(
    bins: Sequence[Bin], lengths: Sequence[int], capacity: int
) -> list[Bin]:
    """Exchange items between underfull bins until the sum of squared loads stops increasing.

    An exchange is a single-item move, a one-for-one swap or a two-for-one swap. Empty bins are dropped from the result.
    """
    search = _LocalSearch(bins, lengths, capacity)
    while sum(search.fill_up(bin_index) for bin_index in search.underfull()):
        pass
    return [items for items in search.bins if items]


class _LocalSearch:
    def __init__(
        self, bins: Sequence[Bin], lengths: Sequence[int], capacity: int
    ) -> None:
        self.bins = [list(items) for items in bins]
        self._lengths, self._capacity = lengths, capacity
        self._fills = [sum(lengths[item] for item in items) for items in bins]
        self._versions = [0] * len(bins)
        # Min-heaps of candidate source bins ordered by load, indexed by the count and total length of the items to move.
        self._offers = {count: [[] for _ in range(capacity + 1)] for count in (1, 2)}
        for bin_index in self.underfull():
            self._offer(bin_index)

    def underfull(self) -> list[int]:
        """Return the indices of bins that are neither full nor empty, in descending order of load."""
        bin_indices = (
            bin_index
            for bin_index, load in enumerate(self._fills)
            if 0 < load < self._capacity
        )
        return sorted(bin_indices, key=lambda bin_index: -self._fills[bin_index])

    def fill_up(self, target: int) -> bool:
        """Greedily apply the best exchanges that increase the target bin's load, and return whether any was applied."""
        changed = False
        self._versions[target] += 1
        while exchange := self._best_exchange(target):
            source, incoming, outgoing = exchange
            self._move(incoming, source, target)
            self._move(outgoing, target, source)
            self._offer(source)
            changed = True
        self._offer(target)
        return changed

    def _best_exchange(self, target: int) -> tuple[int, tuple, tuple] | None:
        load = self._fills[target]
        best = None
        best_gain = 0
        if not 0 < load < self._capacity:
            return None
        for (count, length), outgoing in {(0, 0): (), **self._bundles(target)}.items():
            for heaps in (
                (self._offers[1], self._offers[2]) if count == 1 else (self._offers[1],)
            ):
                for delta, heap in enumerate(
                    heaps[length + 1 : length + 1 + self._capacity - load], 1
                ):
                    while heap and heap[0][2] != self._versions[heap[0][1]]:
                        heappop(heap)
                    if (
                        heap
                        and (gain := delta * (load + delta - heap[0][0])) > best_gain
                    ):
                        _, source, _, incoming = heap[0]
                        best = (source, incoming, outgoing)
                        best_gain = gain
        return best

    def _bundles(self, bin_index: int) -> dict[tuple[int, int], tuple]:
        """Map each possible (item count, total length) to a representative subset of one or two items in the bin."""
        items_by_length = defaultdict(list)
        for item in self.bins[bin_index]:
            items_by_length[self._lengths[item]].append(item)
        subsets = {
            (1, length): (items[0],) for length, items in items_by_length.items()
        }
        for first, second in combinations(
            [item for items in items_by_length.values() for item in items[:2]], 2
        ):
            subsets[2, self._lengths[first] + self._lengths[second]] = (first, second)
        return subsets

    def _offer(self, bin_index: int) -> None:
        self._versions[bin_index] += 1
        if self._fills[bin_index] < self._capacity:
            for (count, length), items in self._bundles(bin_index).items():
                heappush(
                    self._offers[count][length],
                    (
                        self._fills[bin_index],
                        bin_index,
                        self._versions[bin_index],
                        items,
                    ),
                )

    def _move(self, items: tuple, source: int, target: int) -> None:
        for item in items:
            self.bins[source].remove(item)
            self.bins[target].append(item)
            self._fills[source] -= self._lengths[item]
            self._fills[target] += self._lengths[item]
