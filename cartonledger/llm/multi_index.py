"""Quantiser for an inverted multi-index (Babenko and Lempitsky, 2012).

Each vector is split into two subvectors, each quantised with its own codebook. With K centroids per codebook there are
K * K cells, numbered ``first * K + second``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

# Lloyd's algorithm stops when an iteration reduces the squared error by less than this fraction.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second subvectors. Both codebooks have the same size."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Codebooks":
        """Fit one k-means codebook per subvector. The rows of ``sample`` must be in random order."""
        return cls(
            *(
                _fit_k_means(subvectors, num_centroids)
                for subvectors in _split_subvectors(sample)
            )
        )

    @property
    def size(self) -> int:
        return len(self.first)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = _split_subvectors(vectors)
        return _find_nearest_centroids(
            first, self.first
        ) * self.size + _find_nearest_centroids(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids, nearest first, using the multi-sequence algorithm.

        A cell's distance is the sum of the distances from its two centroids to the query's subvectors. For inner
        product search, the distance is the negated inner product.
        """
        ranked_centroids = (
            sorted(zip((-codebook @ subvector).tolist(), range(self.size)))
            for codebook, subvector in zip(
                (self.first, self.second), _split_subvectors(query)
            )
        )
        first, second = ranked_centroids
        size = self.size
        heap = [(first[0][0] + second[0][0], 0, 0)]
        while heap:
            _, i, j = heappop(heap)
            yield first[i][1] * size + second[j][1]
            if j + 1 < size:
                heappush(heap, (first[i][0] + second[j + 1][0], i, j + 1))
            if j == 0 and i + 1 < size:
                heappush(heap, (first[i + 1][0] + second[0][0], i + 1, 0))


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (np.square(centroids).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _fit_k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    error = np.inf
    while True:
        assignments = _find_nearest_centroids(points, centroids)
        previous_error = error
        error = np.square(points - centroids[assignments]).sum()
        if not error < previous_error * (1 - _TOLERANCE):
            return centroids
        for cluster_id in np.unique(assignments):
            centroids[cluster_id] = points[assignments == cluster_id].mean(axis=0)
