"""The inverted multi-index (Babenko and Lempitsky, 2012): a grid of cells defined by one codebook per vector half.

The squared distance from a vector to a cell is the sum of the squared distances from its two subvectors to the cell's
two codewords. A cell's *excess distance* is that distance minus the distance to the vector's nearest (*home*) cell.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_KMEANS_ITERATIONS = 8
_MATMUL_BATCH_ROWS = 1024
# Unit vectors scaled by this and rounded have exact dot products in double precision, regardless of summation order.
_EXACT_SCALE = 1 << 24


class CodewordDistances(NamedTuple):
    """The excess distance from each vector in a batch to every codeword of the first and second codebooks."""

    first: np.ndarray
    second: np.ndarray

    @property
    def homes(self) -> np.ndarray:
        """The nearest cell of each vector."""
        return self.first.argmin(axis=1) * self.second.shape[1] + self.second.argmin(
            axis=1
        )

    def excess(self, rows: np.ndarray, cells: np.ndarray) -> np.ndarray:
        first_codes, second_codes = np.divmod(cells, self.second.shape[1])
        return self.first[rows, first_codes] + self.second[rows, second_codes]

    def traverse(self, radius: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run a vectorized multi-sequence traversal, yielding the active rows and their next nearest cells.

        With both codebooks sorted by distance, the next cell is always on the frontier, which pairs each first
        codeword with its nearest unvisited second codeword. A vector stops once the excess distance exceeds ``radius``.
        """
        order = np.argsort(self.second, axis=1, kind="stable")
        second_dists = np.pad(
            np.take_along_axis(self.second, order, axis=1),
            ((0, 0), (0, 1)),
            constant_values=np.inf,
        )
        frontier = self.first.copy()
        visit_counts = np.zeros(self.first.shape, dtype=np.int32)
        rows = np.arange(len(frontier))
        while True:
            first_codes = frontier[rows].argmin(axis=1)
            in_radius = frontier[rows, first_codes] <= radius
            rows = rows[in_radius]
            first_codes = first_codes[in_radius]
            if not len(rows):
                return
            second_ranks = visit_counts[rows, first_codes]
            yield rows, first_codes * order.shape[1] + order[rows, second_ranks]
            visit_counts[rows, first_codes] += 1
            frontier[rows, first_codes] = (
                self.first[rows, first_codes] + second_dists[rows, second_ranks + 1]
            )


class Codebooks(NamedTuple):
    """The codebooks for the first and second halves of unit vectors, each a matrix with one codeword per row."""

    first: np.ndarray
    second: np.ndarray

    def locate(self, unit_vectors: np.ndarray) -> CodewordDistances:
        distances = map(_relative_distances, _split_subvectors(unit_vectors), self)
        return CodewordDistances(
            *(dists - dists.min(axis=1, keepdims=True) for dists in distances)
        )

    def mutual_excess(
        self,
        queries: np.ndarray,
        query_home_cells: np.ndarray,
        indexed: np.ndarray,
        cell: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the excess distances in both directions between query vectors and the vectors indexed in ``cell``.

        The first is from each query to ``cell``, the second from each indexed vector to each query's home cell. They
        broadcast to (queries, indexed) and are scaled to integers, so every task gets identical values for a pair.
        """
        cells, inverse = np.unique(
            np.append(query_home_cells, cell), return_inverse=True
        )
        first_codes, second_codes = np.divmod(cells, len(self.second))
        centres = np.rint(
            np.hstack([self.first[first_codes], self.second[second_codes]])
            * _EXACT_SCALE
        )
        query_dists, indexed_dists = (
            _relative_distances(np.rint(x * _EXACT_SCALE), centres)
            for x in (queries, indexed)
        )
        home_idx, cell_idx = inverse[:-1], inverse[-1:]
        return (
            query_dists[:, cell_idx]
            - np.take_along_axis(query_dists, home_idx[:, None], axis=1),
            (indexed_dists - indexed_dists[:, cell_idx]).T[home_idx],
        )


def fit_codebooks(unit_vectors: np.ndarray, num_codewords: int) -> Codebooks:
    """Fit k-means on each half of the vectors. The sample must be shuffled: its first rows are the initial centres."""
    return Codebooks(
        *(
            _fit_kmeans(subvectors, num_codewords)
            for subvectors in _split_subvectors(unit_vectors)
        )
    )


def _split_subvectors(unit_vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(unit_vectors, 2, axis=1)


def _relative_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which is constant across centres."""
    return np.vecdot(centres, centres) - 2 * points @ centres.T


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centres = points[:num_clusters].copy()
    batches = np.split(
        points, range(_MATMUL_BATCH_ROWS, len(points), _MATMUL_BATCH_ROWS)
    )
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [_relative_distances(batch, centres).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centres)
        counts = np.bincount(labels, minlength=len(centres))[:, None]
        np.add.at(sums, labels, points)
        np.divide(sums, counts, out=centres, where=counts > 0)
    return centres
