"""Dense clusters of near-duplicate vectors whose edges can be inferred without pairwise comparison.

By the triangle inequality, two vectors within half the threshold angle of the same centroid are neighbours, and no
vector more than 1.5 times that angle from the centroid is a neighbour of either.
"""

import math
from typing import NamedTuple

import numpy as np

# Tolerance that keeps both bounds conservative under floating-point error.
_MARGIN = 1e-9


class Cliques(NamedTuple):
    """The unit-length centroids (``centres``) of dense clusters, and the maximum ``angle`` between neighbours."""

    centres: np.ndarray
    angle: float

    def locate(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the last clique containing each vector (or -1), and a mask of the cliques it may have neighbours in."""
        cosines = unit_vectors @ self.centres.T
        is_member = cosines >= math.cos(self.angle / 2) + _MARGIN
        clique_ids = np.where(is_member, np.arange(len(self.centres)), -1).max(
            axis=1, initial=-1
        )
        return clique_ids, cosines >= math.cos(min(1.5 * self.angle, math.pi)) - _MARGIN


def fit_cliques(
    unit_vectors: np.ndarray, min_cosine: float, min_members: float
) -> Cliques:
    """Greedily fit centroids wherever a sampled vector has at least ``min_members`` neighbours, including itself."""
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    centroids = []
    while (degrees := adjacency.sum(axis=1)).max() >= min_members:
        cluster_mask = adjacency[degrees.argmax()].copy()
        vector_sum = unit_vectors[cluster_mask].sum(axis=0)
        centroids.append(vector_sum / np.linalg.norm(vector_sum))
        adjacency[:, cluster_mask] = False
    return Cliques(
        np.reshape(centroids, (-1, unit_vectors.shape[1])), math.acos(min_cosine)
    )
