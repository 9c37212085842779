"""The inverted multi-index (Babenko and Lempitsky, 2012): one codebook per half of a unit vector.

Each cell of the product grid is a pair of centroids, one from each codebook. A vector is assigned to its nearest cell.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

_KMEANS_ROUNDS = 10
CALIBRATION_ROWS = 2048


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's squared norm as it does not affect ranking."""
    return np.square(centroids).sum(axis=1) - 2 * points @ centroids.T


def _fit_codebook(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[
        rng.choice(len(points), min(n_centroids, len(points)), replace=False)
    ]
    batches = np.array_split(points, math.ceil(len(points) / 4096))
    for _ in range(_KMEANS_ROUNDS):
        labels = np.concatenate(
            [
                _relative_squared_distances(batch, centroids).argmin(axis=1)
                for batch in batches
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


@dataclass(frozen=True)
class MultiIndex:
    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int) -> "MultiIndex":
        """Run k-means on each half of a sample of unit vectors."""
        rng = np.random.default_rng(0)
        return cls(
            tuple(
                _fit_codebook(half, centroids, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    def traverse(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one cell per vector at each step, nearest first, using a vectorized multi-sequence algorithm.

        Both codebooks are sorted by distance. The frontier tracks the next unvisited cell of each grid row.
        """
        distances = list(
            map(
                _relative_squared_distances,
                np.array_split(unit_vectors, 2, axis=1),
                self.codebooks,
            )
        )
        row_order, column_order = (
            np.argsort(half, axis=1, kind="stable") for half in distances
        )
        row_distances, column_distances = (np.sort(half, axis=1) for half in distances)
        column_distances = np.pad(
            column_distances, ((0, 0), (0, 1)), constant_values=np.inf
        )
        vector_idx = np.arange(len(unit_vectors))
        grid_size = row_order.shape[1]
        n_visited = np.zeros_like(row_order)
        frontier = row_distances + column_distances[:, :1]
        for step in range(grid_size * grid_size):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = n_visited[vector_idx, row]
            yield row_order[vector_idx, row] * grid_size + column_order[
                vector_idx, column
            ]
            n_visited[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_distances[vector_idx, row]
                + column_distances[vector_idx, column + 1]
            )

    def nearest_cells(self, unit_vectors: np.ndarray, depth: int) -> np.ndarray:
        batches = np.array_split(unit_vectors, math.ceil(len(unit_vectors) / 1024))
        return np.vstack(
            [
                np.column_stack(list(islice(self.traverse(batch), depth)))
                for batch in batches
            ]
        ).astype(np.int32)

    def depth_for(self, left: np.ndarray, right: np.ndarray, recall: float) -> int:
        """Return the number of cells to probe to reach ``recall`` on the given pairs.

        A pair is found once either vector probes the other's assigned cell.
        """
        left_assigned = next(self.traverse(left))
        right_assigned = next(self.traverse(right))
        found, depth = np.zeros(len(left), bool), 0
        for left_cell, right_cell in zip(self.traverse(left), self.traverse(right)):
            found |= (left_cell == right_assigned) | (right_cell == left_assigned)
            depth += 1
            if found.sum() >= recall * len(found):
                break
        return depth

    def calibrated_depth(
        self, sample: np.ndarray, threshold: float, recall: float
    ) -> int:
        """Return the probe depth that reaches ``recall`` on two sets of calibration pairs.

        These are the sample's farthest true matches and synthetic pairs at exactly the similarity threshold.
        """
        sample = sample[:CALIBRATION_ROWS]
        pair_sets = (
            _find_farthest_matches(sample, threshold),
            (sample, _rotate_randomly(sample, threshold)),
        )
        return max(self.depth_for(left, right, recall) for left, right in pair_sets)


def _find_farthest_matches(
    unit_vectors: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors with a match at or above ``threshold`` and the farthest match of each, by brute force."""
    similarities = unit_vectors @ unit_vectors.T
    similarities[similarities < threshold] = np.inf
    np.fill_diagonal(similarities, np.inf)
    has_match = np.isfinite(similarities.min(axis=1))
    return unit_vectors[has_match], unit_vectors[similarities.argmin(axis=1)[has_match]]


def _rotate_randomly(unit_vectors: np.ndarray, similarity: float) -> np.ndarray:
    """Rotate each vector in a random direction so that it has the given cosine similarity to the original."""
    if unit_vectors.shape[1] == 1:
        return unit_vectors
    noise = np.random.default_rng(1).normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return similarity * unit_vectors + math.sqrt(1 - similarity**2) * orthogonal
