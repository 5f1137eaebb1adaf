"""In-memory components of the nearest-neighbour index: balanced centroids and their search graph.

All vectors are L2-normalized, and distances are cosine distances (one minus cosine similarity).
"""

from dataclasses import dataclass

import numpy as np

from tallywell.llm.vectors import find_nearest_points

SPLIT_ITERATIONS = 8
GRAPH_DEGREE = 24
ENTRY_POINTS = 16
SEARCH_ROWS = 256
# Lower bound on distances, to avoid division by zero in distance ratios.
MIN_DISTANCE = 1e-12


def fit_balanced_centroids(points: np.ndarray, k: int) -> np.ndarray:
    """Return the centroids of ``k`` equal-sized clusters, using balanced bisecting k-means."""
    if k == 1:
        centroid = points.sum(axis=0)
        norm = np.linalg.norm(centroid)
        return centroid[None] / norm if norm > 0 else points[:1]
    split_index = len(points) * (k // 2) // k
    direction = points[-1] - points[0]
    for _ in range(SPLIT_ITERATIONS):
        low, high = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    return np.concatenate(
        [fit_balanced_centroids(low, k // 2), fit_balanced_centroids(high, k - k // 2)]
    )


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids and their adjacency lists of distinct neighbours, each padded with the centroid's own index."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> "CentroidGraph":
        """Link each centroid to near neighbours in diverse directions, and to its successor to ensure connectivity."""
        node_ids = np.arange(len(centroids))[:, None]
        successor = (node_ids + 1) % len(centroids)
        candidates, cosines = find_nearest_points(
            centroids, centroids, 2 * GRAPH_DEGREE
        )
        is_eligible = (candidates != node_ids) & (candidates != successor)
        is_diverse = _prune_by_relative_neighbourhood(
            centroids, candidates, cosines, is_eligible
        )
        selected = np.argsort(~is_diverse, axis=1, kind="stable")[:, :GRAPH_DEGREE]
        return cls(
            centroids,
            np.hstack(
                [
                    successor,
                    np.take_along_axis(
                        np.where(is_eligible, candidates, node_ids), selected, 1
                    ),
                ]
            ),
        )

    def assign(
        self, vectors: np.ndarray, replicas: int, boundary_ratio: float
    ) -> np.ndarray:
        """Return the posting list ids for each vector, with -1 in unused slots.

        A vector is assigned to its nearest centroid and to those within ``boundary_ratio`` times that
        distance. A candidate is skipped if it is closer to an already assigned centroid than to the vector.
        """
        candidates, cosines = find_nearest_points(vectors, self.centroids, replicas)
        distances = np.maximum(1 - cosines, MIN_DISTANCE)
        is_eligible = distances <= boundary_ratio * distances[:, :1]
        return np.where(
            _prune_by_relative_neighbourhood(
                self.centroids, candidates, cosines, is_eligible
            ),
            candidates,
            -1,
        )

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``beam_width`` approximate nearest centroids per query and their distance ratios to the closest."""
        beam_width = min(beam_width, len(self.centroids))
        ids = np.empty((len(queries), beam_width), np.int32)
        distances = np.empty((len(queries), beam_width))
        for start in range(0, len(queries), SEARCH_ROWS):
            batch = slice(start, start + SEARCH_ROWS)
            ids[batch], distances[batch] = self._best_first(queries[batch], beam_width)
        return ids, distances / distances[:, :1]

    def _best_first(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized beam search, expanding each query's nearest unexpanded centroid at every step."""
        ids = np.zeros((len(queries), beam_width), np.int64)
        distances = np.full((len(queries), beam_width), np.inf)
        is_open = np.zeros((len(queries), beam_width), bool)
        visited = np.zeros((len(queries), len(self.centroids)), bool)
        active = np.arange(len(queries))
        entry_points = np.arange(
            0, len(self.centroids), max(len(self.centroids) // ENTRY_POINTS, 1)
        )
        candidates = np.tile(entry_points, (len(queries), 1))
        while len(active):
            is_new = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            new_distances = np.maximum(
                1
                - np.einsum("ijk,ik->ij", self.centroids[candidates], queries[active]),
                MIN_DISTANCE,
            )
            new_distances[~is_new] = np.inf
            top_k = np.argsort(
                np.hstack([distances[active], new_distances]), axis=1, kind="stable"
            )[:, :beam_width]
            for state, updates in (
                (ids, candidates),
                (distances, new_distances),
                (is_open, is_new),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], updates]), top_k, 1
                )
            active = active[is_open[active].any(axis=1)]
            nearest_open = is_open[active].argmax(axis=1)
            is_open[active, nearest_open] = False
            candidates = self.edges[ids[active, nearest_open]]
        return ids, distances


def _prune_by_relative_neighbourhood(
    centroids: np.ndarray,
    candidates: np.ndarray,
    cosines: np.ndarray,
    is_eligible: np.ndarray,
) -> np.ndarray:
    """Return a mask of accepted candidates, pruning any closer to an accepted centroid than to the vector."""
    is_accepted = is_eligible.copy()
    for start in range(0, len(candidates), SEARCH_ROWS):
        batch = slice(start, start + SEARCH_ROWS)
        points = centroids[candidates[batch]]
        is_occluded = points @ points.transpose(0, 2, 1) > cosines[batch, :, None]
        for rank in range(1, candidates.shape[1]):
            is_accepted[batch, rank] &= ~(
                is_occluded[:, rank, :rank] & is_accepted[batch, :rank]
            ).any(axis=1)
    return is_accepted
