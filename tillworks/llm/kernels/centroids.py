"""Balanced clustering on the unit sphere, and a nearest-neighbour graph for centroid search."""

from collections.abc import Iterator

import numpy as np

from tillworks.kernels.arrays import normalise_rows
from tillworks.llm.kernels import runs

GRAPH_DEGREE = 32
BEAM_WIDTH = 16

_REFINEMENT_PASSES = 4
_CELLS_PER_CHUNK = 1 << 18
_PAIRS_PER_CHUNK = 1 << 12
# Keeps distance ratios finite when a point coincides with a centroid.
MIN_DISTANCE = 1e-3

Visits = tuple[np.ndarray, np.ndarray, np.ndarray]


def fit_balanced_centroids(points: np.ndarray, k: int) -> np.ndarray:
    """Bisect the points into ``k`` equal-sized clusters, then refine the centroids with k-means."""
    centroids = normalise_rows(np.stack(list(_bisect_clusters(points, k))))
    for _ in range(_REFINEMENT_PASSES):
        nearest = [
            np.argmax(chunk @ centroids.T, axis=1) for chunk in _chunk_points(points, k)
        ]
        np.add.at(centroids, np.concatenate(nearest), points)
        centroids = normalise_rows(centroids)
    return centroids


def _bisect_clusters(points: np.ndarray, k: int) -> Iterator[np.ndarray]:
    if k == 1:
        yield points.mean(axis=0)
        return
    split_index = len(points) * (k // 2) // k
    direction = points[-1] - points[0]
    for _ in range(_REFINEMENT_PASSES):
        low, high = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    yield from _bisect_clusters(low, k // 2)
    yield from _bisect_clusters(high, k - k // 2)


def _chunk_points(points: np.ndarray, num_columns: int) -> list[np.ndarray]:
    chunk_size = max(1, _CELLS_PER_CHUNK // num_columns)
    return [
        points[start : start + chunk_size]
        for start in range(0, len(points), chunk_size)
    ]


class CentroidGraph:
    """A k-nearest-neighbour graph over centroids, with ring edges to guarantee connectivity."""

    def __init__(self, centroids: np.ndarray):
        num_nodes = len(centroids)
        degree = min(GRAPH_DEGREE + 1, len(centroids))
        nearest = [
            np.argpartition(-chunk @ centroids.T, degree - 1, axis=1)[
                :, :degree
            ].astype(np.int32)
            for chunk in _chunk_points(centroids, num_nodes)
        ]
        self.centroids = centroids
        self._links = np.column_stack(
            [np.concatenate(nearest), np.roll(np.arange(num_nodes), -1)]
        )
        self._entries = np.arange(0, num_nodes, -(-num_nodes // GRAPH_DEGREE))

    def lists_within(
        self, points: np.ndarray, ratio: float, min_lists: int = 1
    ) -> Visits:
        """Return (point, centroid, distance) arrays within ``ratio`` times the nearest distance.

        Each point gets at least ``min_lists`` centroids, sorted by ascending distance.
        """
        results, offset = [], 0
        for chunk in _chunk_points(points, len(self.centroids)):
            rows, nodes, distances = self._walk(
                chunk, ratio, max(BEAM_WIDTH, min_lists)
            )
            order = np.lexsort([nodes, distances, rows])
            counts = np.bincount(rows)
            min_distances = np.repeat(
                distances[order[runs.run_offsets(counts)[:-1]]], counts
            )
            is_top_k = runs.concat_ranges(0, counts) < min_lists
            selected = order[is_top_k | (distances[order] <= ratio * min_distances)]
            results.append(
                (rows[selected] + offset, nodes[selected], distances[selected])
            )
            offset += len(chunk)
        return tuple(map(np.concatenate, zip(*results)))

    def assign(self, points: np.ndarray, ratio: float, replicas: int) -> np.ndarray:
        """Assign points to their nearest posting list, replicating boundary points; pad with -1.

        A list is pruned if its centroid is closer to an already selected centroid than to the
        point, since the same queries would probe both.
        """
        k = min(2 * replicas, len(self.centroids))
        rows, nodes, distances = self.lists_within(points, 1, k)
        is_top_k = runs.concat_ranges(0, np.bincount(rows)) < k
        nodes = nodes[is_top_k].reshape(-1, k)
        distances = distances[is_top_k].reshape(-1, k)
        pairwise = _distance(
            np.einsum("pad,pbd->pab", self.centroids[nodes], self.centroids[nodes])
        )
        is_selected = distances <= ratio * distances[:, :1]
        for rank in range(1, k):
            already_selected = is_selected[:, :rank]
            is_pruned = (
                already_selected & (pairwise[:, rank, :rank] < distances[:, [rank]])
            ).any(axis=1)
            is_selected[:, rank] &= ~is_pruned & (
                already_selected.sum(axis=1) < replicas
            )
        return np.where(is_selected, nodes, -1)

    def _walk(self, points: np.ndarray, ratio: float, beam_width: int) -> Visits:
        """Run a beam search, expanding each centroid in the beam or within the distance ratio."""
        is_visited = np.zeros((len(points), len(self.centroids)), dtype=bool)
        is_reached = is_visited.copy()
        best = np.full((len(points), beam_width), np.inf)
        visits = []
        is_reached[:, self._entries] = True
        while len(frontier := np.flatnonzero(is_reached & ~is_visited)):
            is_visited |= is_reached
            rows, nodes = np.divmod(frontier, len(self.centroids))
            distances = self._distances(points, rows, nodes)
            visits.append((rows, nodes, distances))
            counts = np.bincount(rows)
            new_distances = np.full((len(points), counts.max()), np.inf)
            new_distances[rows, runs.concat_ranges(0, counts)] = distances
            best = np.sort(np.hstack([best, new_distances]), axis=1)[:, :beam_width]
            is_near = distances <= np.maximum(best[:, -1], ratio * best[:, 0])[rows]
            is_reached[rows[is_near, None], self._links[nodes[is_near]]] = True
        rows, nodes, distances = map(np.concatenate, zip(*visits))
        is_near = distances <= np.maximum(best[:, -1], ratio * best[:, 0])[rows]
        return rows[is_near], nodes[is_near], distances[is_near]

    def _distances(
        self, points: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        slices = (
            slice(i, i + _PAIRS_PER_CHUNK)
            for i in range(0, len(rows), _PAIRS_PER_CHUNK)
        )
        dot_products = [
            np.vecdot(points[rows[s]], self.centroids[nodes[s]]) for s in slices
        ]
        return _distance(np.concatenate(dot_products))


def _distance(dot_products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * dot_products, MIN_DISTANCE**2))
