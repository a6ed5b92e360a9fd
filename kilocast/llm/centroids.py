"""The in-memory part of a vector index: balanced centroids on the unit sphere and their nearest-neighbour graph."""

from dataclasses import dataclass

import numpy as np

MAX_BLOCK_CELLS = 1 << 21
SPLIT_STEPS = 4
REFINING_STEPS = 3
GRAPH_DEGREE = 16
N_ENTRY_POINTS = 16
BEAM_WIDTH = 12

# Lower bound on distances, so that distance ratios stay defined when a point coincides with a centroid.
MIN_DISTANCE = 1e-3


def l2_normalize(points: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving zero vectors unchanged."""
    points = points / np.maximum(
        np.abs(points).max(axis=-1, keepdims=True), np.finfo(points.dtype).tiny
    )
    return points / np.maximum(np.linalg.norm(points, axis=-1, keepdims=True), 1e-30)


def cosines_to_distances(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, MIN_DISTANCE**2))


def row_blocks(n_rows: int, n_columns: int) -> list[slice]:
    """Return row slices that split a matrix with ``n_columns`` columns into blocks of bounded size."""
    block_rows = max(1, MAX_BLOCK_CELLS // max(1, n_columns))
    return [slice(start, start + block_rows) for start in range(0, n_rows, block_rows)]


def fit_balanced_centroids(points: np.ndarray, n_lists: int) -> np.ndarray:
    """Fit up to ``n_lists`` centroids with similar cluster sizes. Centroids with nearby indices are close in space.

    Bisecting 2-means splits the points by rank, so each posting list gets an equal share regardless of density. A few
    k-means iterations then refine the cluster boundaries and drop empty clusters.
    """
    centroids = np.array(_bisect_points(points, n_lists))
    for _ in range(REFINING_STEPS):
        blocks = row_blocks(len(points), len(centroids))
        nearest = np.concatenate(
            [(points[block] @ centroids.T).argmax(axis=1) for block in blocks]
        )
        order = np.argsort(nearest, kind="stable")
        centroids = l2_normalize(
            np.add.reduceat(
                points[order], np.unique(nearest[order], return_index=True)[1]
            )
        )
    return centroids


def _bisect_points(points: np.ndarray, n_lists: int) -> list[np.ndarray]:
    centre = points.mean(axis=0)
    if n_lists == 1:
        return [l2_normalize(centre)]
    split_index = len(points) * (n_lists // 2) // n_lists
    axis = points[np.argmin(points @ centre)] - centre
    for _ in range(SPLIT_STEPS):
        low, high = np.split(
            points[np.argpartition(points @ axis, split_index)], [split_index]
        )
        axis = high.mean(axis=0) - low.mean(axis=0)
    return _bisect_points(low, n_lists // 2) + _bisect_points(
        high, n_lists - n_lists // 2
    )


def assign_posting_lists(
    points: np.ndarray, centroids: np.ndarray, max_copies: int, ratio: float
) -> list[np.ndarray]:
    """Assign each point to its nearest centroid's posting list and to others within ``ratio`` times that distance.

    A centroid is skipped if it is closer to a selected centroid than to the point, as both tend to be probed together.
    """
    assignments = []
    n_candidates = min(2 * max_copies, len(centroids))
    for block in row_blocks(
        len(points), max(len(centroids), n_candidates * centroids.shape[1])
    ):
        cosines = points[block] @ centroids.T
        nearest = np.argpartition(-cosines, n_candidates - 1, axis=1)[:, :n_candidates]
        nearest = np.take_along_axis(
            nearest, np.lexsort([nearest, -np.take_along_axis(cosines, nearest, 1)]), 1
        )
        distances = cosines_to_distances(np.take_along_axis(cosines, nearest, 1))
        centroid_distances = cosines_to_distances(
            centroids[nearest] @ centroids[nearest].transpose(0, 2, 1)
        )
        selected = distances <= ratio * distances[:, :1]
        for n in range(1, n_candidates):
            redundant = (
                selected[:, :n] & (centroid_distances[:, n, :n] < distances[:, n, None])
            ).any(axis=1)
            selected[:, n] &= ~redundant & (selected[:, :n].sum(axis=1) < max_copies)
        assignments += np.split(nearest[selected], np.cumsum(selected.sum(axis=1))[:-1])
    return assignments


@dataclass(frozen=True)
class CentroidGraph:
    """A nearest-neighbour graph over centroids. ``sizes`` counts vectors by their nearest centroid."""

    centroids: np.ndarray
    sizes: np.ndarray
    neighbours: list[np.ndarray]

    @classmethod
    def of(cls, centroids: np.ndarray, sizes: np.ndarray) -> "CentroidGraph":
        """Build an undirected k-NN graph, adding a ring through all centroids to keep it connected."""
        n = len(centroids)
        degree = min(GRAPH_DEGREE + 1, len(centroids))
        cosines = (centroids[block] @ centroids.T for block in row_blocks(n, n))
        nearest = [
            np.argpartition(-block, degree - 1)[:, :degree].copy() for block in cosines
        ]
        targets = np.column_stack(
            [np.concatenate(nearest), np.roll(np.arange(n), 1)]
        ).ravel()
        sources = np.repeat(np.arange(n), degree + 1)
        edges = np.unique(np.r_[sources * n + targets, targets * n + sources])
        return cls(
            centroids,
            sizes,
            np.split(edges % n, np.searchsorted(edges, n * np.arange(1, n))),
        )

    def select(self, query: np.ndarray, ratio: float, min_vectors: int) -> np.ndarray:
        """Select posting lists within ``ratio`` times the nearest distance, widening to cover ``min_vectors``.

        A beam search finds the nearest centroids, then expands as far as the ratio allows.
        """
        visited = np.arange(
            0, len(self.centroids), max(1, len(self.centroids) // N_ENTRY_POINTS)
        )
        dists = cosines_to_distances(self.centroids[visited] @ query)
        pending = np.ones(len(visited), bool)
        unvisited = np.ones(len(self.centroids), bool)
        unvisited[visited] = False
        for scale in (1.0, ratio):
            while True:
                order = np.argsort(dists)
                cutoff = np.searchsorted(
                    np.cumsum(self.sizes[visited[order]]), min_vectors
                )
                radius = max(
                    scale * dists[order[0]],
                    dists[order[cutoff]] if cutoff < len(order) else np.inf,
                )
                frontier = pending & (
                    dists <= max(radius, dists[order[:BEAM_WIDTH][-1]])
                )
                if not frontier.any():
                    break
                candidates = np.concatenate(
                    [self.neighbours[node] for node in visited[frontier].tolist()]
                )
                new_nodes = np.flatnonzero(
                    np.bincount(candidates[unvisited[candidates]])
                )
                unvisited[new_nodes] = False
                visited = np.concatenate([visited, new_nodes])
                dists = np.concatenate(
                    [dists, cosines_to_distances(self.centroids[new_nodes] @ query)]
                )
                pending = np.concatenate(
                    [pending & ~frontier, np.ones(len(new_nodes), bool)]
                )
        return visited[dists <= radius]
