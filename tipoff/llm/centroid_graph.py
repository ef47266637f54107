"""Centroid proximity graph: the part of a vector index held in memory on every worker."""

import math

import numpy as np

_BISECTION_STEPS = 4
_K_MEANS_STEPS = 3
_ROWS_PER_BATCH = 1024

# Nearest neighbours linked to each centroid. Also the minimum number of nodes a search expands.
_DEGREE = 16

# Clip components so their squares cannot overflow. This is safe as centroids only route vectors.
_MAX_MAGNITUDE = 1e150


def squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product, at a small cost in precision."""
    points, targets = (
        np.clip(matrix, -_MAX_MAGNITUDE, _MAX_MAGNITUDE) for matrix in (points, targets)
    )
    sq_distances = points @ (-2 * targets.T)
    sq_distances += np.square(points).sum(axis=1)[:, None]
    sq_distances += np.square(targets).sum(axis=1)
    return np.maximum(sq_distances, 0, out=sq_distances)


def _find_k_nearest(
    points: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's `k` nearest targets, nearest first."""
    indices = []
    distances = []
    k = min(k, len(targets))
    for start in range(0, len(points), _ROWS_PER_BATCH):
        sq_distances = squared_distances(
            points[start : start + _ROWS_PER_BATCH], targets
        )
        rows = np.arange(len(sq_distances))[:, None]
        nearest = sq_distances.argpartition(k - 1, axis=1)[:, :k]
        indices.append(nearest[rows, sq_distances[rows, nearest].argsort(axis=1)])
        distances.append(np.sqrt(sq_distances[rows, indices[-1]]))
    return np.vstack(indices), np.vstack(distances)


def _bisecting_k_means(points: np.ndarray, n_clusters: int) -> list[np.ndarray]:
    """Compute the centroids of equal-sized clusters by recursive, size-constrained 2-means."""
    if n_clusters == 1:
        return [points.mean(axis=0)]
    n_left = n_clusters // 2
    left_size = len(points) * n_left // n_clusters
    direction = points[0] - points.mean(axis=0)
    for _ in range(_BISECTION_STEPS):
        left, right = np.split(
            points[(points @ direction).argpartition(left_size)], [left_size]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisecting_k_means(left, n_left) + _bisecting_k_means(
        right, n_clusters - n_left
    )


def fit_balanced_centroids(sample: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit about `n_centroids` centroids with balanced cluster sizes, so dense regions get more.

    Initializes by bisection, then runs k-means iterations that bisect any oversized cluster again.
    """
    sample = np.clip(sample, -_MAX_MAGNITUDE, _MAX_MAGNITUDE)
    centroids = _bisecting_k_means(sample, n_centroids)
    for _ in range(_K_MEANS_STEPS):
        assignments = _find_k_nearest(sample, np.array(centroids), 1)[0][:, 0]
        order = assignments.argsort(kind="stable")
        centroids = []
        for cluster in np.split(
            sample[order], np.flatnonzero(np.diff(assignments[order])) + 1
        ):
            centroids += _bisecting_k_means(
                cluster, max(1, round(len(cluster) * n_centroids / len(sample)))
            )
    return np.array(centroids)


class CentroidGraph:
    """Undirected nearest-neighbour graph of centroids, with skip links at offsets 1, 2, 4, ...

    Centroids that are adjacent in bisection order are close in space, so the skip links cover all
    distance scales. They also guarantee that the graph is connected.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        skip_offsets = 2 ** np.arange(len(centroids).bit_length())
        skip_targets = (np.arange(len(centroids))[:, None] + skip_offsets) % len(
            centroids
        )
        targets = np.hstack(
            [_find_k_nearest(centroids, centroids, _DEGREE + 1)[0], skip_targets]
        )
        directed_edges = np.stack(
            [np.indices(targets.shape)[0], targets], axis=2
        ).reshape(-1, 2)
        sources, targets = np.unique(
            np.vstack([directed_edges, directed_edges[:, ::-1]]), axis=0
        ).T
        self.links = np.split(targets, np.flatnonzero(np.diff(sources)) + 1)

    def lists_of(
        self, vectors: np.ndarray, ratio: float, max_replicas: int
    ) -> list[np.ndarray]:
        """Assign each vector to the posting lists within `ratio` times its nearest distance."""
        list_ids, distances = _find_k_nearest(vectors, self.centroids, max_replicas)
        is_assigned = distances <= ratio * distances[:, :1]
        return [row[mask] for row, mask in zip(list_ids, is_assigned)]

    def lists_for(
        self, query: np.ndarray, ratio: float, list_sizes: np.ndarray, min_vectors: int
    ) -> np.ndarray:
        """Find the posting lists within `ratio` times the nearest distance by best-first search.

        If `list_sizes` shows that the nearest list is the primary list of fewer than `min_vectors`
        vectors, the ratio applies to the first list at which the cumulative size reaches that many.
        """
        query = np.clip(query, -_MAX_MAGNITUDE, _MAX_MAGNITUDE)
        is_visited, is_expanded = np.zeros((2, len(self.centroids)), bool)
        visited = np.zeros(0, np.int64)
        distances = np.zeros(0)
        new_nodes = np.arange(0, len(is_visited), math.isqrt(len(is_visited)))
        beam_width = 2
        while True:
            is_visited[new_nodes] = True
            distances = np.append(
                distances, np.linalg.norm(self.centroids[new_nodes] - query, axis=1)
            )
            order = distances.argsort(kind="stable")
            visited = np.append(visited, new_nodes)[order]
            distances = distances[order]
            cutoff_index = np.cumsum(list_sizes[visited]).searchsorted(min_vectors)
            radius = (
                ratio * distances[cutoff_index]
                if cutoff_index < len(visited)
                else np.inf
            )
            n_in_radius = distances.searchsorted(radius, "right")
            candidates = visited[: max(n_in_radius, _DEGREE)]
            frontier = candidates[~is_expanded[candidates]][:beam_width]
            if not len(frontier):
                return visited[:n_in_radius]
            is_expanded[frontier], beam_width = True, min(
                2 * beam_width, len(is_visited)
            )
            neighbours = np.concatenate([self.links[node] for node in frontier])
            new_nodes = np.unique(neighbours[~is_visited[neighbours]])
