"""The part of a vector index that every task holds in memory: centroids and their search graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from daybook.llm.arrays import RaggedArray, lengths_to_offsets

_MAX_DISTANCES_PER_CHUNK = 1 << 20
_GRAPH_DEGREE = 16
_SPLIT_STEPS = 4
_REFINING_STEPS = 8

# Prune a centroid if its distance to a selected centroid is below this fraction of its distance to the vector.
_REPLICA_PRUNING_RATIO = 0.3


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product. Fast, but loses precision for close pairs."""
    return np.maximum(
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T, 0
    )


def iter_chunks(rows: np.ndarray, elements_per_row: int) -> Iterator[np.ndarray]:
    chunk_size = max(_MAX_DISTANCES_PER_CHUNK // max(elements_per_row, 1), 1)
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )


def find_nearest(
    vectors: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each vector's ``k`` nearest targets, nearest first."""
    k = min(k, len(targets))
    results = []
    for chunk in iter_chunks(vectors, len(targets)):
        distances = squared_distances(chunk, targets)
        top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
        top_k = np.take_along_axis(
            top_k, np.take_along_axis(distances, top_k, 1).argsort(axis=1), 1
        )
        results.append((top_k, np.take_along_axis(distances, top_k, 1)))
    return tuple(map(np.concatenate, zip(*results)))


def fit_balanced_centroids(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit up to ``n_clusters`` centroids that split the distinct ``sample`` vectors into roughly equal clusters.

    Centroids are initialised by recursive 2-means bisection, then refined by k-means iterations
    that penalise oversized clusters to keep the sizes balanced.
    """
    centroids = np.array(list(_bisect_clusters(sample, n_clusters)))
    size_penalties = np.zeros(n_clusters)
    for _ in range(_REFINING_STEPS):
        candidates, distances = find_nearest(sample, centroids, 8)
        assignments = candidates[
            np.arange(len(sample)),
            (distances * np.exp(size_penalties[candidates])).argmin(axis=1),
        ]
        sizes = np.bincount(assignments, minlength=n_clusters)
        sums = np.stack(
            [np.bincount(assignments, column, n_clusters) for column in sample.T],
            axis=1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        size_penalties += 0.03 * np.log((sizes + 1) / (sizes.mean() + 1))
    return centroids[np.unique(find_nearest(sample, centroids, 1)[0])]


def _bisect_clusters(vectors: np.ndarray, n_clusters: int) -> Iterator[np.ndarray]:
    if n_clusters == 1:
        yield vectors.mean(axis=0)
        return
    split_index = len(vectors) * (n_clusters // 2) // n_clusters
    direction = vectors[-1] - vectors[0]
    for _ in range(_SPLIT_STEPS):
        low, high = np.split(
            vectors[np.argpartition(vectors @ direction, split_index)], [split_index]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    yield from _bisect_clusters(low, n_clusters // 2)
    yield from _bisect_clusters(high, n_clusters - n_clusters // 2)


def assign_posting_lists(
    vectors: np.ndarray, centroids: np.ndarray, replicas: int, ratio: float
) -> RaggedArray:
    """Assign each vector to the posting lists of its nearest centroid and others at most ``ratio`` times as far.

    A centroid is pruned if it is much closer to an already selected centroid than to the vector,
    because a query that probes one of the two lists will usually probe the other as well.
    """
    candidates, distances = find_nearest(vectors, centroids, replicas)
    is_selected = distances <= ratio**2 * distances[:, :1]
    for rows in iter_chunks(
        np.arange(len(vectors)), candidates.shape[1] * vectors.shape[1]
    ):
        points = centroids[candidates[rows]]
        squared_norms = (points**2).sum(axis=2)
        pairwise_distances = (
            squared_norms[:, :, None]
            + squared_norms[:, None, :]
            - 2 * points @ points.transpose(0, 2, 1)
        )
        for rank in range(1, candidates.shape[1]):
            is_redundant = is_selected[rows, :rank] & (
                pairwise_distances[:, rank, :rank]
                < _REPLICA_PRUNING_RATIO**2 * distances[rows, rank, None]
            )
            is_selected[rows, rank] &= ~is_redundant.any(axis=1)
    return RaggedArray(
        candidates[is_selected], lengths_to_offsets(is_selected.sum(axis=1))
    )


def _select_entry_points(knn_indices: np.ndarray) -> np.ndarray:
    """Select evenly spaced entry points, adding more until every node is one or has one as a nearest neighbour.

    One entry point per connected component is not enough: an outlier centroid can connect two
    clusters while being too far from either for a search to traverse it.
    """
    is_entry = np.zeros(len(knn_indices), bool)
    is_entry[:: max(int(len(knn_indices) ** 0.5), 1)] = True
    for node, neighbours in enumerate(knn_indices):
        is_entry[node] |= not is_entry[neighbours].any()
    return np.flatnonzero(is_entry)


class CentroidGraph:
    """An undirected k-nearest-neighbour graph of centroids, with ring edges to guarantee connectivity.

    Every centroid is within one k-NN hop of an entry point, so searches can reach even isolated clusters.
    """

    def __init__(self, centroids: np.ndarray, sample: np.ndarray) -> None:
        self.centroids = centroids
        n_nodes = len(centroids)
        assignments, distances = (
            result.ravel() for result in find_nearest(sample, centroids, 1)
        )
        self._spreads = np.bincount(assignments, distances, n_nodes) / np.maximum(
            np.bincount(assignments, minlength=n_nodes), 1
        )
        nodes = np.arange(n_nodes)
        knn_indices = find_nearest(centroids, centroids, _GRAPH_DEGREE + 1)[0]
        neighbours = np.column_stack([knn_indices, np.roll(nodes, 1)])
        sources, targets = np.divmod(
            np.union1d(
                nodes[:, None] * n_nodes + neighbours,
                neighbours * n_nodes + nodes[:, None],
            ),
            n_nodes,
        )
        self._links = RaggedArray(targets, lengths_to_offsets(np.bincount(sources)))
        self._entries = _select_entry_points(knn_indices)

    def lists_for(self, query: np.ndarray, ratio: float, min_lists: int) -> np.ndarray:
        """Return the indices of the posting lists to probe for ``query``.

        Selects the ``min_lists`` nearest centroids and all those at most ``ratio`` times as far as the
        second nearest. The nearest is a poor baseline because the query or its duplicates may have
        biased it towards the query. A list of near-duplicates can have a distant centroid but nearby
        members, so a list is also selected if its members are on average as close as those of the
        nearest centroid. The search expands every centroid that meets these criteria relative to the
        best candidates found so far.
        """
        visited = self._entries[:0]
        distances = np.empty(0)
        expanded = np.empty(0, bool)
        frontier = self._entries
        while len(frontier):
            visited = np.append(visited, frontier)
            distances = np.append(
                distances, np.linalg.norm(self.centroids[frontier] - query, axis=1)
            )
            expanded = np.append(expanded, np.zeros(len(frontier), bool))
            nearest_distances = np.sort(distances)[:min_lists]
            is_selected = (distances <= nearest_distances[-1]) | (
                distances / ratio <= nearest_distances[:2].max()
            )
            member_distances = distances**2 + self._spreads[visited]
            is_selected |= member_distances <= member_distances[distances.argmin()]
            frontier = np.setdiff1d(
                self._links.take(visited[is_selected & ~expanded]).values, visited
            )
            expanded |= is_selected
        return np.sort(visited[is_selected])
