"""Hierarchical k-means tree over unit vectors, with best-bin-first traversal."""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

LLOYD_ITERATIONS = 10


class KMeansTree(NamedTuple):
    """K-means tree stored in breadth-first order, root first. Leaves are identified by node index.

    The children of node n are the nodes in [`children[n]`, `children[n + 1]`).
    """

    centres: np.ndarray
    children: np.ndarray

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest child at every level."""
        leaves = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            first, end = self.children[node : node + 2]
            if first == end:
                leaves[rows] = node
                continue
            nearest = _squared_distances(vectors[rows], self.centres[first:end]).argmin(
                axis=1
            )
            stack += [
                (first + child, rows[nearest == child]) for child in np.unique(nearest)
            ]
        return leaves

    def best_bins_first(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, starting with the vector's own leaf.

        Each subsequent descent starts from the nearest unexplored branch.
        """
        frontier = [(0.0, 0)]
        while frontier:
            _, node = heapq.heappop(frontier)
            while (first := self.children[node]) < (end := self.children[node + 1]):
                distances = _squared_distances(vector, self.centres[first:end]).tolist()
                (_, node), *siblings = sorted(zip(distances, range(first, end)))
                for branch in siblings:
                    heapq.heappush(frontier, branch)
            yield node

    def grafted(self, subtrees: Mapping[int, KMeansTree]) -> KMeansTree:
        """Return a new tree with each given leaf expanded into its subtree, renumbering nodes."""
        centroids = [self.centres[0]]
        children = [1]
        queue = deque([(self, 0)])
        while queue:
            tree, node = queue.popleft()
            if tree is self and node in subtrees:
                tree, node = subtrees[node], 0
            for child in range(*tree.children[node : node + 2]):
                centroids.append(tree.centres[child])
                queue.append((tree, child))
            children.append(len(centroids))
        return KMeansTree(np.array(centroids), np.array(children))


def fit_tree(
    sample: np.ndarray, branching: int, leaf_size: int, seed: int
) -> KMeansTree:
    """Split the sample until each leaf has at most `leaf_size` vectors or only identical ones."""
    rng = np.random.default_rng(seed)
    centroids = [np.zeros(sample.shape[1])]
    children = [1]
    queue = deque([sample])
    while queue:
        vectors = queue.popleft()
        clusters = (
            _fit_kmeans(vectors, branching, rng) if len(vectors) > leaf_size else []
        )
        if len(clusters) > 1:
            centroids += [cluster.mean(axis=0) for cluster in clusters]
            queue += clusters
        children.append(len(centroids))
    return KMeansTree(np.array(centroids), np.array(children))


def _fit_kmeans(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm with k-means++ initialization. Empty clusters are dropped."""
    seeds = []
    min_sq_distances = np.full(len(vectors), 4.0)
    while len(seeds) < num_clusters and min_sq_distances.any():
        seeds.append(
            vectors[
                rng.choice(len(vectors), p=min_sq_distances / min_sq_distances.sum())
            ]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((vectors - seeds[-1]) ** 2).sum(axis=1)
        )
    centroids = np.array(seeds)
    for _ in range(LLOYD_ITERATIONS):
        nearest = _squared_distances(vectors, centroids).argmin(axis=1)
        clusters = [vectors[nearest == label] for label in np.unique(nearest)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances from unit vectors to centroids."""
    return 1 + (centroids**2).sum(axis=1) - 2 * (vectors @ centroids.T)
