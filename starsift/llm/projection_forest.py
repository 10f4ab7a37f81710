"""A forest of random-projection trees over unit vectors."""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import islice

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of hyperplanes, indexed by tree and node.

    Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``. Leaf ids are unique
    across all trees.
    """

    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_trees: int, depth: int, seed: int) -> "Forest":
        """Split each node at the median along the line through two random points from that node."""
        rng = np.random.default_rng(seed)
        n_leaves = 1 << depth
        dimension = sample.shape[1]
        normals = np.zeros((n_trees, n_leaves, dimension), np.float32)
        offsets = np.zeros((n_trees, n_leaves), np.float32)
        for tree in range(n_trees):
            indices = rng.permutation(len(sample))[: len(sample) // n_leaves * n_leaves]
            for level in range(depth):
                indices = rng.permuted(indices.reshape(1 << level, -1), axis=1)
                points = sample[indices]
                mid = indices.shape[1] // 2
                directions = points[:, 0] - points[:, 1]
                directions /= np.maximum(
                    np.linalg.norm(directions, axis=1, keepdims=True), 1e-30
                )
                projections = (points @ directions[:, :, None])[:, :, 0]
                sort_order = np.argsort(projections, axis=1)
                median_pair = np.take_along_axis(
                    projections, sort_order[:, mid - 1 : mid + 1], axis=1
                )
                nodes = slice(1 << level, 2 << level)
                normals[tree, nodes], offsets[tree, nodes] = (
                    directions,
                    median_pair.mean(axis=1),
                )
                indices = np.take_along_axis(indices, sort_order, axis=1)
        return cls(normals, offsets)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in every tree."""
        n_trees, n_leaves = self.offsets.shape
        vectors, nodes = vectors.astype(np.float32), np.ones(
            (n_trees, len(vectors)), np.int32
        )
        for normals, offsets, node in zip(self.normals, self.offsets, nodes):
            for _ in range(n_leaves.bit_length() - 1):
                node += node + (
                    np.einsum("ij,ij->i", vectors, normals[node]) > offsets[node]
                )
        return nodes.T + n_leaves * np.arange(-1, n_trees - 1, dtype=np.int32)

    def first_leaves(self, queries: np.ndarray, count: int) -> list[np.ndarray]:
        """Return the first ``count`` leaves to probe for each query."""
        return [
            np.fromiter(islice(self.visit(query), count), np.int32) for query in queries
        ]

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-first order, using one priority queue shared by all trees.

        A subtree's priority is the sum of the squared distances to the hyperplanes that separate
        it from the query.
        """
        n_trees, n_leaves = self.offsets.shape
        margins = (self.normals @ query.astype(np.float32) - self.offsets).tolist()
        queue = [(0.0, 1, tree) for tree in range(n_trees)]
        while queue:
            cost, node, tree = heappop(queue)
            while node < n_leaves:
                margin = margins[tree][node]
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + margin * margin, node ^ 1, tree))
            yield (tree - 1) * n_leaves + node
