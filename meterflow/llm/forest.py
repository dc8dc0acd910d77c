"""A forest of random-projection trees over unit vectors, searched through one priority queue."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """All trees in one set of arrays. Node ``i`` sends a vector ``v`` to ``right[i]`` where
    ``v @ normals[i] > cuts[i]``, else to ``left[i]``. A negative child is leaf number ``-1 - child``."""

    roots: np.ndarray
    normals: np.ndarray
    cuts: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        at = np.tile(self.roots, (len(vectors), 1))
        row, tree = np.nonzero(at >= 0)
        while len(row):
            node = at[row, tree]
            right = np.einsum("ij,ij->i", vectors[row], self.normals[node]) > self.cuts[node]
            at[row, tree] = np.where(right, self.right[node], self.left[node])
            inner = at[row, tree] >= 0
            row, tree = row[inner], tree[inner]
        return -1 - at

    def search(self, vector: np.ndarray, n_leaves: int) -> list[int]:
        """The ``n_leaves`` most promising leaves of all trees.

        One queue holds the branches of all trees. A branch is as promising as the narrowest margin
        by which the vector lies on its side of the cuts above it; on the far side of a cut the
        margin is negative."""
        margins = self.normals @ vector - self.cuts if len(self.cuts) else self.cuts
        queue = [(-np.inf, int(r)) for r in self.roots]
        heapq.heapify(queue)
        found: list[int] = []
        while queue and len(found) < n_leaves:
            cost, node = heapq.heappop(queue)
            if node < 0:
                found.append(-1 - node)
                continue
            margin = float(margins[node])
            heapq.heappush(queue, (max(cost, -margin), int(self.right[node])))
            heapq.heappush(queue, (max(cost, margin), int(self.left[node])))
        return found


def grow(sample: np.ndarray, trees: int, leaf: int, seed: int = 5) -> Forest:
    """Trees whose leaves hold at most ``leaf`` of the sample's vectors.

    A node's direction is the difference of two of its vectors, and its cut their median, so both
    sides get half. Vectors that no cut can part stay together."""
    random = np.random.default_rng(seed)
    normals: list[np.ndarray] = []
    cuts: list[float] = []
    children: list[list[int]] = []
    leaves = 0

    def build(own: np.ndarray) -> int:
        nonlocal leaves
        if len(own) > leaf:
            for _ in range(5):
                a, b = sample[random.choice(own, 2, replace=False)]
                length = np.linalg.norm(a - b)
                if length < 1e-9:
                    continue
                normal = (a - b) / length
                along = sample[own] @ normal
                cut = float(np.median(along))
                right = along > cut
                if 0 < right.sum() < len(own):
                    node = len(cuts)
                    normals.append(normal)
                    cuts.append(cut)
                    children.append([0, 0])
                    children[node] = [build(own[~right]), build(own[right])]
                    return node
        leaves += 1
        return -leaves

    roots = [build(np.arange(len(sample))) for _ in range(trees)]
    left, right = np.array(children, dtype=np.int64).reshape(-1, 2).T
    return Forest(np.array(roots), np.array(normals).reshape(-1, sample.shape[1]), np.array(cuts), left, right)
