"""A multiway hyperplane tree over vectors, used to leave out what a search can't reach.

Each node has a few split points, and a vector belongs below the nearest one.
For every split point the node knows how near and how far the vectors of each
sibling subtree lie.  A search asks for scores (inner products) in windows;
with the lengths of the vectors, a window is a ring of distances around the
query, and a subtree whose ranges no ring meets can't hold a result.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

FANOUT = 16


@dataclass
class Node:
    """Split points with what lies below them: another node's number, or ``-1 - leaf``."""

    points: np.ndarray
    below: list[int] = field(default_factory=list)
    # Distances from split point i to the vectors below j, and squared lengths of those vectors.
    near: np.ndarray | None = None
    far: np.ndarray | None = None
    short: np.ndarray | None = None
    long: np.ndarray | None = None


def squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(squares(vectors)[:, None] + squares(points) - 2 * vectors @ points.T, 0))


class HyperplaneTree:
    """Splits a sample until no leaf has more than ``leaf_points`` of it or all its points are equal."""

    def __init__(self, sample: np.ndarray, leaf_points: int) -> None:
        self.nodes: list[Node] = []
        self.leaves = 0
        self.root = self._grow(sample, leaf_points)

    def _grow(self, sample: np.ndarray, leaf_points: int) -> int:
        points = spread_points(sample) if len(sample) > leaf_points else sample[:0]
        if len(points) < 2:
            self.leaves += 1
            return -self.leaves
        node = Node(points)
        self.nodes.append(node)
        number, nearest = len(self.nodes) - 1, distances(sample, points).argmin(axis=1)
        node.below = [self._grow(sample[nearest == k], leaf_points) for k in range(len(points))]
        return number

    def walk(self, vectors: np.ndarray):
        """``(node number, rows of vectors, distances, nearest split point)`` for every node that some vector visits."""
        todo = [(self.root, np.arange(len(vectors)))]
        while todo:
            number, rows = todo.pop()
            if number >= 0 and len(rows):
                found = distances(vectors[rows], self.nodes[number].points)
                nearest = found.argmin(axis=1)
                yield number, rows, found, nearest
                todo += [(below, rows[nearest == k]) for k, below in enumerate(self.nodes[number].below)]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        leaves = np.zeros(len(vectors), dtype=np.int32)
        for number, rows, _, nearest in self.walk(vectors):
            below = np.array(self.nodes[number].below)[nearest]
            leaves[rows[below < 0]] = -1 - below[below < 0]
        return leaves

    def ranges(self, vectors: np.ndarray) -> list[dict]:
        """What ``vectors`` contribute to the ranges: one entry per node, split point and subtree."""
        found, lengths = [], squares(vectors)
        for number, rows, apart, nearest in self.walk(vectors):
            for below in np.unique(nearest).tolist():
                own = nearest == below
                for point, near, far in zip(range(apart.shape[1]), apart[own].min(axis=0), apart[own].max(axis=0)):
                    found.append({"node": number, "point": point, "below": below, "near": near, "far": far,
                                  "short": lengths[rows[own]].min(), "long": lengths[rows[own]].max()})
        return found

    def learn(self, ranges: list[dict]) -> None:
        """Take over the ranges of all vectors; subtrees without any are never searched."""
        for node in self.nodes:
            size = len(node.points)
            node.near, node.far = np.full((size, size), np.inf), np.full((size, size), -np.inf)
            node.short, node.long = np.full(size, np.inf), np.full(size, -np.inf)
        for line in ranges:
            node, at = self.nodes[line["node"]], (line["point"], line["below"])
            node.near[at], node.far[at] = line["near"], line["far"]
            node.short[at[1]], node.long[at[1]] = line["short"], line["long"]

    def reached(self, queries: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(query, leaf)`` pairs such that the leaf may hold a score in one of the query's windows.

        ``lowest`` and ``highest`` hold one window per column.
        """
        pairs, lengths = [], squares(queries)
        todo = [(self.root, np.flatnonzero((lowest <= highest).any(axis=1)))]
        while todo:
            number, rows = todo.pop()
            if number < 0 or not len(rows):
                pairs.append((rows, np.full(len(rows), -1 - number)))
                continue
            node = self.nodes[number]
            apart = distances(queries[rows], node.points)[:, :, None]
            with np.errstate(invalid="ignore"):
                least = np.maximum(np.maximum(apart - node.far, node.near - apart), 0).max(axis=1)
                most = (apart + node.far).min(axis=1)
                # Scores are whole numbers; the slack covers rounding.
                slack = 0.5 + 1e-7 * (lengths[rows, None] + node.long)
                best = (lengths[rows, None] + node.long - least ** 2) / 2 + slack
                worst = (lengths[rows, None] + node.short - most ** 2) / 2 - slack
                alive = ((best[:, :, None] >= lowest[rows, None]) & (worst[:, :, None] <= highest[rows, None])
                         & (lowest <= highest)[rows, None]).any(axis=2) & (node.long >= 0)
            todo += [(below, rows[alive[:, k]]) for k, below in enumerate(node.below)]
        return tuple(np.concatenate(part) for part in zip(*pairs))


def spread_points(sample: np.ndarray) -> np.ndarray:
    """Up to ``FANOUT`` split points far from each other, chosen among the first points that differ, three times as many."""
    _, first = np.unique(sample, axis=0, return_index=True)
    candidates = sample[np.sort(first)[:3 * FANOUT]]
    apart = distances(candidates, candidates)
    chosen = [0]
    while len(chosen) < min(FANOUT, len(candidates)):
        chosen.append(int(apart[chosen].min(axis=0).argmax()))
    return candidates[chosen]
