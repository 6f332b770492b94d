"""A tree of split points over vectors, searched by ranges of the inner product.

Each node has several split points, and a vector belongs below the nearest one. For every
split point the node stores how near and how far the vectors below each of its siblings
lie. A query looks for inner products in a window, which is a ring around the query; a
sibling whose distances to any split point rule out that ring is passed over.

Inner products only order vectors like distances if all have one length. So each vector
gets a further component that makes it as long as the longest, and queries get 0 there:
squared distance is then a constant less twice the inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

#: Split points of a node.
FAN = 16


def squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


@dataclass
class SplitTree:
    """``points`` is the sample of vectors that split points are picked from, ``longest`` the
    greatest squared length of all vectors. A node is split while its share of the sample
    stands for more than ``share`` of it."""

    points: np.ndarray
    longest: float
    share: float
    nodes: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    n_leaves: int = 0

    def __post_init__(self):
        self.points = np.asarray(self.points, float)
        self.root = self._grown(np.arange(len(self.points)))
        shape = (len(self.nodes), FAN, FAN)
        #: Least and greatest distance from split point i to what lies below split point j.
        self.nearest, self.farthest = np.full(shape, np.inf), np.full(shape, -np.inf)

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.longest - squares(vectors), 0))

    def distances(self, chosen: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """From each vector (rows) to each of the ``chosen`` points (columns)."""
        points = self.points[chosen]
        products = vectors @ points.T + np.outer(self._lifted(vectors), self._lifted(points))
        return np.sqrt(np.maximum(2 * (self.longest - products), 0))

    def _grown(self, members: np.ndarray) -> int:
        """Number of the node over these points; leaves are numbered down from -1."""
        chosen = self._spread(members) if len(members) > self.share * len(self.points) else []
        if len(chosen) < 2:
            self.n_leaves += 1
            return -self.n_leaves
        number, below = len(self.nodes), self.distances(chosen, self.points[members]).argmin(axis=1)
        self.nodes.append((chosen, np.empty(0)))
        children = np.array([self._grown(members[below == place]) for place in range(len(chosen))])
        self.nodes[number] = (chosen, children)
        return number

    def _spread(self, members: np.ndarray) -> np.ndarray:
        """Split points far from each other: each next one is farthest from those before."""
        chosen = [members[0]]
        gap = self.distances(members[:1], self.points[members])[:, 0]
        while len(chosen) < FAN and gap.max() > 1e-6 * (1 + self.longest) ** 0.5:
            chosen.append(members[gap.argmax()])
            gap = np.minimum(gap, self.distances(np.array(chosen[-1:]), self.points[members])[:, 0])
        return np.array(chosen)

    def _visits(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each node the vectors below it, their distances and their split points."""
        vectors, open_ = np.asarray(vectors, float), [(self.root, np.arange(len(vectors)))]
        while open_:
            number, members = open_.pop()
            if number < 0 or not len(members):
                continue
            chosen, children = self.nodes[number]
            distances = self.distances(chosen, vectors[members])
            below = distances.argmin(axis=1)
            yield number, members, distances, below
            open_ += [(child, members[below == place]) for place, child in enumerate(children)]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to, from 0."""
        found = np.full(len(vectors), -1 - self.root if self.root < 0 else 0)
        for number, members, _, below in self._visits(vectors):
            child = self.nodes[number][1][below]
            found[members[child < 0]] = -1 - child[child < 0]
        return found

    def measure(self, vectors: np.ndarray) -> None:
        """Widens the stored ranges to hold these vectors."""
        for number, _, distances, below in self._visits(vectors):
            for place in np.unique(below):
                own, points = distances[below == place], slice(0, distances.shape[1])
                for ranges, widen, end in ((self.nearest, np.minimum, own.min(0)), (self.farthest, np.maximum, own.max(0))):
                    ranges[number, points, place] = widen(ranges[number, points, place], end)

    def reached(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which leaves (columns) may hold an inner product from ``low`` to ``high`` with each
        query (rows)."""
        queries = np.asarray(queries, float)
        reach = squares(queries) + self.longest
        slack = 1e-6 * (1 + reach.max(initial=0)) ** 0.5
        far, near = (np.sqrt(np.maximum(reach - 2.0 * end, 0)) + wider for end, wider in ((low, slack), (high, -slack)))
        found = np.zeros((len(queries), self.n_leaves), bool)
        open_ = [(self.root, np.arange(len(queries)))]
        while open_:
            number, members = open_.pop()
            if number < 0:
                found[members, -1 - number] = True
                continue
            if not len(members):
                continue
            chosen, children = self.nodes[number]
            away = np.sqrt(np.maximum(reach[members, None] - 2 * queries[members] @ self.points[chosen].T, 0))
            for place, child in enumerate(children):
                nearest, farthest = (r[number, : len(chosen), place] for r in (self.nearest, self.farthest))
                least = np.maximum(away - farthest, nearest - away).max(axis=1)
                most = (away + farthest).min(axis=1)
                open_.append((child, members[(least <= far[members]) & (most >= near[members])]))
        return found
