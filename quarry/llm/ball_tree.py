"""Exact highest inner products of sparse vectors by a ball tree.

Vectors that lie close together share a node, which knows their centroid and
the distance of the farthest one. No vector of a node can reach more than the
query's product with the centroid plus the query's length times that distance.
A search opens the most promising node first and ends when no node left can
reach what has been found.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np


class SparseRows:
    """Rows of (place, value) pairs, none of them empty."""

    def __init__(self, sizes: np.ndarray, places: np.ndarray, values: np.ndarray):
        self.sizes, self.places, self.values = sizes, places, values
        self.starts = np.cumsum(sizes) - sizes

    def __len__(self) -> int:
        return len(self.sizes)

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = self.sizes[rows]
        index = np.repeat(self.starts[rows] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return SparseRows(sizes, self.places[index], self.values[index])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * dense[self.places], self.starts)


class BallTree:
    """Nodes over integer vectors of ``width`` places.

    ``scale`` stretches the space in which distances are measured, place by
    place. It changes no result, only how tight the bounds are.
    """

    def __init__(self, ids: np.ndarray, rows: SparseRows, width: int, scale: np.ndarray, leaf: int = 128):
        self.width, self.scale, self.leaf = width, scale, leaf
        self.centroids: list[np.ndarray] = []
        self.radii: list[float] = []
        self.parts: list[tuple] = []  # ids and rows of a leaf, or numbers of two nodes
        if len(rows):
            self.grow(ids, rows, SparseRows(rows.sizes, rows.places, rows.values * scale[rows.places]))
        self.centres = np.array(self.centroids).reshape(-1, width)

    def grow(self, ids: np.ndarray, rows: SparseRows, points: SparseRows) -> int:
        lengths = np.add.reduceat(points.values ** 2, points.starts)

        def distances(point: np.ndarray) -> np.ndarray:
            return np.maximum(lengths - 2 * points.dot(point) + point @ point, 0)

        centroid = np.bincount(points.places, points.values, self.width) / len(points)
        from_centre = distances(centroid)
        node = len(self.parts)
        self.centroids.append(centroid)
        # rounding errors are far below a millionth of the lengths that they come from
        self.radii.append(float(np.sqrt(from_centre.max() + 1e-6 * lengths.max())))
        self.parts.append((ids, rows))
        if len(ids) > self.leaf:
            # two vectors far apart draw the others to their sides
            def dense(row: int) -> np.ndarray:
                one = points.take(np.array([row]))
                return np.bincount(one.places, one.values, self.width)

            first = distances(dense(int(from_centre.argmax())))
            side = first - distances(dense(int(first.argmax())))
            order = np.argsort(side, kind="stable")
            # at least a quarter goes to each side, so that trees stay flat also over equal vectors
            cut = int(np.clip(np.searchsorted(side[order], 0), len(ids) // 4, len(ids) - len(ids) // 4))
            self.parts[node] = tuple(self.grow(ids[part], rows.take(part), points.take(part)) for part in (order[:cut], order[cut:]))
        return node

    def search(self, places: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (ids and scores, highest first) with what this tree has to add for a query; ties go to smaller ids."""
        if not self.parts:
            return best
        scaled = weights / self.scale[places]
        bounds = self.centres[:, places] @ scaled + np.sqrt(scaled @ scaled) * np.array(self.radii)
        bounds = bounds * (1 + 1e-9) + 1  # above any error of rounding
        dense = np.zeros(self.width, np.int64)
        dense[places] = weights
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heappop(queue)
            if len(best[0]) == k and -bound < best[1][-1]:
                break
            first, second = self.parts[node]
            if isinstance(first, int):
                for part in (first, second):
                    heappush(queue, (-bounds[part], part))
                continue
            scores = second.dot(dense)
            found = np.flatnonzero(scores >= (best[1][-1] if len(best[0]) == k else 1))
            if len(found):
                ids, scores = np.concatenate((best[0], first[found])), np.concatenate((best[1], scores[found]))
                order = np.lexsort((ids, -scores))[:k]
                best = ids[order], scores[order]
        return best
