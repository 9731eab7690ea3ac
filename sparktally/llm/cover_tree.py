"""A cover tree over vectors, and the search of two such trees for highest inner products.

Each node covers its rows by a centre, one of them, and a radius. Its children's centres
lie further apart than half that radius and cover the rows within it. Vectors without
such a structure stay in one leaf, as they do where nodes get small, and leaves are
compared as products of matrices.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from sparktally.llm.vectors import best

#: Rows that a node is not divided below, and rows a child must hold on average.
LEAF, CHILD = 64, 8
#: Rows that a node is first tried on, to see whether it has a structure.
TRIAL = 2048
#: Scores worked out at a time.
SLICE_SCORES = 4 << 20


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def spread_centres(points: np.ndarray, apart: float, most: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Rows that lie more than ``apart`` from each other and within it of all others, and each row's nearest one.

    None if that takes more than ``most`` of them.
    """
    squares = np.einsum("ij,ij->i", points, points, dtype=np.float64)
    distance, nearest, centres = np.full(len(points), np.inf), np.zeros(len(points), np.int64), []
    while len(centres) < most:
        new = int(distance.argmax()) if centres else 0
        far = squares + squares[new] - 2.0 * (points @ points[new])
        nearest[far < distance] = len(centres)
        distance = np.minimum(distance, far)
        centres.append(new)
        if distance.max() <= apart**2:
            return np.array(centres), nearest
    return None


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None, leaf: int = LEAF) -> Node:
    """The tree over ``rows`` of ``points``; the first row is the centre."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    centre = own[0].astype(np.float64)
    radius = float(np.sqrt(np.square(own - own[0], dtype=np.float64).sum(1).max()))
    node = Node(rows, centre, radius)
    if len(rows) > leaf and radius > 0:
        trial = own[:: -(-len(own) // TRIAL)]
        if spread_centres(trial, radius / 2, max(2, len(trial) // CHILD)) is not None:
            found = spread_centres(own, radius / 2, max(2, len(own) // CHILD))
            if found is not None:
                centres, nearest = found
                order = np.argsort(nearest, kind="stable")
                parts = np.split(order, np.searchsorted(nearest[order], np.arange(1, len(centres))))
                parts = [np.concatenate([[c], part[part != c]]) for c, part in zip(centres, parts)]
                node.children = [cover_tree(points, rows[part], leaf) for part in parts]
    return node


def highest_products(a: np.ndarray, a_radius: np.ndarray, b: np.ndarray, b_radius: np.ndarray) -> np.ndarray:
    """What no inner product of a vector within the radius of a row of ``a`` and one of ``b`` exceeds."""
    lengths = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    bound = a @ b.T + np.outer(a_radius, lengths[1]) + np.outer(lengths[0], b_radius) + np.outer(a_radius, b_radius)
    return bound * (1 + 1e-9 * np.sign(bound)) + 0.5  # scores are whole numbers; this covers rounding


class Search:
    """The ``k`` best rows of ``b`` for each row of ``a``, by inner product, ties by smaller id.

    ``least`` holds what each row of ``a`` must reach, and rises with what is found. Rows
    with the same id are not compared.
    """

    def __init__(self, a: np.ndarray, a_ids: np.ndarray, b: np.ndarray, b_ids: np.ndarray, k: int, least: np.ndarray):
        self.a, self.a_ids, self.b, self.b_ids, self.k = a, a_ids, b, b_ids, k
        self.least = least.astype(np.float64)
        self.scores = np.full((len(a), k), -np.inf)
        self.ids = np.zeros((len(a), k), np.int64)
        #: Products worked out.
        self.compared = 0

    def run(self) -> None:
        pairs = [(cover_tree(self.a), cover_tree(self.b))] if len(self.a) and len(self.b) else []
        while pairs:
            x, y = pairs.pop()
            if self._bounds([x], [y])[0, 0] < self.least[x.rows].min():
                continue
            if not x.children and not y.children:
                self._compare(x.rows, y.rows)
                continue
            # The wider node is divided; the most promising pair comes next, so that ``least`` rises early.
            if y.children and (y.radius >= x.radius or not x.children):
                order = np.argsort(self._bounds([x], y.children)[0])
                pairs += [(x, y.children[i]) for i in order]
            else:
                order = np.argsort(self._bounds(x.children, [y])[:, 0])
                pairs += [(x.children[i], y) for i in order]

    @staticmethod
    def _bounds(xs: list[Node], ys: list[Node]) -> np.ndarray:
        x, y = ((np.stack([n.centre for n in nodes]), np.array([n.radius for n in nodes])) for nodes in (xs, ys))
        return highest_products(*x, *y)

    def _compare(self, rows: np.ndarray, columns: np.ndarray) -> None:
        self.compared += len(rows) * len(columns)
        right, right_ids = self.b[columns], self.b_ids[columns]
        step = max(1, SLICE_SCORES // len(columns))
        for part in (rows[i : i + step] for i in range(0, len(rows), step)):
            scores = self.a[part] @ right.T
            scores[self.a_ids[part, None] == right_ids] = -np.inf
            scores[scores < self.least[part, None]] = -np.inf
            x, y = best(scores, right_ids, self.k)
            place = np.arange(len(x)) - np.searchsorted(x, x)
            new, new_ids = np.full((len(part), self.k), -np.inf), np.zeros((len(part), self.k), np.int64)
            new[x, place], new_ids[x, place] = scores[x, y], right_ids[y]
            scores, ids = np.concatenate([self.scores[part], new], 1), np.concatenate([self.ids[part], new_ids], 1)
            x, y = best(scores, ids, self.k)
            place = np.arange(len(x)) - np.searchsorted(x, x)
            self.scores[part] = -np.inf
            self.scores[part[x], place], self.ids[part[x], place] = scores[x, y], ids[x, y]
            self.least[part] = np.maximum(self.least[part], self.scores[part, -1])
