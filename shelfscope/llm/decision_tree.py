"""A small decision tree for tables of a few rows."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass
class Tree:
    """A leaf with its label, or a test: feature < limit goes below, the rest above."""

    label: int
    feature: int = -1
    limit: float = 0.0
    below: Tree | None = None
    above: Tree | None = None

    def predict(self, row: tuple) -> int:
        node = self
        while node.below:
            node = node.below if row[node.feature] < node.limit else node.above
        return node.label


def _impurity(labels: list[int]) -> float:
    """Gini impurity times the number of rows."""
    return 2 * sum(labels) * (len(labels) - sum(labels)) / len(labels)


def train(rows: list[tuple], labels: list[int], depth: int = 5) -> Tree:
    """Split by the test that leaves the least impurity, until leaves are pure or `depth` is reached."""
    tree = Tree(int(2 * sum(labels) >= len(labels)))
    best = _impurity(labels) - 1e-9
    for feature in range(len(rows[0])) if depth else ():
        values = sorted({row[feature] for row in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            sides = [[y for x, y in zip(rows, labels) if (x[feature] < limit) == side] for side in (True, False)]
            if (left := sum(map(_impurity, sides))) < best:
                best, tree.feature, tree.limit = left, feature, limit
    if tree.feature >= 0:
        sides = [[(x, y) for x, y in zip(rows, labels) if (x[tree.feature] < tree.limit) == side] for side in (True, False)]
        tree.below, tree.above = (train(*map(list, zip(*side)), depth - 1) for side in sides)
    return tree
