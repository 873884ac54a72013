"""Small tree ensembles in numpy: a random forest and gradient boosting for yes-or-no labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Tree:
    """Nodes in breadth-first order; an inner node sends ``x[feature] <= limit`` to its left child."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), np.int64)
        while (inner := self.feature[node] >= 0).any():
            right = x[np.arange(len(x)), self.feature[node]] > self.limit[node]
            node = np.where(inner, 2 * node + 1 + right, node)
        return self.value[node]


def grow(
    x: np.ndarray, target: np.ndarray, weight: np.ndarray, depth: int, tried: int, random: np.random.Generator, least: int = 5
) -> Tree:
    """Fit ``target / weight`` by least squares, with ``tried`` random features at each split."""
    size = 2 ** (depth + 1) - 1
    tree = Tree(np.full(size, -1), np.zeros(size), np.zeros(size))
    rows: dict[int, np.ndarray] = {0: np.arange(len(x))}
    for node in range(size):
        if (own := rows.pop(node, None)) is None:
            continue
        total, mass = target[own].sum(), weight[own].sum()
        tree.value[node] = total / (mass + 1.0)
        best = total**2 / (mass + 1.0) + 1e-6
        if node >= size // 2 or len(own) < 2 * least:
            continue
        for f in random.permutation(x.shape[1])[:tried]:
            order = own[np.argsort(x[own, f], kind="stable")]
            sums, masses = np.cumsum(target[order])[:-1], np.cumsum(weight[order])[:-1]
            gain = sums**2 / (masses + 1.0) + (total - sums) ** 2 / (mass - masses + 1.0)
            gain[x[order[1:], f] == x[order[:-1], f]] = -1
            gain[: least - 1] = gain[len(gain) - least + 1 :] = -1
            if (k := int(gain.argmax())) >= 0 and gain[k] > best:
                best = gain[k]
                tree.feature[node], tree.limit[node] = f, (x[order[k], f] + x[order[k + 1], f]) / 2
        if tree.feature[node] >= 0:
            right = x[own, tree.feature[node]] > tree.limit[node]
            rows[2 * node + 1], rows[2 * node + 2] = own[~right], own[right]
    return tree


@dataclass
class Forest:
    """Mean vote of trees, each grown on a bootstrap sample."""

    trees: list[Tree]

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 6, seed: int = 7) -> Forest:
        random = np.random.default_rng(seed)
        tried = max(1, round(x.shape[1] ** 0.5))
        samples = [random.integers(0, len(x), len(x)) for _ in range(trees)]
        return cls([grow(x[s], y[s].astype(float), np.ones(len(s)), depth, tried, random) for s in samples])

    def predict(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.mean([t.predict(x) for t in self.trees], axis=0), 0, 1)


@dataclass
class Boosted:
    """Sum of trees, each fitted to the gradient of the logistic loss."""

    trees: list[Tree]
    start: float
    rate: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.3, seed: int = 7) -> Boosted:
        random = np.random.default_rng(seed)
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        model = cls([], float(np.log(share / (1 - share))), rate)
        score = np.full(len(x), model.start)
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-score))
            model.trees.append(grow(x, y - chance, chance * (1 - chance), depth, x.shape[1], random))
            score += rate * model.trees[-1].predict(x)
        return model

    def predict(self, x: np.ndarray) -> np.ndarray:
        score = self.start + self.rate * sum((t.predict(x) for t in self.trees), np.zeros(len(x)))
        return 1 / (1 + np.exp(-score))


def calibrated_threshold(scores: np.ndarray, labels: np.ndarray, precision: float) -> float:
    """The lowest score from which on at least ``precision`` of the held-out rows are positive.

    Infinite where no score reaches that, so that nothing is selected.
    """
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(labels[order]) / np.arange(1, len(order) + 1)
    last = np.append(np.diff(scores[order]) != 0, True)  # rows of equal score go together
    good = np.flatnonzero((right >= precision) & last)
    return float(scores[order[good[-1]]]) if len(good) else float("inf")
