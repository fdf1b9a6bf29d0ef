"""Small logistic regressions for bounded training samples on the driver."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def fit_logistic(x: np.ndarray, y: np.ndarray, l2: float = 0.1, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression by Newton steps, the intercept last; ``y`` may hold probabilities.

    With one class only the weights are 0 and the intercept gives about its share, and less than a half without rows.
    """
    weights = np.zeros(x.shape[1] + 1)
    if not len(y) or y.min() == y.max():
        share = (y.sum() + 0.5) / (len(y) + 2)
        weights[-1] = np.log(share / (1 - share))
        return weights
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    penalty = np.full(x.shape[1], l2)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = sigmoid(x @ weights)
        curve = (x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, x.T @ (y - p) - penalty * weights)
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return weights


def predict(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sigmoid(x @ weights[:-1] + weights[-1])


@dataclass
class Traits:
    """Rows of many 0/1 traits, of which each has few, and of a few dense columns; the last of these is all ones."""

    row: np.ndarray
    trait: np.ndarray
    width: int
    dense: np.ndarray

    @classmethod
    def of(cls, found: Sequence[Sequence[int]], width: int) -> Traits:
        """From the different traits of each row."""
        sizes = [len(traits) for traits in found]
        traits = np.fromiter((t for traits in found for t in traits), np.int64, sum(sizes))
        return cls(np.repeat(np.arange(len(sizes)), sizes), traits, width, np.ones((len(sizes), 1)))

    def beside(self, column: np.ndarray) -> Traits:
        return Traits(self.row, self.trait, self.width, np.column_stack([column, self.dense]))

    def where(self, kept: np.ndarray) -> Traits:
        inside = kept[self.row]
        return Traits((np.cumsum(kept) - 1)[self.row[inside]], self.trait[inside], self.width, self.dense[kept])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.trait], len(self.dense)) + self.dense @ weights[self.width:]

    def sums(self, values: np.ndarray, power: int = 1) -> np.ndarray:
        """The sum of ``values`` over the rows, for each column."""
        return np.concatenate([np.bincount(self.trait, values[self.row], self.width), (self.dense**power).T @ values])


def fit_sparse(x: Traits, y: np.ndarray, l2: float = 0.1, steps: int = 25) -> np.ndarray:
    """The weights that ``fit_logistic`` finds, for any number of traits: conjugate gradients solve each Newton step."""
    weights = np.zeros(x.width + x.dense.shape[1])
    if not len(y) or y.min() == y.max():
        share = (y.sum() + 0.5) / (len(y) + 2)
        weights[-1] = np.log(share / (1 - share))
        return weights
    penalty = np.full(len(weights), l2)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = sigmoid(x.times(weights))
        bend = np.maximum(p * (1 - p), 1e-6)
        left, scale, step = x.sums(y - p) - penalty * weights, x.sums(bend, 2) + penalty, np.zeros(len(weights))
        toward, size = left / scale, left @ (left / scale)
        enough = 1e-10 * size
        for _ in range(200):
            if size <= enough:
                break
            curve = x.sums(bend * x.times(toward)) + penalty * toward
            length = size / (toward @ curve)
            step, left = step + length * toward, left - length * curve
            before, size = size, left @ (left / scale)
            toward = left / scale + size / before * toward
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return weights
