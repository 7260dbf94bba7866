"""Linear support vector machines between pairs of classes, on sparse hashed features."""

from __future__ import annotations

from itertools import combinations

import numpy as np


def fit(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, dims: int, cost: float = 10.0,
        passes: int = 12) -> np.ndarray:
    """Weights of a linear SVM with squared hinge loss, by coordinate descent on its dual.

    ``rows`` holds (indices, values) pairs of unit length and ``signs`` their classes, 1 or -1.
    """
    weights = np.zeros(dims, dtype=np.float64)
    alpha = np.zeros(len(rows))
    ridge = 0.5 / cost
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            slope = signs[i] * (weights[at] @ x) - 1.0 + ridge * alpha[i]
            new = max(0.0, alpha[i] - slope / (1.0 + ridge))
            if new != alpha[i]:
                weights[at] += (new - alpha[i]) * signs[i] * x
                alpha[i] = new
    return weights


def fit_pairs(rows: list, labels: list[str], dims: int) -> tuple[list[str], np.ndarray]:
    """The classes and one column of weights for each pair of them, in the order of ``combinations``."""
    classes = sorted(set(labels))
    columns = []
    for a, b in combinations(classes, 2):
        own = [(row, 1.0 if label == a else -1.0) for row, label in zip(rows, labels) if label in (a, b)]
        columns.append(fit([r for r, _ in own], np.array([s for _, s in own]), dims))
    return classes, np.array(columns, dtype=np.float32).reshape(-1, dims).T


def vote(margins: np.ndarray, n_classes: int) -> tuple[int, float]:
    """The class with the highest mean probability over its duels, and that mean; 1 when it is the only class."""
    if n_classes == 1:
        return 0, 1.0
    total = np.zeros(n_classes)
    for (a, b), p in zip(combinations(range(n_classes), 2), 1.0 / (1.0 + np.exp(-4.0 * np.clip(margins, -50, 50)))):
        total[a] += p
        total[b] += 1.0 - p
    best = int(total.argmax())
    return best, float(total[best] / (n_classes - 1))
