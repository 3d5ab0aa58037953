"""Sparse multinomial logistic regression trained by follow-the-regularised-leader."""

from __future__ import annotations

import numpy as np


class FtrlClassifier:
    """Softmax regression with an elastic-net penalty, one example at a time.

    Each weight has its own learning rate; weights whose accumulated gradient
    stays within ``l1`` are exactly zero. Targets may be soft (a distribution
    over the classes). The last feature is the bias and carries no ``l1``.
    """

    def __init__(self, features: int, classes: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.5, l2: float = 0.1):
        self.alpha, self.beta, self.l2 = alpha, beta, l2
        self.l1 = np.full((features + 1, 1), l1)
        self.l1[features] = 0.0
        self.z = np.zeros((features + 1, classes))
        self.n = np.zeros((features + 1, classes))

    def _weights(self, index) -> np.ndarray:
        z, n = self.z[index], self.n[index]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1[index], 0.0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, index: np.ndarray, value: np.ndarray, target: np.ndarray) -> None:
        index = np.append(index, len(self.z) - 1)
        value = np.append(value, 1.0)
        w = self._weights(index)
        gradient = value[:, None] * (softmax(value @ w) - target)[None, :]
        n = self.n[index]
        squared = gradient**2
        self.z[index] += gradient - (np.sqrt(n + squared) - np.sqrt(n)) / self.alpha * w
        self.n[index] += squared

    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        """The weight matrix (features by classes) and the biases."""
        w = self._weights(slice(None))
        return w[:-1], w[-1]


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_temperature(scores: np.ndarray, classes: np.ndarray) -> float:
    """The temperature that makes held-back rows most likely; 1 without rows."""
    if not len(scores):
        return 1.0
    grid = np.geomspace(0.05, 20.0, 121)
    rows = np.arange(len(scores))
    loss = [-np.log(softmax(scores / t)[rows, classes] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])
