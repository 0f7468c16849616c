"""Logistic regression on small dense matrices, for models fitted on bounded samples."""

from __future__ import annotations

import numpy as np

FOLDS = 5


class Logistic:
    """A ridge-penalised logistic model on standardised columns."""

    def __init__(self, penalty: float = 1.0, steps: int = 25):
        self.penalty, self.steps = penalty, steps

    def fit(self, x: np.ndarray, y: np.ndarray) -> Logistic:
        """Newton steps; labels of one class only give a constant model."""
        self.mean = x.mean(axis=0) if len(x) else np.zeros(x.shape[1])
        spread = x.std(axis=0) if len(x) else np.ones(x.shape[1])
        self.scale = np.where(spread > 1e-9, spread, 1.0)
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.weights = np.zeros(x.shape[1] + 1)
        self.weights[-1] = np.log(share / (1 - share))
        if len(np.unique(y)) < 2:
            return self
        z = self._columns(x)
        ridge = np.full(z.shape[1], self.penalty)
        ridge[-1] = 1e-6
        for _ in range(self.steps):
            p = to_chance(z @ self.weights)
            slope = z.T @ (p - y) + ridge * self.weights
            bend = (z * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ z + np.diag(ridge)
            move = np.linalg.solve(bend, slope)
            self.weights -= move * min(1.0, 5.0 / max(1e-12, np.abs(move).max()))
            if np.abs(move).max() < 1e-6:
                break
        return self

    def _columns(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([(x - self.mean) / self.scale, np.ones((len(x), 1))], axis=1)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return self._columns(x) @ self.weights

    def chance(self, x: np.ndarray) -> np.ndarray:
        return to_chance(self.logit(x))


def to_chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -35, 35)))


def out_of_fold(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, folds: int = FOLDS) -> np.ndarray:
    """Each row's logit from a model that did not see it; row i is in fold i mod ``folds``."""
    fold = np.arange(len(x)) % folds
    out = np.zeros(len(x))
    for k in range(folds):
        if (fold == k).any():
            out[fold == k] = Logistic(penalty).fit(x[fold != k], y[fold != k]).logit(x[fold == k])
    return out
