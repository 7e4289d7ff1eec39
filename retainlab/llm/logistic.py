"""Logistic regression on few rows and many features, with calibrated probabilities."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_weights(rows: np.ndarray, labels: np.ndarray, penalty: float = 1e-2, steps: int = 12) -> tuple[np.ndarray, float]:
    """Ridge-penalised weights and intercept, by Newton steps on the rows' kernel matrix.

    With fewer rows than features the kernel matrix is the smaller system.
    """
    kernel = rows @ rows.T + 1.0
    scores, n = np.zeros(len(rows)), len(rows)
    alpha = np.zeros(n)
    for _ in range(steps):
        p = sigmoid(scores)
        spread = np.maximum(p * (1 - p), 1e-6)
        step = np.linalg.solve(kernel + np.diag(penalty * n / spread), scores + (labels - p) / spread)
        moved = np.abs(step - alpha).max()
        alpha, scores = step, kernel @ step
        if moved < 1e-6:
            break
    return rows.T @ alpha, float(alpha.sum())


def fit_scale(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn scores into probabilities, fitted on weighted rows.

    The labels are drawn in a little from 0 and 1, so separable scores keep a finite slope.
    """
    positive, negative = weights[labels == 1].sum(), weights[labels == 0].sum()
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    design = np.stack([scores, np.ones(len(scores))], 1)
    at = np.array([1.0, np.log((positive + 1) / (negative + 1))])
    loss = lambda at: -(weights * (target * np.log(sigmoid(design @ at)) + (1 - target) * np.log(1 - sigmoid(design @ at) + 1e-300))).sum()
    now = loss(at)
    for _ in range(50):
        p = sigmoid(design @ at)
        pull = design.T @ (weights * (target - p)) - 1e-3 * at
        step = np.linalg.solve((design * (weights * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2), pull)
        while (then := loss(at + step)) > now + 1e-9 and np.abs(step).max() > 1e-9:
            step = step / 2
        at = at + step
        if abs(now - then) < 1e-9 * max(1, abs(now)):
            break
        now = then
    return float(max(at[0], 0)), float(at[1])


def held_out_scale(labels: np.ndarray, weights: np.ndarray, learn: Callable[[np.ndarray], Callable[[np.ndarray], np.ndarray]], folds: int = 4) -> tuple[float, float]:
    """Calibration of a classifier from the scores of rows that it did not learn from.

    ``learn`` gets a mask of rows to learn from and returns what scores the
    rows of another mask.  ``weights`` say how many rows of the population
    each row stands for.
    """
    fold = np.zeros(len(labels), int)
    for label in (0, 1):
        fold[labels == label] = np.arange((labels == label).sum()) % folds
    held = np.zeros(len(labels))
    for k in range(folds):
        held[fold == k] = learn(fold != k)(fold == k)
    return fit_scale(held, labels, weights)


def base_rate(labels: np.ndarray, weights: np.ndarray) -> float:
    """Log odds of label 1, for data that can't teach more than that."""
    share = (weights[labels == 1].sum() + 1) / (weights.sum() + 2)
    return float(np.log(share / (1 - share)))


def fit_calibrated(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 1e-2) -> tuple[np.ndarray, float]:
    """Weights and intercept whose sigmoid is a calibrated probability.

    With fewer than four rows of a label every row gets the label's share.
    """
    if np.bincount(labels, minlength=2).min() < 4:
        return np.zeros(rows.shape[1]), base_rate(labels, weights)
    scale = 1 / (np.sqrt((rows**2).sum(1).mean()) + 1e-12)
    rows = rows * scale

    def learn(some: np.ndarray):
        w, b = fit_weights(rows[some], labels[some], penalty)
        return lambda others: rows[others] @ w + b

    slope, intercept = held_out_scale(labels, weights, learn)
    w, b = fit_weights(rows, labels, penalty)
    return slope * scale * w, slope * b + intercept
