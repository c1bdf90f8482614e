"""Classifier chains of logistic regressions over sparse features (Read et al., 2011)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from newsdwell.llm.arrays import sigmoid


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )

    def with_column(self, values: np.ndarray) -> SparseRows:
        n_rows, n_cols = self.shape
        rows = np.append(self.rows, np.arange(n_rows))
        columns = np.append(self.columns, np.full(n_rows, n_cols))
        return SparseRows(
            (n_rows, n_cols + 1), rows, columns, np.append(self.values, values)
        )


def fit_chain(
    features: SparseRows, labels: np.ndarray, folds: np.ndarray, l2: float
) -> list[np.ndarray]:
    """Fit one weight vector per label column on the features, an intercept and the preceding labels' probabilities.

    Each classifier is trained on its predecessors' out-of-fold predictions, because in-sample
    predictions would leak the training labels and be given too much weight.
    """
    inputs = features.with_column(np.ones(len(labels)))
    chain_weights = []
    for position, label in enumerate(labels.T, 1):
        chain_weights.append(
            _fit_logistic(inputs, label, np.ones(len(label), bool), l2)
        )
        if position < labels.shape[1]:
            inputs = inputs.with_column(predict_out_of_fold(inputs, label, folds, l2))
    return chain_weights


def predict_chain(
    features: SparseRows, chain_weights: list[np.ndarray]
) -> list[np.ndarray]:
    inputs = features.with_column(np.ones(features.shape[0]))
    probabilities = []
    for weights in chain_weights:
        probabilities.append(sigmoid(inputs.times(weights)))
        inputs = inputs.with_column(probabilities[-1])
    return probabilities


def predict_out_of_fold(
    inputs: SparseRows, label: np.ndarray, folds: np.ndarray, l2: float
) -> np.ndarray:
    probabilities = np.empty(len(label))
    for fold in np.unique(folds):
        test_mask = folds == fold
        probabilities[test_mask] = sigmoid(
            inputs.times(_fit_logistic(inputs, label, ~test_mask, l2))
        )[test_mask]
    return probabilities


def _fit_logistic(
    inputs: SparseRows, label: np.ndarray, train_mask: np.ndarray, l2: float
) -> np.ndarray:
    # Precondition each weight by its column's curvature so rare and common features converge at similar rates.
    scales = (
        np.bincount(
            inputs.columns, inputs.values**2 * train_mask[inputs.rows], inputs.shape[1]
        )
        / 4
        + l2
    ) ** -0.5

    def loss_and_gradient(scaled_weights: np.ndarray) -> tuple[float, np.ndarray]:
        weights = scaled_weights * scales
        margins = inputs.times(weights)
        loss = (np.logaddexp(0, margins) - label * margins)[
            train_mask
        ].sum() + l2 / 2 * (weights @ weights)
        return loss, scales * (
            inputs.transposed_times((sigmoid(margins) - label) * train_mask)
            + l2 * weights
        )

    return scales * _minimise_lbfgs(loss_and_gradient, np.zeros(inputs.shape[1]))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int = 200,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with a backtracking line search."""
    (loss, grad), history = objective(x), deque(maxlen=10)
    for _ in range(max_iter):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction = (
                direction
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )
        if -grad @ direction <= tolerance * max(loss, 1):
            break
        while (trial := objective(x + direction))[0] > loss + 1e-4 * (grad @ direction):
            direction = direction / 2
        history.append((direction, trial[1] - grad))
        x, (loss, grad) = x + direction, trial
    return x
