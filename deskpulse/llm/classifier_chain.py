"""Classifier chains (Read et al., 2009): logistic models that use earlier models' predictions as extra features."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6
# Approximate per-row contribution to the Hessian near the optimum, where most predictions are confident.
_TYPICAL_VARIANCE = 0.003


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the ``rows``, ``columns`` and ``values`` of its nonzero entries."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int
    n_columns: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.n_columns
        )


def predict(chain_weights: list[np.ndarray], features: SparseMatrix) -> np.ndarray:
    """Return predicted probabilities, with one column per classifier in the chain."""
    probabilities = np.empty((features.n_rows, len(chain_weights)))
    for index, weights in enumerate(chain_weights):
        probabilities[:, index] = _sigmoid(
            _logits(weights, features, probabilities[:, :index])
        )
    return probabilities


def fit(
    features: SparseMatrix, labels: np.ndarray, folds: np.ndarray, penalty: float
) -> tuple[list[np.ndarray], np.ndarray]:
    """Fit one classifier per column of ``labels``, whose values are 0, 1 or NaN for unknown.

    In-sample predictions are overconfident, and later classifiers would give them too much weight. To
    avoid this leakage, each classifier is trained on the out-of-fold predictions of the earlier ones.

    Returns:
        Each classifier's weights, and the out-of-fold probabilities.
    """
    chain_weights = []
    out_of_fold = np.empty(labels.shape)
    for index, column in enumerate(labels.T):
        prev_probs = out_of_fold[:, :index].copy()
        has_label = ~np.isnan(column)
        targets = np.nan_to_num(column)
        chain_weights.append(
            _fit_link(features, prev_probs, targets, has_label, penalty)
        )
        for fold in np.unique(folds):
            weights = _fit_link(
                features, prev_probs, targets, has_label & (folds != fold), penalty
            )
            out_of_fold[folds == fold, index] = _sigmoid(
                _logits(weights, features, prev_probs)
            )[folds == fold]
    return chain_weights, out_of_fold


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _logits(
    weights: np.ndarray, features: SparseMatrix, prev_probs: np.ndarray
) -> np.ndarray:
    """Compute logits from ``weights`` ordered as features, earlier classifiers' predictions, then the intercept."""
    return (
        features.times(weights)
        + prev_probs @ weights[features.n_columns : -1]
        + weights[-1]
    )


def _fit_link(
    features: SparseMatrix,
    prev_probs: np.ndarray,
    targets: np.ndarray,
    mask: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit an L2-regularized logistic regression on the rows selected by ``mask``.

    If either class is missing, the model predicts a constant, which is near 0 when there are no positives.
    """
    n_positive = targets[mask].sum()
    n_negative = (1 - targets[mask]).sum()
    initial_weights = np.zeros(features.n_columns + prev_probs.shape[1] + 1)
    initial_weights[-1] = np.log((n_positive + 0.001) / (n_negative + 1))
    if not n_positive or not n_negative:
        return initial_weights

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = _logits(weights, features, prev_probs)
        errors = (_sigmoid(logits) - targets) * mask
        loss = (
            np.logaddexp(0, logits) - targets * logits
        ) @ mask + penalty / 2 * weights[:-1] @ weights[:-1]
        gradient = (
            np.concatenate([features.transposed_times(errors), errors @ prev_probs])
            + penalty * weights[:-1]
        )
        return loss, np.append(gradient, errors.sum())

    sq_norms = [
        features._replace(values=features.values**2).transposed_times(mask),
        mask @ prev_probs**2,
        [mask.sum()],
    ]
    return _minimize_lbfgs(
        loss_and_gradient,
        initial_weights,
        penalty + _TYPICAL_VARIANCE * np.concatenate(sq_norms),
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    hessian_diag: np.ndarray,
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with backtracking line search.

    ``hessian_diag`` approximates the diagonal of the Hessian and is used as a preconditioner.
    """
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(point)
    for _ in range(_MAX_ITERATIONS):
        step = -_newton_direction(gradient, history, hessian_diag)
        new_loss, new_gradient = objective(point + step)
        while (
            new_loss > loss + 1e-4 * gradient @ step and np.abs(step).max() > _TOLERANCE
        ):
            step /= 2
            new_loss, new_gradient = objective(point + step)
        if loss - new_loss <= _TOLERANCE * loss:
            break
        history.append((step, new_gradient - gradient))
        point = point + step
        loss = new_loss
        gradient = new_gradient
    return point


def _newton_direction(
    gradient: np.ndarray,
    history: deque[tuple[np.ndarray, np.ndarray]],
    hessian_diag: np.ndarray,
) -> np.ndarray:
    if not history:
        return gradient / hessian_diag / max(1.0, np.abs(gradient / hessian_diag).max())
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= (
        step @ grad_delta / (grad_delta @ (grad_delta / hessian_diag)) / hessian_diag
    )
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
