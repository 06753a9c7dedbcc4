"""Cumulative-link ordinal regression (McCullagh 1980) for binary features.

A row's score is the sum of its feature weights, and ``P(grade > k) = sigmoid(score - threshold[k])``. All
grades share the weights, and the thresholds are increasing. Weights are non-negative, so adding a feature
can never lower a grade.
"""

from collections.abc import Sequence

import numpy as np


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > k)`` for each score and each threshold ``k``."""
    return _sigmoid(np.subtract.outer(scores, thresholds))


def fit(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    grades: np.ndarray,
    n_features: int,
    penalty: float,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds by L1-penalised maximum likelihood, using proximal AdaGrad.

    ``row_indices`` and ``feature_indices`` are the nonzero coordinates of the feature matrix. At least one
    grade must be above 0. Thresholds are parameterised as the first threshold followed by the log gaps, so
    they stay ordered after every update.
    """
    weights = np.zeros(n_features)
    threshold_params = np.zeros(grades.max())
    weight_grad_sq_sum = np.ones_like(weights)
    param_grad_sq_sum = np.ones_like(threshold_params)
    for _ in range(steps):
        scores = np.bincount(row_indices, weights[feature_indices], len(grades))
        score_grad, threshold_grad = loss_gradients(
            scores, _thresholds(threshold_params), grades
        )
        weight_grad = np.bincount(feature_indices, score_grad[row_indices], n_features)
        param_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(threshold_params[1:])
        )

        weight_grad_sq_sum += weight_grad**2
        weights = np.maximum(
            weights - weight_grad_sq_sum**-0.5 * (weight_grad + penalty), 0
        )
        param_grad_sq_sum += param_grad**2
        threshold_params -= param_grad_sq_sum**-0.5 * param_grad
    return weights, _thresholds(threshold_params)


def select_penalty(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    grades: np.ndarray,
    n_features: int,
    penalties: Sequence[float],
    steps: int,
) -> float:
    """Select the penalty with the lowest validation squared error for ``grade > 0``, using a 75/25 split."""
    is_train = np.arange(len(grades)) % 4 > 0
    if len(penalties) == 1 or not grades[is_train].any():
        return penalties[0]
    is_train_entry = is_train[row_indices]
    train_row_indices = (np.cumsum(is_train) - 1)[row_indices[is_train_entry]]

    def validation_error(penalty: float) -> float:
        weights, thresholds = fit(
            train_row_indices,
            feature_indices[is_train_entry],
            grades[is_train],
            n_features,
            penalty,
            steps,
        )
        prob_above_zero = exceedance_probabilities(
            np.bincount(row_indices, weights[feature_indices], len(grades)), thresholds
        )[:, 0]
        return np.square(prob_above_zero - (grades > 0))[~is_train].sum()

    return min(penalties, key=validation_error)


def loss_gradients(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the scores and the thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_cdf = _sigmoid(cutpoints[grades] - scores)
    upper_cdf = _sigmoid(cutpoints[grades + 1] - scores)
    gaps = np.diff(cutpoints)
    gap_term = (np.exp(-gaps) / -np.expm1(-gaps))[grades]
    cutpoint_grad = np.bincount(
        grades, lower_cdf + gap_term, len(cutpoints)
    ) - np.bincount(grades + 1, 1 - upper_cdf + gap_term, len(cutpoints))
    return 1 - upper_cdf - lower_cdf, cutpoint_grad[1:-1]


def _thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
