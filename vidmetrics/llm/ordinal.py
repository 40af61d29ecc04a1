"""Cumulative-link regression (McCullagh, "Regression models for ordinal data").

All grades share one linear score, and P(grade >= k) = sigmoid(score - threshold[k - 1]). With two grades this
reduces to logistic regression.
"""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-6

# Negative log-likelihood and its gradients with respect to the weights and thresholds. All are additive over rows.
LossAndGradients = tuple[float, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix with `count` rows, stored in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, features: SparseMatrix) -> np.ndarray:
        """Return P(grade >= k) for each row and each k = 1, 2, ..."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def fit_ordinal(
    features: SparseMatrix, grades: np.ndarray, prior: OrdinalModel, penalty: float
) -> OrdinalModel:
    """Fit by maximum likelihood with an L2 `penalty` centered on `prior`. Empty input yields `prior`."""
    return fit_with_loss_fn(
        lambda model: log_loss(model, features, grades), prior, penalty
    )


def fit_with_loss_fn(
    loss_fn: Callable[[OrdinalModel], LossAndGradients],
    prior: OrdinalModel,
    penalty: float,
) -> OrdinalModel:
    """Fit a model like `fit_ordinal`, accessing the training data only through `loss_fn`.

    Thresholds are parameterized as the first threshold followed by the log of each gap, which keeps them ordered.
    """
    num_features = len(prior.weights)
    prior_params = np.concatenate(
        [prior.weights, prior.thresholds[:1], np.log(np.diff(prior.thresholds))]
    )

    def build_model(params: np.ndarray) -> OrdinalModel:
        return OrdinalModel(
            params[:num_features],
            np.cumsum(
                np.append(params[num_features], np.exp(params[num_features + 1 :]))
            ),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, weight_grad, threshold_grad = loss_fn(build_model(params))
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(params[num_features + 1 :])
        )
        delta = params - prior_params
        return (
            loss + penalty / 2 * delta @ delta,
            np.append(weight_grad, gap_grad) + penalty * delta,
        )

    return build_model(_minimize(objective, prior_params))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def log_loss(
    model: OrdinalModel, features: SparseMatrix, grades: np.ndarray
) -> LossAndGradients:
    cutpoints = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
    scores = features.times(model.weights)
    lower = cutpoints[grades]
    upper = cutpoints[grades + 1]
    gap_factor = -np.expm1(lower - upper)
    loss = (
        np.logaddexp(0, lower - scores)
        + np.logaddexp(0, scores - upper)
        - np.log(gap_factor)
    )
    prob_below = _sigmoid(lower - scores)
    prob_above = _sigmoid(scores - upper)
    gap_term = 1 / gap_factor - 1
    weight_grad = np.bincount(
        features.columns,
        features.values * (prob_above - prob_below)[features.rows],
        len(model.weights),
    )
    lower_grad = np.bincount(grades, prob_below + gap_term, len(cutpoints))
    neg_upper_grad = np.bincount(grades + 1, prob_above + gap_term, len(cutpoints))
    return loss.sum(), weight_grad, (lower_grad - neg_upper_grad)[1:-1]


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize `objective` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        new_loss, new_gradient = objective(params + step)
        while not new_loss <= loss + 1e-4 * (gradient @ step):
            step /= 2
            new_loss, new_gradient = objective(params + step)
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        improvement = loss - new_loss
        loss = new_loss
        gradient = new_gradient
        if improvement <= _TOLERANCE * loss:
            return params
    log.warning(
        "The fit was still improving when its %d steps ran out.", _MAX_ITERATIONS
    )
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
