"""Linear classifiers for a bounded sample of rows, fitted by Newton's method."""

from collections.abc import Callable, Sequence

import numpy as np

# Maps each row's margin to its loss and the first and second derivatives of that loss.
LossFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_ROWS_PER_BATCH = 4096


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _minimise(
    loss_fn: LossFunction, features: np.ndarray, prior: np.ndarray, max_iter: int = 30
) -> np.ndarray:
    """Return the weights that minimise the loss plus an L2 penalty of half their squared distance from ``prior``.

    Sums are accumulated in double precision without ever copying a single-precision feature matrix in full.
    """

    def evaluate_loss(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return loss_fn(np.einsum("ij,j->i", features, weights))

    def evaluate_objective(weights: np.ndarray) -> float:
        return evaluate_loss(weights)[0].sum() + ((weights - prior) ** 2).sum() / 2

    weights = prior
    for _ in range(max_iter):
        _, slope, curvature = evaluate_loss(weights)
        hessian = np.eye(len(prior))
        active_rows = np.flatnonzero(curvature)
        for batch_rows in np.split(
            active_rows, range(_ROWS_PER_BATCH, len(active_rows), _ROWS_PER_BATCH)
        ):
            scaled = features[batch_rows] * np.sqrt(curvature[batch_rows, None])
            hessian += scaled.T @ scaled
        gradient = np.einsum("i,ij->j", slope, features) + weights - prior
        step = np.linalg.solve(hessian, gradient)
        prev_objective = evaluate_objective(weights)
        while evaluate_objective(weights - step) > prev_objective:
            step = step / 2
        weights = weights - step
        if prev_objective - evaluate_objective(weights) <= 1e-6 * prev_objective:
            break
    return weights


def fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray, bias: float
) -> np.ndarray:
    """Fit a linear support vector machine with squared hinge loss and a fixed bias, and return its weights."""
    signs = 2.0 * labels - 1

    def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slack = np.maximum(1 - signs * (margins + bias), 0)
        return costs * slack**2, -2 * costs * signs * slack, 2 * costs * (slack > 0)

    return _minimise(squared_hinge, features, np.zeros(features.shape[1]))


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: Sequence[float]
) -> np.ndarray:
    """Fit a logistic regression with L2 regularisation towards ``prior``, and return its weights."""

    def log_loss(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        probs = sigmoid(logits)
        return (
            np.logaddexp(0, logits) - labels * logits,
            probs - labels,
            probs * (1 - probs),
        )

    return _minimise(log_loss, features, np.array(prior, float))
