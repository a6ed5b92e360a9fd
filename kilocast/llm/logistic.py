"""L2-regularised logistic regression on a sparse matrix of bounded size."""

from typing import NamedTuple

import numpy as np

MAX_NEWTON_STEPS = 30
MAX_GRADIENT_STEPS = 30


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "Sparse":
        """Return the transpose."""
        return Sparse(self.columns, self.rows, self.values, self.shape[::-1])

    def only(self, row_mask: np.ndarray, column_mask: np.ndarray) -> "Sparse":
        """Return a matrix of the same shape, keeping only the entries selected by both masks."""
        entry_mask = row_mask[self.rows] & column_mask[self.columns]
        return Sparse(
            self.rows[entry_mask],
            self.columns[entry_mask],
            self.values[entry_mask],
            self.shape,
        )

    def with_column(self, values: np.ndarray) -> "Sparse":
        """Return a matrix with ``values`` appended as the last column."""
        n_rows, n_columns = self.shape
        rows = np.r_[self.rows, np.arange(n_rows)]
        columns = np.r_[self.columns, np.full(n_rows, n_columns)]
        return Sparse(
            rows, columns, np.r_[self.values, values], (n_rows, n_columns + 1)
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(features: Sparse, labels: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Fit weights that minimise log loss plus ``l2_penalty / 2`` times their squared norm, using truncated Newton steps."""
    transposed = features.transposed()
    weights = np.zeros(features.shape[1])

    def compute_loss(trial_weights: np.ndarray) -> float:
        logits = features.times(trial_weights)
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + l2_penalty / 2 * trial_weights @ trial_weights
        )

    current_loss = compute_loss(weights)
    for _ in range(MAX_NEWTON_STEPS):
        probabilities = sigmoid(features.times(weights))
        neg_gradient = transposed.times(labels - probabilities) - l2_penalty * weights
        step = _newton_step(
            features, probabilities * (1 - probabilities), l2_penalty, neg_gradient
        )
        if step @ neg_gradient < 1e-2:
            break
        while (new_loss := compute_loss(weights + step)) > current_loss:
            step /= 2
        weights, current_loss = weights + step, new_loss
    return weights


def _newton_step(
    features: Sparse, curvature: np.ndarray, l2_penalty: float, neg_gradient: np.ndarray
) -> np.ndarray:
    """Approximate the Newton step with the conjugate gradient method, without forming the Hessian."""
    step = np.zeros(len(neg_gradient))
    residual = neg_gradient
    direction = neg_gradient
    for _ in range(MAX_GRADIENT_STEPS):
        if (prev_residual_sq := residual @ residual) <= 1e-2 * (
            neg_gradient @ neg_gradient
        ):
            break
        hessian_product = (
            features.transposed().times(curvature * features.times(direction))
            + l2_penalty * direction
        )
        step_size = prev_residual_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / prev_residual_sq * direction
    return step
