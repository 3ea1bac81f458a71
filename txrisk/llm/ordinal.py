"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

All grades share one weight vector and differ only in an ordered threshold:
P(grade > k | x) = sigmoid(x . weights - thresholds[k]).
"""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 2_000
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format: the row, column and value of each non-zero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def only(self, column_mask: np.ndarray) -> "SparseRows":
        """Return a copy with all columns outside `column_mask` set to zero."""
        entry_mask = column_mask[self.columns]
        return SparseRows(
            self.rows[entry_mask],
            self.columns[entry_mask],
            self.values[entry_mask],
            self.shape,
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each score and each threshold k."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_cumulative_link(
    features: SparseRows,
    labels: np.ndarray,
    l1_penalty: float,
    sample_weight: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by minimising the L1-regularised negative log-likelihood.

    `labels` are consecutive grades starting at 0. Weights are constrained to be non-negative, so
    benign text cannot cancel out positive evidence. Uses accelerated projected gradient descent.
    Rows are weighted by `sample_weight`, which defaults to 1.
    """
    num_features = features.shape[1]
    counts = np.ones(len(labels)) if sample_weight is None else sample_weight
    label_cdf = np.cumsum(np.bincount(labels, counts))[:-1] / counts.sum()
    # Diagonal preconditioning: scale each parameter's step by the amount of data it affects.
    squared_norms = np.bincount(
        features.columns, counts[features.rows] * features.values**2, num_features
    )
    curvature = np.append(squared_norms + 1, [counts.sum()] * len(label_cdf))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        bounds = np.concatenate([[-np.inf], params[num_features:], [np.inf]])
        scores = features.times(weights)
        p_at_least = _sigmoid(scores - bounds[labels])
        p_above = _sigmoid(scores - bounds[labels + 1])
        likelihood = np.maximum(p_at_least - p_above, 1e-12)
        lower, upper = (
            counts * p * (1 - p) / likelihood for p in (p_at_least, p_above)
        )
        threshold_gradient = (
            np.bincount(labels, lower)[1:] - np.bincount(labels, upper)[:-1]
        )
        gradient = np.append(
            features.transposed_times(upper - lower) + l1_penalty, threshold_gradient
        )
        return (
            l1_penalty * weights.sum() - (counts * np.log(likelihood)).sum(),
            gradient,
        )

    def project(params: np.ndarray) -> np.ndarray:
        return np.append(
            np.maximum(params[:num_features], 0), np.sort(params[num_features:])
        )

    best = lookahead = np.append(
        np.zeros(num_features), np.log(label_cdf / (1 - label_cdf))
    )
    best_loss = np.inf
    step_size = 1.0
    steps_since_restart = 0
    for _ in range(_MAX_ITERATIONS):
        candidate = project(
            lookahead - step_size * loss_and_gradient(lookahead)[1] / curvature
        )
        loss = loss_and_gradient(candidate)[0]
        if loss > best_loss:
            lookahead = best
            step_size = step_size / 2
            steps_since_restart = 0
            continue
        converged = steps_since_restart > 10 and best_loss - loss <= _TOLERANCE * loss
        lookahead = project(
            candidate
            + steps_since_restart / (steps_since_restart + 3) * (candidate - best)
        )
        best = candidate
        best_loss = loss
        step_size = step_size * 1.05
        steps_since_restart = steps_since_restart + 1
        if converged:
            break
    return best[:num_features], best[num_features:]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
