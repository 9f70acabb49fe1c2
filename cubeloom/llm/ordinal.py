"""Cumulative-link ordinal regression (McCullagh, 1980) on a bounded sparse sample.

A single weight vector maps each example to a latent score s, with
P(level <= k) = sigmoid(threshold[k] - s) and thresholds increasing in k.
"""

from typing import NamedTuple

import numpy as np

_NUM_ITERATIONS = 400
_LEARNING_RATE = 0.2


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> "SparseRows":
        """Return the transposed matrix."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


def fit_ordinal(
    features: SparseRows,
    levels: np.ndarray,
    l1_penalty: float = 0.3,
    l2_penalty: float = 0.03,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalised maximum likelihood for levels 0, 1, 2, ...

    Weights are constrained to be non-negative, so benign text cannot offset harmful content.
    Thresholds are parameterised as the first threshold plus positive gaps to keep them ordered.
    """
    num_features = features.shape[1]
    num_thresholds = int(levels.max(initial=0))
    if not num_thresholds:
        return np.zeros(num_features), np.zeros(0)

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[num_features], *np.exp(params[num_features + 1 :])])

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        cutpoints = np.concatenate([[-np.inf], compute_thresholds(params), [np.inf]])
        scores = features.times(params[:num_features])
        lower_cdf = _sigmoid(cutpoints[levels] - scores)
        upper_cdf = _sigmoid(cutpoints[levels + 1] - scores)
        gap_term = 1 / np.expm1(np.diff(cutpoints))[levels]
        cutpoint_grad = np.bincount(levels, lower_cdf + gap_term, num_thresholds + 2)
        cutpoint_grad += np.bincount(
            levels + 1, upper_cdf - 1 - gap_term, num_thresholds + 2
        )
        gap_grad = cutpoint_grad[-2:0:-1].cumsum()[::-1] * np.exp(
            [0, *params[num_features + 1 :]]
        )
        weight_grad = features.transposed().times(1 - lower_cdf - upper_cdf)
        return np.concatenate(
            [weight_grad + l1_penalty + l2_penalty * params[:num_features], gap_grad]
        )

    # Projected Adam, with the learning rate decaying linearly to zero.
    params, first_moment, second_moment = np.zeros((3, num_features + num_thresholds))
    for step in range(1, _NUM_ITERATIONS + 1):
        gradient = compute_gradient(params)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        params -= (
            _LEARNING_RATE
            * (1 - step / _NUM_ITERATIONS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        np.maximum(params[:num_features], 0, out=params[:num_features])
    return params[:num_features], compute_thresholds(params)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
