"""Proportional-odds regression (McCullagh, 1980) on a small sparse matrix."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from barflow.models.shards import ship_module_to_executors

ship_module_to_executors(__name__)

_STEPS, _RATE = 400, 0.3
_EPSILON = 1e-12


class SparseRows(NamedTuple):
    height: int
    width: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.height)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.width)


class OrdinalModel(NamedTuple):
    """Feature weights shared across grades, and ascending thresholds for grades 1 and above."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reaching(self, features: SparseRows) -> np.ndarray:
        """Return the cumulative probabilities P(grade >= k) for each row, for k = 1, 2, and so on."""
        return 0.5 + 0.5 * np.tanh(
            (features.times(self.weights)[:, None] - self.thresholds) / 2
        )


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, sparsity: float
) -> OrdinalModel:
    """Fit the model by maximising the L1-penalised likelihood with projected Adam.

    Weights are constrained to be non-negative so that no feature can cancel out one that raises the grade.
    Thresholds are parameterised as an initial value followed by log increments, which keeps them ordered.
    """
    max_grade = int(grades.max(initial=0))
    if not max_grade:
        return OrdinalModel(np.zeros(features.width), np.zeros(0))
    params = np.zeros(features.width + max_grade)
    weights = params[: features.width]
    threshold_params = params[features.width :]
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    row_indices = np.arange(features.height)

    def build_model() -> OrdinalModel:
        return OrdinalModel(
            weights,
            np.cumsum(
                np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
            ),
        )

    for step in range(1, _STEPS + 1):
        cumulative_probs = np.pad(
            build_model().reaching(features),
            [(0, 0), (1, 1)],
            constant_values=[(0, 0), (1, 0)],
        )
        p_at_least = cumulative_probs[row_indices, grades]
        p_above = cumulative_probs[row_indices, grades + 1]
        # Gradient magnitudes of each row's log-likelihood with respect to the thresholds below and above its grade.
        lower_grad = np.where(
            grades == max_grade,
            1 - p_at_least,
            p_at_least * (1 - p_at_least) / np.maximum(p_at_least - p_above, _EPSILON),
        )
        upper_grad = np.where(
            grades == 0,
            p_above,
            p_above * (1 - p_above) / np.maximum(p_at_least - p_above, _EPSILON),
        )
        threshold_grad = (
            np.bincount(grades, lower_grad, max_grade + 1)[1:]
            - np.bincount(grades, upper_grad, max_grade + 1)[:-1]
        )
        threshold_param_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.concatenate(
            [[1.0], np.exp(threshold_params[1:])]
        )
        gradient = np.concatenate(
            [
                features.transposed_times(p_at_least + p_above - 1) + sparsity,
                threshold_param_grad,
            ]
        )

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + _EPSILON)
        )
        params -= _RATE * (1 - step / _STEPS) * direction
        np.maximum(weights, 0, out=weights)
    return build_model()
