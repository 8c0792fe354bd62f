"""Fit multiple L2-regularized logistic regression models with Newton's method, sharing passes over the data.

Each pass aggregates every model's gradient and Hessian, which are small when there are few features. Training
converges in about ten passes, whereas a quasi-Newton method needs dozens per model.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa

from barflow.models.shards import (
    ShardAggregator,
    extract_class_labels,
    matrix,
    ship_module_to_executors,
)

ship_module_to_executors(__name__)

MAX_ITERATIONS = 200
STEP_TOLERANCE = 1e-5

# Layout: inputs with a trailing intercept column, labels, training row indices per model, then any caller extras.
Shard = tuple


def extract_inputs_and_labels(
    table: pa.Table, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    return add_intercept_column(matrix(table, features)), extract_class_labels(table, 2)


def add_intercept_column(inputs: np.ndarray) -> np.ndarray:
    return np.column_stack([inputs, np.ones(len(inputs))])


def fit_logistic_models(
    aggregate: ShardAggregator, num_models: int, dim: int, penalty: float
) -> np.ndarray:
    """Fit all models together using damped Newton steps.

    A model whose training set is missing a class gets NaN coefficients.
    """
    ridge = np.append(np.full(dim - 1, penalty), 0.0)
    best_coefs = np.zeros((num_models, dim))
    step = np.zeros((num_models, dim))
    best_loss = np.full(num_models, np.inf)
    active_ids = np.arange(num_models)
    for _ in range(MAX_ITERATIONS):
        candidates = best_coefs[active_ids] + step[active_ids]
        sums = aggregate(partial(_compute_derivatives, active_ids, candidates))
        for model_id, candidate, (num_rows, num_positives, loss, *derivatives) in zip(
            active_ids, candidates, sums
        ):
            penalized_loss = loss + ridge @ candidate**2 / 2
            if not 0 < num_positives < num_rows:
                best_coefs[model_id] = np.nan
            elif penalized_loss <= best_loss[model_id] * (1 + 1e-12):
                gradient = derivatives[:dim] + ridge * candidate
                hessian = np.reshape(derivatives[dim:], (dim, dim))
                best_coefs[model_id], best_loss[model_id] = candidate, penalized_loss
                step[model_id] = np.linalg.solve(hessian + np.diag(ridge), -gradient)
            else:
                step[model_id] /= 2
        active_ids = np.flatnonzero(np.abs(step).max(axis=1) > STEP_TOLERANCE)
        if not len(active_ids):
            return best_coefs + step
    raise RuntimeError(
        f"{len(active_ids)} logistic models did not converge in {MAX_ITERATIONS} passes"
    )


def _compute_derivatives(
    models: np.ndarray, coefficients: np.ndarray, shard: Shard
) -> np.ndarray:
    """Return each model's row count, positive count, log loss, gradient and flattened Hessian for one shard."""
    inputs, labels, train_indices, *_ = shard
    dim = inputs.shape[1]
    sums = np.zeros((len(models), 3 + dim + dim**2))
    for i, (model_id, beta) in enumerate(zip(models.tolist(), coefficients)):
        if model_id in train_indices:
            indices = train_indices[model_id]
            x, y = inputs[indices], labels[indices]
            logit = x @ beta
            softplus = np.logaddexp(0, logit)
            p = np.exp(logit - softplus)
            hessian = (x.T * (p * (1 - p))) @ x
            sums[i] = np.concatenate(
                [
                    [len(y), y.sum(), softplus.sum() - y @ logit],
                    (p - y) @ x,
                    hessian.ravel(),
                ]
            )
    return sums
