"""Learning curves for logistic regression: accuracy as a function of training set size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barflow.functions.windows import flag
from barflow.models.newton import Shard, fit_logistic_models, extract_inputs_and_labels
from barflow.models.shards import (
    ShardFunction,
    Shards,
    matrix,
    ship_module_to_executors,
)
from barflow.operators.frames import create_local_df
from barflow.operators.scaling import Scaler
from barflow.operators.series import Series
from barflow.operators.splits import stratified_folds

ship_module_to_executors(__name__)

_SCHEMA = "step int, train_size bigint, train_mean double, train_std double, validation_mean double, validation_std double"


def compute_learning_curve(
    df: DataFrame,
    features: Sequence[str],
    order_by: Sequence[str],
    *,
    steps: int = 10,
    folds: int = 5,
    penalty: float = 1.0,
) -> DataFrame:
    """Return the mean and standard deviation of training and validation accuracy for each training set size.

    Uses stratified k-fold cross-validation. Each step fits one model per fold on the first ``train_size`` rows
    outside that fold, sorted by ``order_by``. All models are trained in the same passes over the data. A step's
    metrics are null if any of its training sets is missing a class. ``df`` should be cheap to scan.
    """
    total_rows = df.count()
    max_train_size = total_rows * (folds - 1) // folds
    sizes = [step * max_train_size // steps for step in range(1, steps + 1)]
    accuracies = np.full((steps * folds, 2), np.nan)
    if total_rows:
        with _shard_by_fold(df, features, order_by, sizes, folds) as shards:
            aggregate = partial(_total, shards, steps)
            coefficients = fit_logistic_models(
                aggregate, steps * folds, len(features) + 1, penalty
            )
            correct_counts, row_counts = aggregate(
                partial(_count_correct_predictions, coefficients, folds)
            )
        np.divide(
            correct_counts,
            row_counts,
            out=accuracies,
            where=(row_counts > 0) & ~np.isnan(coefficients[:, :1]),
        )

    records = []
    for step, (size, fold_accuracies) in enumerate(
        zip(sizes, accuracies.reshape(steps, folds, 2)), start=1
    ):
        metrics = [
            float(statistic(scores))
            for scores in fold_accuracies.T
            for statistic in (np.mean, np.std)
        ]
        records.append(
            (step, size, *[None if np.isnan(metric) else metric for metric in metrics])
        )
    return create_local_df(df.sparkSession, records, _SCHEMA)


def _shard_by_fold(
    df: DataFrame,
    features: Sequence[str],
    order_by: Sequence[str],
    sizes: Sequence[int],
    folds: int,
) -> Shards:
    """Build shards of inputs, labels, each row's first training step per fold, and each row's validation fold."""
    folded = stratified_folds(Series.of(df, (), order_by), folds=folds)
    ranks = [f"_outside_{fold}" for fold in range(1, folds + 1)]
    ranked = folded.with_aggregates(
        running={name: flag(col("fold") != i) for i, name in enumerate(ranks, start=1)}
    )
    scaled_df = Scaler.fit(df, features).transform(ranked.to_frame())

    def pack(table: pa.Table) -> Shard:
        fold_ids = table["fold"].to_numpy() - 1
        first_steps = np.searchsorted(sizes, matrix(table, ranks, np.int64).T).astype(
            np.min_scalar_type(len(sizes))
        )
        first_steps[fold_ids, np.arange(len(fold_ids))] = len(sizes)
        return *extract_inputs_and_labels(table, features), first_steps, fold_ids

    return Shards.in_place(scaled_df.select(*features, "label", "fold", *ranks), pack)


def _total(shards: Shards, steps: int, measure: ShardFunction) -> np.ndarray:
    """Sum ``measure`` over all shards, passing it the training row indices of each model.

    Model IDs are ``step * folds + fold``. The indices are only materialized while ``measure`` runs.
    """

    def measure_with_train_indices(shard: Shard) -> np.ndarray:
        inputs, labels, first_steps, fold_ids = shard
        train_indices = dict(
            enumerate(
                np.flatnonzero(first <= step)
                for step in range(steps)
                for first in first_steps
            )
        )
        return measure((inputs, labels, train_indices, fold_ids))

    return shards.total(measure_with_train_indices)


def _count_correct_predictions(
    coefficients: np.ndarray, folds: int, shard: Shard
) -> np.ndarray:
    """Count a shard's correct predictions and total rows for each model's training and validation splits."""
    inputs, labels, train_indices, fold_ids = shard
    counts = np.zeros((2, len(coefficients), 2), np.int64)
    for model_id, beta in enumerate(coefficients):
        correct = (inputs @ beta > 0) == labels
        for split, matches in enumerate(
            (correct[train_indices[model_id]], correct[fold_ids == model_id % folds])
        ):
            counts[:, model_id, split] = matches.sum(), len(matches)
    return counts
