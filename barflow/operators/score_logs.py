"""Select valid records from the score logs of externally run models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barflow.functions.classes import (
    DIRECTIONS,
    is_probability_array,
    argmax,
    confidence,
)
from barflow.functions.numeric import finite_or_null


def get_direction_predictions(score_log: DataFrame) -> DataFrame:
    """Keep records with three valid probabilities and add the ``predicted`` class and its ``confidence``."""
    valid = score_log.where(is_probability_array("probs", len(DIRECTIONS)))
    return valid.withColumns(
        {"predicted": argmax("probs"), "confidence": confidence("probs")}
    )


def get_labelled_predictions(score_log: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated labelled predictions with ``model``, ``label``, ``predicted`` and ``extra_columns``.

    Records with the same ``score_id`` are assumed to be exact duplicates.
    """
    labelled = get_direction_predictions(score_log).where(
        col("label").between(0, len(DIRECTIONS) - 1)
    )
    return labelled.select(
        "score_id", "model", "label", "predicted", *extra_columns
    ).distinct()


def filter_valid_binary_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a score in [0, 1]."""
    return scores.where(col("label").between(0, 1) & col("score").between(0.0, 1.0))


def filter_valid_regression_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a finite label and a finite prediction."""
    return scores.where(
        finite_or_null("label").isNotNull() & finite_or_null("prediction").isNotNull()
    )
