"""Logistic regression models that predict whether the next close is higher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs.logistic_direction import POOLED_ORDER, run_logistic_direction
from barflow.models import logistic
from barflow.models.learning_curve import compute_learning_curve
from barflow.operators.features import INTRADAY
from barflow.plans import inputs
from barflow.sources.tables import read_table
from barflow.workspace import reserve_scratch_folder, stage


def logistic_direction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cleaned quote with the probability of a higher next close and write full diagnostics."""
    output_dir = reserve_scratch_folder(spark, "logistic")
    return run_logistic_direction(
        read_table(spark, data_dir, "raw_quotes"), output_dir
    )["scores"]


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a pooled model across all symbols and return its coefficients ranked by magnitude."""
    return logistic.coefficient_table(
        spark,
        logistic.fit_logistic(
            _stage_intraday_features(spark, data_dir), INTRADAY.features
        ),
    )


def logistic_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate model for each symbol and return the coefficients."""
    return logistic.coefficients_per_group(
        _stage_intraday_features(spark, data_dir), "symbol", INTRADAY.features
    )


def logistic_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation accuracy across five folds at ten increasing training set sizes."""
    return compute_learning_curve(
        _stage_intraday_features(spark, data_dir), INTRADAY.features, POOLED_ORDER
    )


def _stage_intraday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(inputs.features(spark, data_dir, INTRADAY), "intraday-features")
