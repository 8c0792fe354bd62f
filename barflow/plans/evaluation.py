"""Per-model evaluation reports computed from the logged scores of externally run models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.functions.classes import (
    DIRECTIONS,
    DOWN,
    UP,
    class_name,
    probability_columns,
)
from barflow.operators import curves, metrics, score_logs
from barflow.sources.tables import read_table

BY_MODEL = ("model",)


def direction_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by actual and predicted direction, including pairs with a zero count."""
    counts_df = metrics.confusion_counts(
        _read_labelled_predictions(spark, data_dir), DIRECTIONS, BY_MODEL
    )
    return counts_df.withColumnsRenamed(
        {"actual_class": "actual_direction", "predicted_class": "predicted_direction"}
    )


def direction_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix, with actual directions as rows and predicted directions as columns."""
    renames = {"actual_class": "actual_direction"} | {
        name: f"predicted_{name.lower()}" for name in DIRECTIONS
    }
    return metrics.confusion_matrix(
        _read_labelled_predictions(spark, data_dir), DIRECTIONS, BY_MODEL
    ).withColumnsRenamed(renames)


def direction_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per direction, plus macro and weighted averages and accuracy."""
    return metrics.class_report(
        _read_labelled_predictions(spark, data_dir), DIRECTIONS, BY_MODEL
    )


def class_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate per actual direction and flag directions that were never observed or predicted."""
    hit_rates_df = metrics.class_hit_rates(
        _read_labelled_predictions(spark, data_dir), DIRECTIONS, BY_MODEL
    )
    return hit_rates_df.withColumnRenamed("class_name", "direction")


def signal_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and hit rate of each predicted direction."""
    accuracy_df = metrics.signal_accuracy(
        _read_labelled_predictions(spark, data_dir), DIRECTIONS, BY_MODEL
    )
    return accuracy_df.withColumnRenamed("class_name", "direction")


def confidence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and accuracy for predictions above confidence thresholds of 0.5, 0.6 and 0.7."""
    return metrics.confidence_report(
        _read_labelled_predictions(spark, data_dir, "confidence"), by=BY_MODEL
    )


def confident_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Up and Down predictions above the actionable confidence threshold, with outcomes where known."""
    predictions_df = score_logs.get_direction_predictions(
        read_table(spark, data_dir, "direction_scores")
    )
    predicted = class_name("predicted")
    actual = class_name("label")
    return (
        metrics.filter_predictions(
            predictions_df, (DOWN, UP), metrics.ACTIONABLE_CONFIDENCE
        )
        .select(
            "score_id",
            "model",
            "symbol",
            "ts",
            "close",
            predicted.alias("predicted_direction"),
            "confidence",
            *probability_columns("probs"),
            actual.alias("actual_direction"),
            (predicted == actual).alias("is_hit"),
        )
        .distinct()
    )


def fold_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of accuracy across each model's backtest folds."""
    fold_accuracy_df = metrics.accuracy(
        _read_labelled_predictions(spark, data_dir, "fold"), [*BY_MODEL, "fold"]
    )
    return metrics.summarize_folds(fold_accuracy_df, BY_MODEL)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean squared error and R-squared for price predictions."""
    predictions_df = score_logs.filter_valid_regression_scores(
        read_table(spark, data_dir, "regression_scores")
    )
    return metrics.regression_metrics(predictions_df, BY_MODEL)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, classification metrics and log loss for binary direction models."""
    return metrics.binary_metrics(_read_binary_scores(spark, data_dir), BY_MODEL)


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ROC curve, with one point per distinct score."""
    return curves.roc_curve(_read_binary_scores(spark, data_dir), BY_MODEL)


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full precision-recall curve with its baseline."""
    return curves.precision_recall_curve(_read_binary_scores(spark, data_dir), BY_MODEL)


def ranking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision."""
    return curves.ranking_areas(_read_binary_scores(spark, data_dir), BY_MODEL)


def approx_ranking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC and average precision within a small error bound, without sorting all distinct scores."""
    return curves.approximate_ranking_areas(
        _read_binary_scores(spark, data_dir), BY_MODEL
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10-bin calibration curve of predicted probability against the observed rate of price increases."""
    return curves.calibration_curve(_read_binary_scores(spark, data_dir), by=BY_MODEL)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy at 101 thresholds and flag the best threshold."""
    return curves.threshold_sweep(_read_binary_scores(spark, data_dir), by=BY_MODEL)


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest decision threshold that maximizes F1, along with its metrics."""
    return curves.best_threshold(threshold_sweep(spark, data_dir), by=BY_MODEL)


def residual_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the residual mean and standard deviation in 20 consecutive row buckets to detect drift."""
    return curves.residual_sequence(
        _read_binary_scores(spark, data_dir), ["row_id"], by=BY_MODEL
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of residuals (label minus score)."""
    return curves.residual_histogram(_read_binary_scores(spark, data_dir), by=BY_MODEL)


def residuals_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate residuals into 30 bins of predicted probability for a residual scatter plot."""
    return curves.residuals_by_score(_read_binary_scores(spark, data_dir), by=BY_MODEL)


def residual_normal_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normal Q-Q plot points for all residuals, with the fitted line."""
    return curves.normal_qq(
        curves.with_residual(_read_binary_scores(spark, data_dir)),
        "residual",
        ["row_id"],
        BY_MODEL,
    )


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normal Q-Q points for 99 approximate residual percentiles, small enough to plot at any input size."""
    return curves.approximate_normal_qq(
        curves.with_residual(_read_binary_scores(spark, data_dir)), "residual", BY_MODEL
    )


def _read_labelled_predictions(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return score_logs.get_labelled_predictions(
        read_table(spark, data_dir, "direction_scores"), *extra_columns
    )


def _read_binary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_logs.filter_valid_binary_scores(
        read_table(spark, data_dir, "binary_scores")
    )
