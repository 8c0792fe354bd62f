"""Evaluation metrics for any scored table, overall or per group.

Classification metrics require the class code columns ``label`` and ``predicted``. Every report uses partial
aggregation before the shuffle, so data skewed towards one model adds no extra cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    every,
    inline,
    lit,
    stddev_pop,
    var_pop,
    when,
)

from barflow.functions.classes import binarize, log_loss
from barflow.functions.numeric import rate, ratio
from barflow.operators.frames import aggregate_to_rows, alias_columns, record

CONFIDENCE_CUTS = (0.5, 0.6, 0.7)
ACTIONABLE_CONFIDENCE = 0.6


def is_hit() -> Column:
    return col("label") == col("predicted")


def accuracy(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count, correct prediction count and accuracy. Accuracy is null if there are no rows."""
    row_count = count("*")
    correct_count = count_if(is_hit())
    return scored.groupBy(*by).agg(
        row_count.alias("test_rows"),
        correct_count.alias("correct_rows"),
        ratio(correct_count, row_count).alias("accuracy"),
    )


def confusion_counts(
    scored: DataFrame, class_names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per ``actual_class`` and ``predicted_class``, including zero counts."""
    actual_conditions = [col("label") == code for code in range(len(class_names))]
    predicted_conditions = [
        col("predicted") == code for code in range(len(class_names))
    ]
    return aggregate_to_rows(
        scored,
        by,
        (
            record(
                actual_class=actual,
                predicted_class=predicted,
                row_count=count_if(is_actual & is_predicted),
            )
            for actual, is_actual in zip(class_names, actual_conditions)
            for predicted, is_predicted in zip(class_names, predicted_conditions)
        ),
    )


def confusion_matrix(
    scored: DataFrame, class_names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Pivot the confusion counts to one row per actual class and one column per predicted class."""
    counts = confusion_counts(scored, class_names, by)
    return (
        counts.groupBy(*by, "actual_class")
        .pivot("predicted_class", list(class_names))
        .sum("row_count")
    )


def class_counts(
    scored: DataFrame, class_names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return actual, predicted and correct counts, precision, recall, F1 and a ``missing`` flag per class.

    A class is missing if it occurs as neither a label nor a prediction. A zero denominator gives a rate of 0.
    """
    counts = aggregate_to_rows(
        scored,
        by,
        (
            record(
                class_name=name,
                total_rows=count("*"),
                actual_rows=count_if(col("label") == code),
                predicted_rows=count_if(col("predicted") == code),
                correct_rows=count_if(is_hit() & (col("label") == code)),
            )
            for code, name in enumerate(class_names)
        ),
    )
    correct = col("correct_rows")
    occurrences = col("actual_rows") + col("predicted_rows")
    return counts.withColumns(
        {
            "precision": rate(correct, "predicted_rows"),
            "recall": rate(correct, "actual_rows"),
            "f1": rate(correct * 2, occurrences),
            "missing": occurrences == 0,
        }
    )


def class_report(
    scored: DataFrame, class_names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return precision, recall, F1 and support per observed class, with macro and weighted averages and accuracy."""
    metrics = ("precision", "recall", "f1")
    support = col("actual_rows")
    total = F.sum(support)
    classes = collect_list(
        record(entry=col("class_name"), **{m: col(m) for m in metrics}, support=support)
    )
    averages = array(
        record(entry="macro_avg", **{m: avg(m) for m in metrics}, support=total),
        record(
            entry="weighted_avg",
            **{m: rate(F.sum(col(m) * support), total) for m in metrics},
            support=total,
        ),
    )
    observed_classes = class_counts(scored, class_names, by).where(~col("missing"))
    report = observed_classes.groupBy(*by).agg(
        concat(classes, averages).alias("entries"),
        ratio(F.sum("correct_rows"), total).alias("accuracy"),
    )
    return report.where(col("accuracy").isNotNull()).select(
        *by, inline("entries"), "accuracy"
    )


def class_hit_rates(
    scored: DataFrame, class_names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return correct and incorrect counts per actual class, and whether it was ever predicted or is missing."""
    actual = col("actual_rows")
    correct = col("correct_rows")
    return class_counts(scored, class_names, by).select(
        *by,
        "class_name",
        "actual_rows",
        rate(actual * 100, "total_rows").alias("actual_pct"),
        "correct_rows",
        (actual - correct).alias("incorrect_rows"),
        rate(correct * 100, actual).alias("hit_pct"),
        (col("predicted_rows") > 0).alias("ever_predicted"),
        "missing",
    )


def signal_accuracy(
    scored: DataFrame, class_names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the prediction count, share and hit rate per class. The hit rate is null if it was never predicted."""
    return class_counts(scored, class_names, by).select(
        *by,
        "class_name",
        col("predicted_rows").alias("signal_rows"),
        rate("predicted_rows", "total_rows").alias("share"),
        ratio("correct_rows", "predicted_rows").alias("hit_rate"),
    )


def confidence_report(
    scored: DataFrame,
    thresholds: Sequence[float] = CONFIDENCE_CUTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return coverage and accuracy above each ``confidence`` threshold, omitting thresholds that no row exceeds."""

    def build_threshold_metrics(threshold: float) -> Column:
        is_confident = col("confidence") > threshold
        confident_count = count_if(is_confident)
        return record(
            cut_pct=round(threshold * 100),
            confident_rows=confident_count,
            coverage=ratio(confident_count, count("*")),
            accuracy=ratio(count_if(is_confident & is_hit()), confident_count),
        )

    return aggregate_to_rows(
        scored, by, map(build_threshold_metrics, thresholds)
    ).where(col("confident_rows") > 0)


def filter_predictions(
    scored: DataFrame,
    classes: Sequence[int] | None = None,
    min_confidence: float | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``classes`` with a ``confidence`` strictly above ``min_confidence``."""
    if classes is not None:
        scored = scored.where(col("predicted").isin(*classes))
    return (
        scored
        if min_confidence is None
        else scored.where(col("confidence") > min_confidence)
    )


def summarize_folds(
    fold_scores: DataFrame,
    by: Sequence[str] = (),
    size_columns: Sequence[str] = ("test_rows",),
) -> DataFrame:
    """Return the fold count, ``size_columns`` totals, and unweighted mean and population stddev of ``accuracy``.

    Rows with a null ``fold`` keep their group in the output but do not contribute to the aggregates.
    """
    in_fold = col("fold").isNotNull()
    score = when(in_fold, col("accuracy"))
    return fold_scores.groupBy(*by).agg(
        count("fold").cast("int").alias("folds"),
        *[
            coalesce(F.sum(when(in_fold, col(name))), lit(0)).alias(name)
            for name in size_columns
        ],
        avg(score).alias("mean_accuracy"),
        stddev_pop(score).alias("std_accuracy"),
    )


def binary_rates(tp: Column, fp: Column, tn: Column, fn: Column) -> dict[str, Column]:
    """Compute the standard metrics from a binary confusion matrix. A zero denominator gives 0."""
    return {
        "accuracy": rate(tp + tn, tp + fp + tn + fn),
        "precision": rate(tp, tp + fp),
        "recall": rate(tp, tp + fn),
        "specificity": rate(tn, tn + fp),
        "f1": rate(tp * 2, tp * 2 + fp + fn),
    }


def binary_metrics(
    scored: DataFrame, by: Sequence[str] = (), threshold: float = 0.5
) -> DataFrame:
    """Compute confusion counts, rates and log loss from ``score``, the probability that ``label`` is 1."""
    prediction = binarize("score", threshold)
    label = col("label")
    cells = {"tp": (1, 1), "fp": (1, 0), "tn": (0, 0), "fn": (0, 1)}
    counts = scored.groupBy(*by).agg(
        *[
            count_if((prediction == pred) & (label == actual)).alias(name)
            for name, (pred, actual) in cells.items()
        ],
        avg(log_loss("score", label)).alias("log_loss"),
    )
    return counts.select(
        *by, *cells, *alias_columns(binary_rates(*map(col, cells))), "log_loss"
    )


def regression_metrics(
    scored: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Compute mean squared error and R squared. R squared can be negative and is null for a single row.

    For a constant label, R squared is 1 if every prediction is exact and 0 otherwise.
    """
    error = col(label) - col(prediction)
    mse = avg(error * error)
    raw_r2 = when(F.min(label) < F.max(label), 1 - ratio(mse, var_pop(label)))
    r2 = when(count("*") > 1, raw_r2.otherwise(every(error == 0).cast("double")))
    return scored.groupBy(*by).agg(
        count("*").alias("row_count"), mse.alias("mse"), r2.alias("r2")
    )
