"""Train, validate and apply decision trees that classify the next bar as Down, Sideways or Up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barflow.functions.classes import argmax, probability_columns
from barflow.jobs.direction_tree import (
    DRAWN_DEPTH,
    run_band_comparison,
    run_direction_tree,
)
from barflow.jobs.validation import run_validation
from barflow.models import signals
from barflow.models.backtest import CROSS_VALIDATION, ROLLING, Backtest
from barflow.models.tree_training import fit_tree, predict_per_group
from barflow.models.trees import Tree
from barflow.operators.calendar import Calendar
from barflow.operators.features import BASIC, EXTENDED
from barflow.operators.indicators import build_indicator_series
from barflow.operators.splits import time_split
from barflow.plans import inputs
from barflow.sources.saved_models import load_tree
from barflow.sources.tables import BAR_KEY, read_table
from barflow.workspace import reserve_scratch_folder, stage

TRAIN_SHARE = 0.8


def tree_direction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree on cleaned quotes, write its reports and forecast, and return its test predictions."""
    tables = run_direction_tree(
        read_table(spark, data_dir, "raw_quotes"),
        reserve_scratch_folder(spark, "direction-tree"),
    )
    return tables["predictions"].drop("confidence")


def tree_class_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class metrics of a more regularized tree (75/25 split) for narrow and wide Sideways bands."""
    tables = run_band_comparison(
        read_table(spark, data_dir, "raw_quotes"),
        reserve_scratch_folder(spark, "band-comparison"),
    )
    return (
        tables["comparison"]
        .withColumnRenamed("class_name", "direction")
        .drop("total_rows", "f1")
    )


def validation_strategy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 24-feature tree's accuracy on two holdouts, cross-validation, and rolling and expanding windows."""
    return run_validation(
        read_table(spark, data_dir, "price_bars"),
        reserve_scratch_folder(spark, "validation"),
    )["summary"]


def tree_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree's accuracy on each of five expanding-window cross-validation folds."""
    features_df = stage(inputs.features(spark, data_dir, BASIC), "basic-features")
    calendar = Calendar.of(features_df)
    backtest = Backtest.fit(
        features_df,
        BASIC.features,
        BAR_KEY,
        calendar,
        {CROSS_VALIDATION: calendar.last_blocks()},
    )
    return backtest.fold_scores().drop("strategy")


def tree_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample predictions from a tree retrained quarterly on the trailing year."""
    features_df = stage(inputs.features(spark, data_dir, EXTENDED), "extended-features")
    calendar = Calendar.of(features_df)
    backtest = Backtest.fit(
        features_df, EXTENDED.features, BAR_KEY, calendar, {ROLLING: calendar.rolling()}
    )
    return backtest.predictions().select(
        *BAR_KEY, "fold", "label", "predicted", *probability_columns("probs")
    )


def tree_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one tree per symbol on the first 80% of its bars and return predictions for the last 20%."""
    series = build_indicator_series(
        inputs.read_bar_feed(spark, data_dir), BASIC.indicators, version=inputs.VERSION
    )
    split_df = time_split(series.where(BASIC.is_complete()), TRAIN_SHARE)
    features_df = stage(
        split_df.select(
            *BAR_KEY, *BASIC.features, col(BASIC.label).alias("label"), "split"
        ),
        "basic-features",
    )
    scored_df = predict_per_group(features_df, "symbol", BASIC.features, BAR_KEY)
    return scored_df.select(
        *BAR_KEY,
        "label",
        argmax("probs").alias("predicted"),
        *probability_columns("probs"),
    )


def tree_top_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree on the training period and return the nodes in its top levels for plotting."""
    features_df = stage(inputs.features(spark, data_dir, BASIC), "basic-features")
    calendar = Calendar.of(features_df)
    train_df = features_df.where(calendar.within(calendar.holdout(TRAIN_SHARE).train))
    return fit_tree(train_df, BASIC.features, BAR_KEY).to_table(spark, DRAWN_DEPTH)


def score_saved_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every bar with complete features using the saved tree, including the actual label where known."""
    scored_df = _load_saved_tree(spark, data_dir).score(
        inputs.features(spark, data_dir, BASIC, labelled=False)
    )
    return scored_df.select(
        *BAR_KEY,
        "label",
        "node",
        "predicted",
        *probability_columns("probs"),
        "confidence",
    )


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved tree's predictions and the actual directions for each symbol's last five labelled bars."""
    return signals.predict_recent(
        _load_saved_tree(spark, data_dir),
        inputs.features(spark, data_dir, BASIC, keep=["close"]),
    )


def direction_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a five-day forecast per symbol from the saved tree's prediction for its latest complete feature row."""
    return signals.forecast(
        _load_saved_tree(spark, data_dir),
        inputs.features(spark, data_dir, BASIC, labelled=False),
    )


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved tree's top ten features by impurity-based importance over all labelled bars."""
    return _load_saved_tree(spark, data_dir).importances(
        spark, inputs.features(spark, data_dir, BASIC)
    )


def _load_saved_tree(spark: SparkSession, data_dir: str) -> Tree:
    return load_tree(read_table(spark, data_dir, "saved_tree"), BASIC.features)
