"""Training tables and their related reports and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from barflow.functions.dates import utc_midnight, utc_month
from barflow.jobs.feature_refresh import FeatureStore
from barflow.jobs.standardization import run_standardization
from barflow.operators.calendar import Calendar
from barflow.operators.features import (
    BASIC,
    EXTENDED,
    INTRADAY,
    MOMENTUM,
    summarize_dropped_rows,
)
from barflow.operators.profiling import correlation_matrix
from barflow.operators.scaling import compute_class_weights
from barflow.plans import inputs
from barflow.sources.tables import read_table
from barflow.workspace import reserve_scratch_folder, stage

TRAIN_SHARE = 0.8


def basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 15-feature training table with the three-class label."""
    return inputs.features(spark, data_dir, BASIC)


def extended_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 24-feature training table, including RSI and Bollinger Band position, with the three-class label."""
    return inputs.features(spark, data_dir, EXTENDED)


def intraday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six-feature training table with the binary direction label."""
    return inputs.features(spark, data_dir, INTRADAY)


def momentum_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 26-feature training table, including slopes, MACD and lags, with the binary direction label."""
    return inputs.features(spark, data_dir, MOMENTUM)


def feature_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars dropped per symbol and feature set due to warm-up, gaps and missing labels."""
    return summarize_dropped_rows(
        inputs.read_bar_feed(spark, data_dir), version=inputs.VERSION
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the logistic model's six features across all symbols."""
    correlations_df = correlation_matrix(
        inputs.features(spark, data_dir, INTRADAY), INTRADAY.features
    )
    return correlations_df.withColumnsRenamed(
        {"column_a": "feature_a", "column_b": "feature_b"}
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize feature vectors using training-period statistics, which are saved for scoring new bars."""
    output_dir = reserve_scratch_folder(spark, "standardization")
    return run_standardization(read_table(spark, data_dir, "price_bars"), output_dir)[
        "vectors"
    ]


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that balance Down, Sideways and Up in the training period."""
    labels_df = stage(
        inputs.features(spark, data_dir, BASIC).select("ts", "label"), "labels"
    )
    calendar = Calendar.of(labels_df)
    return compute_class_weights(
        labels_df.where(calendar.within(calendar.holdout(TRAIN_SHARE).train))
    )


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a feature table with bars received since the latest month began and return the changes."""
    price_bars_df = read_table(spark, data_dir, "price_bars")
    month_start_micros = price_bars_df.agg(
        unix_micros(utc_midnight(utc_month(F.max("ts"))))
    ).first()[0]
    is_before_cutoff = col("received_at") < timestamp_micros(
        lit(month_start_micros or 0)
    )
    store = FeatureStore(spark, reserve_scratch_folder(spark, "feature-store"))
    store.rebuild(price_bars_df.where(is_before_cutoff))
    return store.apply(price_bars_df.where(~is_before_cutoff))
