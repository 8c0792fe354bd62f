"""Assign bars to holdout splits and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barflow.functions.numeric import all_not_null
from barflow.jobs.window_export import export_windows
from barflow.operators import splits
from barflow.operators.features import BASIC
from barflow.operators.series import Series, get_latest_versions
from barflow.operators.splits import WalkForward
from barflow.plans import inputs
from barflow.sources.tables import BAR_KEY, QUOTE_VALUES
from barflow.workspace import reserve_scratch_folder, stage

# Feature columns requested by downstream consumers of the exported windows, in order.
REQUESTED_FEATURES = (
    "open",
    "high",
    "low",
    "volume",
    "close_return",
    "volume_change",
    "high_low_ratio",
    "open_close_ratio",
    "price_position",
    "above_sma_3",
    "above_sma_5",
    "above_sma_10",
    "return_std_5",
    "return_std_10",
    "close_momentum_2",
    "close_momentum_3",
    "close_momentum_5",
    "volume_momentum_2",
    "volume_momentum_3",
    "volume_momentum_5",
    "up_day",
    "volume_momentum_1",
    "rsi",
    "bb_position",
)
_MEMBER_COLUMNS = ("symbol", "fold", "ts", "row_idx", "split")


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series' complete bars chronologically into 64% training, 16% validation and 20% test."""
    split_df = splits.time_split(
        _read_complete_series(spark, data_dir), train_share=0.8, validation_share=0.2
    )
    return split_df.select(*BAR_KEY, "row_idx", "split")


def random_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order all complete bars randomly and hold out exactly 20% of them."""
    latest_df = get_latest_versions(
        _read_completeness_flags(spark, data_dir), BAR_KEY, inputs.VERSION
    )
    complete_df = stage(latest_df.where("complete").select(*BAR_KEY), "complete-bars")
    return splits.random_split(complete_df, BAR_KEY).select(*BAR_KEY, "row_no", "split")


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a random 20% of each series' labelled bars, stratified by the up label."""
    return splits.stratified_split(
        _stage_up_labels(spark, data_dir), ["ts"], ["symbol"]
    ).select(*BAR_KEY, "label", "split")


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each series' bars to five time-series cross-validation folds."""
    return (
        WalkForward.last_blocks()
        .members(_read_complete_series(spark, data_dir))
        .select(*_MEMBER_COLUMNS)
    )


def rolling_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each series' bars to rolling walk-forward folds of 252 training and 63 test bars."""
    return (
        WalkForward.rolling()
        .members(_read_complete_series(spark, data_dir))
        .select(*_MEMBER_COLUMNS)
    )


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' expanding-window fold bounds, starting at 500 training bars and adding 100 per fold."""
    return WalkForward.expanding().bounds(_read_complete_series(spark, data_dir))


def walk_forward_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each walk-forward window of the 15-feature table as a matrix of the available requested features."""
    features_df = inputs.features(spark, data_dir, BASIC)
    return export_windows(
        features_df, REQUESTED_FEATURES, reserve_scratch_folder(spark, "windows")
    )["windows"]


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all labelled bars, in time order, to five stratified folds."""
    pooled_series = Series.of(
        _stage_up_labels(spark, data_dir), keys=(), order=("ts", "symbol")
    )
    return (
        splits.stratified_folds(pooled_series)
        .to_frame()
        .select(*BAR_KEY, "label", "fold")
    )


def _read_completeness_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each bar version to its key, version and completeness flag to avoid shuffling price columns."""
    is_complete = all_not_null(QUOTE_VALUES)
    return inputs.read_bar_feed(spark, data_dir).select(
        *BAR_KEY, inputs.VERSION, is_complete.alias("complete")
    )


def _read_complete_series(spark: SparkSession, data_dir: str) -> Series:
    return Series.of(
        _read_completeness_flags(spark, data_dir), version=inputs.VERSION
    ).where(col("complete"))


def _stage_up_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels_df = inputs.indicators(spark, data_dir, ["up_label"]).withColumnRenamed(
        "up_label", "label"
    )
    return stage(labels_df.dropna(subset="label"), "labels")
