"""Technical indicators and next-bar labels, with one row per bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barflow.functions.classes import class_name
from barflow.operators.exponential import MACD_COLUMNS
from barflow.operators.indicators import (
    BAR_SHAPE_COLUMNS,
    build_indicator_series,
    with_bar_shape,
)
from barflow.plans import inputs
from barflow.sources.tables import BAR_KEY

RETURN_COLUMNS = (
    "close_diff",
    "close_return",
    "volume_change",
    "close_momentum_2",
    "close_momentum_3",
    "close_momentum_5",
    "volume_momentum_1",
    "volume_momentum_2",
    "volume_momentum_3",
    "volume_momentum_5",
    "close_return_lag_1",
    "close_return_lag_2",
    "close_return_lag_3",
    "up_day",
)
AVERAGE_COLUMNS = (
    "sma_3",
    "sma_5",
    "sma_10",
    "sma_20",
    "above_sma_3",
    "above_sma_5",
    "above_sma_10",
    "sma_ratio_5",
    "sma_ratio_10",
    "sma_ratio_20",
    "sma_slope_5",
    "sma_slope_10",
    "sma_slope_20",
    "volume_sma_5",
    "volume_sma_10",
    "volume_above_sma_5",
    "volume_ratio",
)
VOLATILITY_COLUMNS = (
    "return_std_5",
    "return_std_10",
    "close_std_5",
    "close_std_10",
    "std_ratio",
)
STRENGTH_COLUMNS = ("avg_gain", "avg_loss", "rsi")
BAND_COLUMNS = ("bb_middle", "bb_upper", "bb_lower", "bb_position")


def bar_shape_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's high-low range, open-to-close change and close position within the range."""
    return with_bar_shape(inputs.bars(spark, data_dir)).select(
        *BAR_KEY, *BAR_SHAPE_COLUMNS
    )


def returns_and_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bar-to-bar changes and momentum ratios for close and volume, plus lagged returns."""
    series = build_indicator_series(
        inputs.read_bar_feed(spark, data_dir), RETURN_COLUMNS, version=inputs.VERSION
    )
    return (
        series.numbered("row_idx")
        .to_frame()
        .select(*BAR_KEY, "row_idx", *RETURN_COLUMNS)
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple moving averages of close and volume, with above-average flags, ratios and slopes."""
    return inputs.indicators(spark, data_dir, AVERAGE_COLUMNS)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5- and 10-bar rolling standard deviations of returns and prices, and the short-to-long ratio."""
    return inputs.indicators(spark, data_dir, VOLATILITY_COLUMNS)


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) from simple moving averages of gains and losses."""
    return inputs.indicators(spark, data_dir, STRENGTH_COLUMNS)


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bar Bollinger Bands at two standard deviations, and the close's position relative to them."""
    return inputs.indicators(spark, data_dir, BAND_COLUMNS)


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full-history exponential moving averages of the close, with the MACD line, signal and histogram."""
    return inputs.indicators(spark, data_dir, MACD_COLUMNS)


def next_bar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-class and binary labels for the direction of the next close after each bar."""
    labels_df = inputs.indicators(
        spark, data_dir, ["next_close", "forward_return", "direction_label", "up_label"]
    )
    label = col("direction_label")
    return labels_df.select(
        *BAR_KEY,
        "next_close",
        "forward_return",
        label.alias("label"),
        class_name(label).alias("direction"),
        "up_label",
    )
