"""Data profiling reports for the bar feed and the flower measurements."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from barflow.functions.classes import DIRECTIONS, class_name
from barflow.operators import profiling
from barflow.operators.cleaning import nullify_non_finite
from barflow.plans import inputs
from barflow.sources.tables import BAR_KEY, BAR_VALUES, MEASUREMENTS, PRICES, read_table

UNKNOWN_SPECIES = -1


def bar_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw bar feed: total row count, plus each column's type and non-null count."""
    return profiling.profile_table(read_table(spark, data_dir, "price_bars"))


def series_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five bars of each series with their row indexes."""
    head_tail_df = profiling.head_and_tail(
        inputs.read_bar_feed(spark, data_dir), version=inputs.VERSION
    )
    return head_tail_df.select(
        *BAR_KEY, "row_idx", "bar_count", "in_head", "in_tail", *BAR_VALUES
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per symbol and column in the raw feed, before deduplication."""
    return profiling.missing_report(
        read_table(spark, data_dir, "price_bars"), BAR_VALUES, by=["symbol"]
    )


def bar_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min and max of the price and volume columns per series."""
    return profiling.column_stats(
        inputs.bars(spark, data_dir), BAR_VALUES, by=["symbol"]
    )


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bar count, time span and return statistics of each series."""
    return profiling.summarize_series(
        inputs.read_bar_feed(spark, data_dir), version=inputs.VERSION
    )


def price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the price columns of each series."""
    return profiling.pair_correlations(
        inputs.bars(spark, data_dir), list(combinations(sorted(PRICES), 2)), ["symbol"]
    )


def direction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of next-bar direction labels (Down, Sideways, Up) per series."""
    labelled_df = inputs.indicators(spark, data_dir, ["direction_label"])
    return profiling.class_distribution(
        labelled_df,
        "direction_label",
        DIRECTIONS,
        ["symbol"],
        class_column="direction",
        count_column="bar_count",
    )


def direction_by_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's next-bar direction distribution, split by whether the close is above its five-bar SMA."""
    labelled_df = inputs.indicators(
        spark, data_dir, ["sma_5", "above_sma_5", "direction_label"]
    ).dropna()
    counts_df = labelled_df.groupBy("symbol", "above_sma_5", "direction_label").agg(
        count("*").alias("bar_count")
    )
    share = col("bar_count") / F.sum("bar_count").over(
        Window.partitionBy("symbol", "above_sma_5")
    )
    direction = class_name("direction_label").alias("direction")
    return counts_df.select(
        "symbol", "above_sma_5", direction, "bar_count", share.alias("share")
    )


def flower_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of each flower measurement."""
    unpivoted_df = read_table(spark, data_dir, "flowers").unpivot(
        [], list(MEASUREMENTS), "measure", "length"
    )
    return profiling.histogram(
        unpivoted_df, "length", by=["measure"]
    ).withColumnRenamed("row_count", "flower_count")


def flower_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of each measurement pair by species, for plotting a scatter matrix."""
    flowers_df = read_table(spark, data_dir, "flowers").fillna(
        {"species": UNKNOWN_SPECIES}
    )
    column_mapping = {
        "column_x": "measure_x",
        "column_y": "measure_y",
        "row_count": "flower_count",
    }
    return profiling.pair_density(
        flowers_df, MEASUREMENTS, by=["species"]
    ).withColumnsRenamed(column_mapping)


def flower_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the four measurements using pairwise-complete observations."""
    flowers_df = nullify_non_finite(
        read_table(spark, data_dir, "flowers"), MEASUREMENTS
    )
    correlations_df = profiling.correlation_matrix(flowers_df, MEASUREMENTS)
    return correlations_df.withColumnsRenamed(
        {"column_a": "measure_a", "column_b": "measure_b"}
    )
