"""Views of the input tables shared by multiple queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barflow.operators.cleaning import get_bar_versions, get_current_bars
from barflow.operators.features import FeatureSet, build_feature_table
from barflow.operators.indicators import with_indicators
from barflow.sources.tables import BAR_KEY, read_table

VERSION = "bar_id"


def read_bar_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all versions of each bar. Window operators deduplicate by ``VERSION`` within their own shuffle."""
    return get_bar_versions(read_table(spark, data_dir, "price_bars"))


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bar."""
    return get_current_bars(read_table(spark, data_dir, "price_bars"))


def indicators(spark: SparkSession, data_dir: str, names: Sequence[str]) -> DataFrame:
    """Return one row per bar with the requested indicators."""
    return with_indicators(
        read_bar_feed(spark, data_dir), names, version=VERSION
    ).select(*BAR_KEY, *names)


def features(
    spark: SparkSession,
    data_dir: str,
    feature_set: FeatureSet,
    *,
    labelled: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build a training table for ``feature_set`` from the bar feed."""
    return build_feature_table(
        read_bar_feed(spark, data_dir),
        feature_set,
        version=VERSION,
        labelled=labelled,
        keep=keep,
    )
