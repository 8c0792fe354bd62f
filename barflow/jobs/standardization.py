"""Build standardized feature vectors and save the scaler statistics for reuse on new bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barflow.jobs.outputs import Tables, write_reports
from barflow.operators.calendar import Calendar
from barflow.operators.cleaning import get_bar_versions
from barflow.operators.features import (
    INTRADAY,
    FeatureSet,
    build_feature_table,
    feature_vector,
)
from barflow.operators.scaling import Scaler
from barflow.sources.tables import BAR_KEY, conform_to_schema
from barflow.workspace import releases_scratch, stage


@releases_scratch
def run_standardization(
    price_bars: DataFrame,
    out: str,
    *,
    train_share: float = 0.8,
    feature_set: FeatureSet = INTRADAY,
) -> Tables:
    """Standardize each bar's features with a scaler fitted on the training dates.

    Writes the ``vectors``, which are null if the training set is empty, and the ``scaler`` for :meth:`Scaler.from_table`.
    """
    spark = price_bars.sparkSession
    bars_df = get_bar_versions(conform_to_schema(price_bars, "price_bars"))
    features_df = stage(
        build_feature_table(bars_df, feature_set, version="bar_id"), "features"
    )
    calendar = Calendar.of(features_df)
    scaler = Scaler.fit(
        features_df.where(calendar.within(calendar.holdout(train_share).train)),
        feature_set.features,
    )
    vector = (
        feature_vector(scaler.columns()) if scaler else lit(None).cast("array<double>")
    )
    vectors_df = features_df.select(
        *BAR_KEY,
        calendar.split(train_share).alias("split"),
        vector.alias("features"),
        "label",
    )
    scaler_report = {"scaler": lambda: scaler.to_table(spark)} if scaler else {}
    return write_reports(spark, {"vectors": lambda: vectors_df, **scaler_report}, out)
