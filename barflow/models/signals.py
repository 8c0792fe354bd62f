"""Predict price direction with a decision tree, scoring only the latest bars of each symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, date_add

from barflow.functions.classes import class_name, probability_columns
from barflow.functions.dates import utc_date
from barflow.models.trees import Tree
from barflow.operators.frames import explode_range
from barflow.operators.series import get_last_rows


def predict_latest(tree: Tree, features_df: DataFrame) -> DataFrame:
    """Predict the direction for each symbol's latest feature row, returning its timestamp as ``as_of_ts``."""
    scored_df = tree.score(get_last_rows(features_df, 1))
    return scored_df.withColumn(
        "predicted_direction", class_name("predicted")
    ).withColumnRenamed("ts", "as_of_ts")


def predict_recent(
    tree: Tree, labelled_df: DataFrame, num_rows: int = 5, decimals: int = 3
) -> DataFrame:
    """Return predicted and actual directions for each symbol's last ``num_rows`` labelled rows.

    Symbols with fewer rows are excluded.
    """
    row_count = count("*").over(Window.partitionBy("symbol"))
    recent_df = (
        get_last_rows(labelled_df, num_rows)
        .withColumn("found", row_count)
        .where(col("found") == num_rows)
    )
    return tree.score(recent_df).select(
        "symbol",
        "ts",
        "recency",
        "close",
        class_name("predicted").alias("predicted_direction"),
        class_name("label").alias("actual_direction"),
        *probability_columns("probs", decimals=decimals),
    )


def forecast(tree: Tree, features_df: DataFrame, days: int = 5) -> DataFrame:
    """Repeat the latest prediction for the next ``days`` calendar days, since the tree only predicts one bar ahead."""
    return (
        predict_latest(tree, features_df)
        .withColumn("days_ahead", explode_range(1, days))
        .select(
            "symbol",
            "days_ahead",
            "as_of_ts",
            date_add(utc_date("as_of_ts"), "days_ahead").alias("forecast_date"),
            "predicted_direction",
            *probability_columns("probs"),
        )
    )
