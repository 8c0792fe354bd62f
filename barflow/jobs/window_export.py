"""Export walk-forward windows as feature matrices for models trained outside Spark, one window at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, col, lit

from barflow.jobs.outputs import Tables, write_reports
from barflow.operators.features import feature_vector, select_features
from barflow.operators.frames import create_local_df
from barflow.operators.splits import WalkForward
from barflow.sources.tables import BAR_KEY, require_columns
from barflow.workspace import releases_scratch, stage


@releases_scratch
def export_windows(
    table: DataFrame,
    requested: Sequence[str],
    out: str,
    *,
    train: int = 252,
    test: int = 63,
) -> Tables:
    """Write the training and test ``windows`` of each rolling fold of a feature table, one row per window.

    Requested features missing from the table are skipped and listed in the ``availability`` report.
    """
    require_columns(table, BAR_KEY, "the feature table")
    features_df = select_features(table, [*BAR_KEY, *requested], ignore_missing=True)
    feature_names = [name for name in requested if name in features_df.columns]
    fields = [feature_vector(feature_names).alias("values"), "label"]
    windows = WalkForward.rolling(train, test).packed(
        stage(features_df, "window-features"), fields
    )
    output_cols = {
        "first_ts": array_min("rows.ts"),
        "last_ts": array_max("rows.ts"),
        "feature_names": lit(feature_names).cast("array<string>"),
        "matrix": col("rows.values"),
        "labels": col("rows.label"),
    }
    counts = [
        (
            len(requested),
            len(feature_names),
            [name for name in requested if name not in feature_names],
        )
    ]
    availability = create_local_df(
        table.sparkSession,
        counts,
        "requested int, available int, missing array<string>",
    )
    reports = {
        "windows": lambda: windows.withColumns(output_cols).drop("rows"),
        "availability": lambda: availability,
    }
    # Use zstd: adjacent windows share most of their rows, but the repeats fall outside Snappy's match window.
    return write_reports(table.sparkSession, reports, out, compression="zstd")
