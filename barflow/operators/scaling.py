"""Feature scaling and class weights, fitted on training data and applied unchanged to other data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    inline,
    posexplode,
    struct,
)

from barflow.operators.features import feature_vector
from barflow.operators.frames import collect_bounded, create_local_df
from barflow.operators.profiling import population_std

# A feature with a standard deviation below this is treated as constant: it is centred but not scaled.
MIN_DEVIATION = 1e-9
MAX_FEATURES = 10_000


@dataclass(frozen=True)
class Scaler:
    """Standardizes features by mean and population standard deviation. MLlib uses the sample standard deviation."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler | None:
        """Fit a scaler to ``df``, or return None if any feature has no values."""
        values = df.select(
            posexplode(feature_vector(features)).alias("position", "value")
        ).dropna()
        moments = sorted(
            values.groupBy("position")
            .agg(avg("value"), population_std(col("value")))
            .collect()
        )
        if len(moments) < len(features):
            return None
        _, means, stddevs = zip(*moments)
        return cls(
            tuple(features),
            means,
            tuple(std if std >= MIN_DEVIATION else 1.0 for std in stddevs),
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Scaler:
        """Restore a scaler from :meth:`to_table`."""
        rows = sorted(
            collect_bounded(table, MAX_FEATURES, "features"),
            key=lambda row: row["position"],
        )
        return cls(
            *(
                tuple(row[field] for row in rows)
                for field in ("feature", "mean", "scale")
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = zip(range(len(self.features)), self.features, self.means, self.scales)
        return create_local_df(
            spark, rows, "position int, feature string, mean double, scale double"
        )

    def columns(self) -> list[Column]:
        """Return the standardized column expressions in feature order."""
        return [
            (col(name) - mean) / scale
            for name, mean, scale in zip(self.features, self.means, self.scales)
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its standardized value."""
        return df.withColumns(dict(zip(self.features, self.columns())))


def compute_class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Return the row count and balanced weight of each observed class, so all classes have equal total weight."""
    counts = df.groupBy(label).agg(count("*").alias("class_rows"))
    # Only one row per class remains, so it is safe to collect them into an array to attach the mean count.
    summary = counts.agg(
        collect_list(struct(label, "class_rows")).alias("classes"),
        avg("class_rows").alias("fair_share"),
    )
    classes = summary.select(inline("classes"), "fair_share")
    return classes.select(
        label, "class_rows", (col("fair_share") / col("class_rows")).alias("weight")
    )
