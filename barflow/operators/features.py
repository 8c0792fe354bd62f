"""Feature sets for the four training tables, each with its indicators and target label."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if

from barflow.functions.numeric import all_not_null
from barflow.operators.frames import explode_records, record
from barflow.operators.indicators import FLAG_COLUMNS, with_indicators
from barflow.operators.series import KEYS, ORDER


@dataclass(frozen=True)
class FeatureSet:
    """A model's features, its label indicator, and ``warm_up`` indicators that must also be non-null."""

    name: str
    features: tuple[str, ...]
    label: str
    warm_up: tuple[str, ...] = ()

    @property
    def indicators(self) -> tuple[str, ...]:
        return (*self.features, *self.warm_up, self.label)

    @property
    def schema(self) -> str:
        """The training table's schema as a DDL string."""
        column_types = {"volume": "bigint"} | dict.fromkeys(FLAG_COLUMNS, "int")
        feature_ddl = ", ".join(
            f"{name} {column_types.get(name, 'double')}" for name in self.features
        )
        return f"symbol string, ts timestamp, {feature_ddl}, label int"

    def is_complete(self, *, labelled: bool = True) -> Column:
        """Return a predicate that all features, warm-up indicators and, if ``labelled``, the label are non-null."""
        return all_not_null(
            self.indicators if labelled else (*self.features, *self.warm_up)
        )


BASIC = FeatureSet(
    "basic",
    (
        "open",
        "high",
        "low",
        "volume",
        "close_return",
        "volume_change",
        "above_sma_5",
        "above_sma_10",
        "return_std_5",
        "high_low_ratio",
        "open_close_ratio",
        "price_position",
        "up_day",
        "close_momentum_3",
        "volume_momentum_3",
    ),
    label="direction_label",
    # above_sma_10 is 0 while sma_10 is still null, which would be mistaken for a real observation.
    warm_up=("sma_10",),
)
EXTENDED = FeatureSet(
    "extended",
    (
        *BASIC.features,
        "above_sma_3",
        "return_std_10",
        "close_momentum_2",
        "close_momentum_5",
        "volume_momentum_1",
        "volume_momentum_2",
        "volume_momentum_5",
        "rsi",
        "bb_position",
    ),
    label="direction_label",
)
INTRADAY = FeatureSet(
    "intraday",
    (
        "volume",
        "price_range",
        "intraday_change",
        "intraday_pct",
        "volume_sma_5",
        "volume_above_sma_5",
    ),
    label="up_label",
)
MOMENTUM = FeatureSet(
    "momentum",
    (
        "close_return",
        "range_frac",
        "intraday_frac",
        "high_close_frac",
        "close_low_frac",
        "sma_ratio_5",
        "sma_ratio_10",
        "sma_ratio_20",
        "sma_slope_5",
        "sma_slope_10",
        "sma_slope_20",
        "volume_ratio",
        "volume_change",
        "close_std_5",
        "close_std_10",
        "std_ratio",
        "rsi",
        "macd",
        "macd_signal",
        "macd_histogram",
        "close_return_lag_1",
        "close_return_lag_2",
        "close_return_lag_3",
        "volume_ratio_lag_1",
        "volume_ratio_lag_2",
        "volume_ratio_lag_3",
    ),
    label="up_label",
)
FEATURE_SETS = (BASIC, EXTENDED, INTRADAY, MOMENTUM)


def build_feature_table(
    bars: DataFrame,
    feature_set: FeatureSet,
    keys: Sequence[str] = KEYS,
    order: Sequence[str] = ORDER,
    *,
    version: str | None = None,
    labelled: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per complete bar, with its features, ``label`` and any columns or indicators in ``keep``.

    Incomplete bars are dropped only after the windows are computed, so they still contribute to nearby rows.
    Pass ``labelled=False`` for scoring, to retain bars whose label is not yet known.
    """
    indicators_df = with_indicators(
        bars, [*feature_set.indicators, *keep], keys, order, version=version
    )
    return indicators_df.where(feature_set.is_complete(labelled=labelled)).select(
        *keys,
        *order,
        *feature_set.features,
        col(feature_set.label).alias("label"),
        *keep,
    )


def summarize_dropped_rows(
    bars: DataFrame,
    feature_sets: Sequence[FeatureSet] = FEATURE_SETS,
    keys: Sequence[str] = KEYS,
    order: Sequence[str] = ORDER,
    *,
    version: str | None = None,
) -> DataFrame:
    """Count the bars kept in and dropped from the training table, per series and feature set."""
    indicator_names = [
        name for feature_set in feature_sets for name in feature_set.indicators
    ]
    counts = (
        with_indicators(bars, indicator_names, keys, order, version=version)
        .groupBy(*keys)
        .agg(
            count("*").alias("bar_count"),
            *[count_if(s.is_complete()).alias(s.name) for s in feature_sets],
        )
    )
    total = col("bar_count")
    return counts.select(
        *keys,
        explode_records(
            record(
                feature_set=s.name,
                bar_count=total,
                kept_rows=col(s.name),
                lost_rows=total - col(s.name),
            )
            for s in feature_sets
        ),
    )


def select_features(
    df: DataFrame,
    features: Sequence[str],
    label: str = "label",
    *,
    ignore_missing: bool = False,
) -> DataFrame:
    """Select the feature and label columns. Missing features raise ``ValueError`` unless ``ignore_missing`` is set."""
    missing = [name for name in features if name not in df.columns]
    if missing and not ignore_missing:
        raise ValueError(f"missing features: {', '.join(missing)}")
    return df.select(*[name for name in features if name not in missing], label)


def feature_vector(features: Sequence[str | Column]) -> Column:
    """The features as one ``array<double>``."""
    return array(*features).cast("array<double>")
