"""Test indicators and feature sets against hand-computed values."""

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from barflow.functions import windows
from barflow.operators.cleaning import get_bar_versions
from barflow.operators.features import (
    FEATURE_SETS,
    MOMENTUM,
    build_feature_table,
    summarize_dropped_rows,
    select_features,
)
from barflow.operators.indicators import CATALOGUE, reach, rolling, with_indicators
from tests.support import (
    assert_same_rows,
    generate_price_bars,
    closes,
    day,
    get_physical_plan,
    values,
)

parametrize_feature_sets = pytest.mark.parametrize(
    "feature_set", FEATURE_SETS, ids=lambda feature_set: feature_set.name
)


def test_indicators_match_known_values(spark):
    expected = {
        "direction_label": [1, 2, 1, 0, 1, None],
        "up_label": [1, 1, 0, 0, 0, None],
        "up_day": [0, 1, 1, 0, 0, 0],
        "sma_5": [None] * 4 + [101.0, 100.8],
        "above_sma_5": [0] * 6,
        "return_std_5": [None] * 5 + [0.018935],
        "close_std_5": [None] * 4 + [1.581139, 1.788854],
    }
    result = (
        with_indicators(closes(spark, [100, 101, 103, 102, 99, 99]), list(expected))
        .toArrow()
        .sort_by("ts")
    )
    for name, expected_values in expected.items():
        assert result[name].to_pylist() == pytest.approx(
            expected_values, abs=1e-6
        ), name


def test_rsi_and_bollinger_position_on_rising_series(spark):
    result = with_indicators(closes(spark, range(1, 21)), ["rsi", "bb_position"])
    assert values(result, "rsi") == [None] * 13 + [100.0] * 7
    assert values(result, "bb_position") == pytest.approx(
        [None] * 19 + [0.901448], abs=1e-6
    )


def test_constant_series_has_zero_volatility_and_is_not_above_sma(spark):
    names = [
        "rsi",
        "bb_position",
        "std_ratio",
        "close_std_10",
        "above_sma_3",
        "above_sma_10",
    ]
    result = with_indicators(closes(spark, [0.1] * 25), names).where(
        col("ts") == day(24)
    )
    assert result.select(*names).first() == (None, None, None, 0.0, 0, 0)


def test_custom_indicator(spark):
    catalogue = {**CATALOGUE, "sma_2": rolling(windows.rolling_mean, "close", 2)}
    result = with_indicators(
        closes(spark, [1, 3, None, 5, 9]), ["sma_2"], catalogue=catalogue
    )
    assert values(result, "sma_2") == [None, 2, None, None, 7]


def test_unknown_indicator_raises(spark):
    with pytest.raises(ValueError, match="sma_7"):
        with_indicators(closes(spark, [1]), ["sma_7"])


def test_lookback_and_lookahead_accumulate_across_dependencies():
    assert reach(MOMENTUM.indicators) == (22, 1)
    assert reach(["rsi"]) == (14, 0)


def test_retained_row_counts_for_one_year_of_clean_data(spark):
    summary = summarize_dropped_rows(
        get_bar_versions(generate_price_bars(spark, {"A": 252}))
    )
    retained_counts = dict(summary.select("feature_set", "kept_rows").collect())
    assert retained_counts == {
        "basic": 242,
        "extended": 232,
        "intraday": 247,
        "momentum": 229,
    }


def test_features_ignore_future_bars_and_other_symbols(spark):
    bars = get_bar_versions(generate_price_bars(spark, {"A": 80, "B": 80}))
    in_subset = (col("symbol") == "A") & (col("ts") < day(50))
    expected = build_feature_table(bars.where(in_subset), MOMENTUM, labelled=False)
    assert_same_rows(
        build_feature_table(bars, MOMENTUM).where(in_subset).drop("label"),
        expected.drop("label"),
        tolerance=0,
    )


@parametrize_feature_sets
def test_feature_table_uses_one_shuffle_and_no_python_udfs(spark, capsys, feature_set):
    features_df = build_feature_table(
        get_bar_versions(generate_price_bars(spark, {"A": 5, "B": 5})),
        feature_set,
        version="bar_id",
    )
    plan = get_physical_plan(features_df, capsys)
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Pandas" not in plan
    assert features_df.schema.toNullable() == StructType.fromDDL(feature_set.schema)


def test_select_features(spark):
    df = closes(spark, [1]).withColumn("label", lit(1))
    assert select_features(df, ["close", "rsi"], ignore_missing=True).columns == [
        "close",
        "label",
    ]
    with pytest.raises(ValueError, match="rsi"):
        select_features(df, ["close", "rsi"])
