"""Test that splitting series into blocks reduces skew without changing results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, lag, lead, lit, log1p, sin, when

from barflow.operators.blocks import BLOCK_COLUMN, MIN_ROWS_SETTING, UNSPLIT_BLOCK
from barflow.operators.exponential import with_ema, with_macd
from barflow.operators.frames import create_local_df
from barflow.operators.groups import BROADCAST_GROUPS_SETTING, with_group_aggregate
from barflow.operators.series import Series, get_last_rows, get_latest_versions
from tests.support import assert_same_rows, closes, to_sorted_pandas, settings, values


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data: a hot key with a third of the rows, a long null-key series and many short series."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 6 != 1, (row_id % 41).cast("string")
    )
    value = when(~row_id.between(600, 2_400) & (row_id % 7 != 0), sin(row_id) * 10 + 50)
    return spark.range(0, 6_000, 1, 5).select(
        key.alias("key"), (row_id * row_id).alias("at"), value.alias("x")
    )


def test_short_series_are_not_split(skewed):
    assert not Series.of(skewed, ["key"], ["at"]).is_cut


def test_windows_sums_and_row_numbers_across_blocks(skewed, tiny_blocks):
    series = Series.of(skewed, ["key"], ["at"], before=4, after=2)
    assert series.is_cut
    window = series.window
    windowed = series.with_columns(
        {"back": lag("at", 4).over(window), "on": lead("at", 2).over(window)}
    )
    summed = windowed.with_aggregates(
        running={"so_far": col("at")}, totals={"total": col("at")}
    )
    result = to_sorted_pandas(
        summed.numbered(minima={"first": col("at")}).to_frame(), "at"
    )

    groups = to_sorted_pandas(skewed, "at").groupby("key", dropna=False)["at"]
    expected = {
        "back": groups.shift(4),
        "on": groups.shift(-2),
        "so_far": groups.cumsum(),
        "total": groups.transform("sum"),
        "row_idx": groups.cumcount(),
        "row_count": groups.transform("size"),
        "first": groups.transform("first"),
    }
    for name, expected_values in expected.items():
        np.testing.assert_array_equal(result[name], expected_values, err_msg=name)


def test_hot_key_is_split_into_bounded_blocks(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    df = spark.range(300_000).select(key.alias("key"), log1p("id").alias("at"))
    with settings(spark, {MIN_ROWS_SETTING: "1000"}):
        block_sizes = to_sorted_pandas(
            Series.of(df, ["key"], ["at"], before=22, after=1)
            .rows.groupBy("key", BLOCK_COLUMN)
            .count()
        )
    assert block_sizes["count"].max() < 15_000
    assert block_sizes["count"].sum() < 310_000
    assert set(block_sizes[block_sizes.key != -1][BLOCK_COLUMN]) == {UNSPLIT_BLOCK}


def test_heavily_duplicated_key_is_deduplicated_before_window_shuffle(
    spark, tiny_blocks
):
    order_key = when(col("id") % 2 == 0, 7).otherwise(col("id"))
    df = spark.range(4_000).select(
        lit("a").alias("key"), order_key.alias("at"), (col("id") % 4).alias("version")
    )
    series = Series.of(df, ["key"], ["at"], version="version")
    assert series.plan.crowded
    assert_same_rows(
        series.to_frame(), get_latest_versions(df, ["key", "at"], "version")
    )


def test_latest_version_keeps_entire_row_including_nulls(spark):
    versions = [("a", 1, 5.0), ("a", 3, None), ("a", 3, None), ("a", 2, 6.0)]
    df = create_local_df(spark, versions, "k string, v int, x double")
    assert get_latest_versions(df, ["k"], "v").collect() == [("a", 3, None)]


def test_get_last_rows(spark):
    assert values(
        get_last_rows(closes(spark, [1, 2, 3, 4]), 2), "close", "recency"
    ) == [4, 3]


@pytest.mark.parametrize(
    ("prices", "expected"),
    [
        ([1, 2, 3, 4], [1, 5 / 3, 17 / 7, 49 / 15]),
        ([1, None, 2], [1, 1, 1.8]),
        ([None, None, 3], [None, None, 3]),
    ],
)
def test_ema_matches_known_values(spark, prices, expected):
    ema_series = with_ema(Series.of(closes(spark, prices)), "close", {"mean": 3})
    assert values(ema_series.to_frame(), "mean") == pytest.approx(expected)


@pytest.mark.parametrize("block_rows", ["20", "50000"])
def test_ema_matches_pandas(spark, skewed, block_rows):
    spans = {"fast": 1.5, "usual": 26, "slow": 400}
    with settings(spark, {MIN_ROWS_SETTING: block_rows}):
        result = to_sorted_pandas(
            with_ema(Series.of(skewed, ["key"], ["at"]), "x", spans).to_frame(), "at"
        )
    for name, span in spans.items():
        expected = result.groupby("key", dropna=False).x.transform(
            lambda x, span=span: x.ewm(span=span).mean()
        )
        np.testing.assert_allclose(result[name], expected, rtol=1e-11, err_msg=name)


@pytest.mark.parametrize("block_rows", ["3000", "50000"])
def test_macd_handles_weight_underflow_across_long_null_gap(spark, block_rows):
    close = when(~col("id").between(2_000, 24_000), cos(col("id") / 9) * 40 + 500)
    with settings(spark, {MIN_ROWS_SETTING: block_rows}):
        series = Series.of(spark.range(27_000).withColumn("close", close), (), ["id"])
        result = to_sorted_pandas(with_macd(series).to_frame(), "id")
    expected_macd: pd.Series = (
        result.close.ewm(span=12).mean() - result.close.ewm(span=26).mean()
    )
    np.testing.assert_allclose(result.macd, expected_macd, atol=1e-9)
    np.testing.assert_allclose(
        result.macd_signal, expected_macd.ewm(span=9).mean(), atol=1e-9
    )


def test_ema_propagates_early_values_across_all_chunks(spark):
    spike_df = spark.range(4_000).withColumn(
        "close", when(col("id") == 5, 1e150).otherwise(1.0)
    )
    result = to_sorted_pandas(
        with_ema(Series.of(spike_df, (), ["id"]), "close", {"mean": 26}).to_frame(),
        "id",
    )
    np.testing.assert_allclose(
        result["mean"], result.close.ewm(span=26).mean(), rtol=1e-10
    )


@pytest.mark.parametrize("broadcast_limit", ["1000", "3"])
def test_group_aggregate_with_broadcast_and_salted_joins(
    spark, skewed, tiny_blocks, broadcast_limit
):
    with settings(spark, {BROADCAST_GROUPS_SETTING: broadcast_limit}):
        result = to_sorted_pandas(
            with_group_aggregate(skewed, ["key"], "top", F.max("at")), "at"
        )
    assert list(result.columns) == [*skewed.columns, "top"]
    np.testing.assert_array_equal(
        result.top,
        to_sorted_pandas(skewed, "at")
        .groupby("key", dropna=False)["at"]
        .transform("max"),
    )
