"""Test that incremental updates match a full recomputation while reading and recomputing only the affected data."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, timestamp_seconds, when

from barflow.operators import incremental
from barflow.operators.cells import build_cell_filter, with_cell
from barflow.operators.cleaning import get_bar_versions, get_current_bars
from barflow.operators.exponential import MACD_COLUMNS, STATE_TYPE, with_macd
from barflow.operators.groups import BROADCAST_GROUPS_SETTING
from barflow.operators.indicators import with_indicators
from barflow.operators.series import Series
from barflow.streaming.bars import indicator_table, keep_indicators_current
from barflow.streaming.feeds import read_feed
from barflow.workspace import stage
from tests.support import (
    assert_same_rows,
    generate_price_bars,
    day,
    to_sorted_pandas,
    get_physical_plan,
    settings,
)


@pytest.fixture(scope="module")
def versions(spark):
    return stage(
        with_cell(
            get_bar_versions(
                generate_price_bars(spark, {"A": 1_500, "B": 1_500, "C": 1_500})
            )
        )
    )


def test_recomputes_affected_rows_across_long_gaps(versions):
    ts = col("ts")
    is_a = col("symbol") == "A"
    is_b = col("symbol") == "B"
    bars = versions.where(is_a | ~ts.between(day(300), day(1_496)))
    is_new = when(is_b, ts == day(298)).otherwise(
        (ts == day(1_499)) | (is_a & (ts == day(100)))
    )
    history = bars.where(~is_new)
    new_bars = bars.where(is_new)
    recomputed = incremental.recompute_affected_indicators(
        history, new_bars, incremental.trading_days(history), ["sma_5"], "bar_id"
    )
    is_affected = (
        (ts == day(1_499))
        | (is_a & ts.between(day(100), day(104)))
        | (is_b & (ts >= day(298)))
    )
    assert_same_rows(recomputed, with_indicators(bars, ["sma_5"]).where(is_affected))


def test_late_data_for_many_symbols_prunes_cells_and_selects_only_adjacent_rows(
    spark, capsys
):
    symbol = col("id") % 300
    day_index = floor(col("id") / 300)
    columns = {
        "symbol": symbol.cast("string"),
        "ts": timestamp_seconds(day_index * 86_400),
    }
    history = stage(with_cell(spark.range(300 * 900).withColumns(columns)))
    late_bars = history.where(day_index == symbol * 2 + 10)
    context = incremental.get_surrounding_history(
        history, late_bars, incremental.trading_days(history), 5
    )
    assert re.search(r"PushedFilters: .*In\(cell", get_physical_plan(context, capsys))
    assert context.count() == 300 * 11
    assert history.where(build_cell_filter(context)).count() < 0.1 * history.count()


@pytest.mark.parametrize("cut", [False, True], ids=["whole", "cut"])
def test_long_stream_with_late_correction_matches_pandas(spark, tmp_path, request, cut):
    if cut:
        request.getfixturevalue("tiny_blocks")
    feed = generate_price_bars(spark, {"A": 5_000})
    bar_id = col("bar_id")
    feed = feed.withColumn("close", when(~bar_id.between(4_000, 4_900), col("close")))
    # Use a synthetic close large enough to still dominate the EMAs 2,000 bars later.
    correction = feed.where(bar_id == 3_000).withColumns(
        {"close": lit(1e90), "bar_id": bar_id + 5_000}
    )
    (tmp_path / "landing").mkdir()
    for batch_id, batch in enumerate(
        [feed.where(bar_id < 4_950), correction, feed.where(bar_id >= 4_950)]
    ):
        pq.write_table(batch.toArrow(), tmp_path / "landing" / f"{batch_id}.parquet")
    stream = read_feed(
        spark, str(tmp_path / "landing"), "price_bars", files_per_batch=1
    )
    keep_indicators_current(stream, str(tmp_path)).awaitTermination()

    close = to_sorted_pandas(get_current_bars(feed.union(correction)), "ts").close
    macd = close.ewm(span=12).mean() - close.ewm(span=26).mean()
    latest = (
        indicator_table(spark, str(tmp_path))
        .read()
        .select("bar_count", "sma_20", "macd", "macd_signal")
        .first()
    )
    np.testing.assert_allclose(
        latest,
        [5_000, close[-20:].mean(), macd.iloc[-1], macd.ewm(span=9).mean().iloc[-1]],
    )


def test_day_lookup_above_threshold_is_not_broadcast(spark, versions, capsys):
    with settings(spark, {BROADCAST_GROUPS_SETTING: "1000"}):
        context = incremental.get_surrounding_history(
            versions, versions, incremental.trading_days(versions), 5
        )
    assert "Broadcast" not in get_physical_plan(context, capsys)
    assert_same_rows(context, versions)


def test_dense_cell_set_uses_range_filter(spark):
    cells = spark.range(6_000).select(col("id").cast("int").alias("cell"))
    condition = build_cell_filter(
        cells.where("cell between 1000 and 4999 and cell % 10 != 5")
    )
    assert len(str(condition)) < 100
    assert cells.where(condition).agg(
        F.min("cell"), F.max("cell"), count("*")
    ).first() == (1_000, 4_999, 4_000)


@pytest.mark.parametrize("cut", [False, True], ids=["whole", "cut"])
def test_macd_resumes_from_state_without_window_operator(
    versions, request, capsys, cut
):
    bars = versions.withColumn(
        "close", when(~(col("bar_id") % 700).between(0, 300), col("close"))
    )
    expected = with_macd(Series.of(bars)).to_frame().where(col("ts") > day(799))
    initial_bars = bars.where(col("ts") <= day(799)).withColumn(
        "state", lit(None).cast(STATE_TYPE)
    )
    states = (
        with_macd(Series.of(initial_bars), state="state")
        .to_frame()
        .where(col("ts") == day(799))
    )
    new_bars = stage(
        bars.where(col("ts") > day(799)).join(
            states.select("symbol", "state"), "symbol"
        )
    )
    if cut:
        request.getfixturevalue("tiny_blocks")
    resumed = with_macd(Series.of(new_bars, before=3), state="state").to_frame()
    assert "Window" not in get_physical_plan(resumed, capsys)
    assert_same_rows(
        *(df.select("symbol", "ts", *MACD_COLUMNS) for df in (resumed, expected)),
        tolerance=1e-9,
    )
