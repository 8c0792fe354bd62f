"""Test the physical plan properties that keep queries scalable."""

import re

import pytest

from barflow.plans import evaluation, features, indicators, profiles, splits, trees
from tests.support import get_physical_plan


def test_scan_prunes_unused_columns(spark, small_dir, capsys):
    plan = get_physical_plan(indicators.relative_strength(spark, small_dir), capsys)
    assert (
        "ReadSchema: struct<bar_id:bigint,symbol:string,ts:timestamp,close:double>"
        in plan
    )


def test_score_filters_are_pushed_down(spark, small_dir, capsys):
    plan = get_physical_plan(evaluation.binary_metrics(spark, small_dir), capsys)
    assert "GreaterThanOrEqual(label,0)" in plan and plan.count("Exchange") == 1


def test_split_series_use_one_shuffle_and_one_sort(
    spark, awkward_dir, tiny_blocks, capsys
):
    plan = get_physical_plan(features.extended_features(spark, awkward_dir), capsys)
    assert re.findall(r"Exchange (\w+)\((\w+)#\d+, (\w+)#", plan) == [
        ("hashpartitioning", "symbol", "_block")
    ]
    assert plan.count("Exchange") == plan.count("Sort ") == 1


@pytest.mark.parametrize("query", [indicators.macd_lines, features.momentum_features])
def test_ema_on_split_series_uses_one_scan_and_one_shuffle(
    spark, awkward_dir, tiny_blocks, capsys, query
):
    plan = get_physical_plan(query(spark, awkward_dir), capsys)
    assert (
        len(re.findall(r"FileScan parquet \[bar_id", plan))
        == plan.count("Exchange hashpartitioning")
        == 1
    )
    assert plan.count("BroadcastExchange") == 2 and "Pandas" not in plan


@pytest.mark.parametrize("query", [trees.recent_predictions, trees.direction_forecast])
def test_latest_rows_are_selected_before_shuffle(
    spark, awkward_dir, tiny_blocks, capsys, query
):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(query(spark, awkward_dir), capsys),
    )


def test_filter_does_not_duplicate_subqueries(spark, awkward_dir, tiny_blocks, capsys):
    scored = trees.score_saved_tree(spark, awkward_dir)
    base_plan, filtered_plan = (
        get_physical_plan(df, capsys) for df in (scored, scored.where("predicted = 2"))
    )
    assert filtered_plan.count("Subquery") == base_plan.count("Subquery")
    time_split_plan = get_physical_plan(splits.time_split(spark, awkward_dir), capsys)
    assert not re.search(r"Filter .*Subquery", time_split_plan)


@pytest.mark.parametrize(
    "query",
    [
        profiles.flower_pair_density,
        splits.stratified_folds,
        splits.rolling_folds,
        evaluation.threshold_sweep,
    ],
)
def test_global_aggregates_and_grids_avoid_cross_joins(
    spark, awkward_dir, tiny_blocks, capsys, query
):
    plan = get_physical_plan(query(spark, awkward_dir), capsys)
    assert "Cartesian" not in plan and "NestedLoop" not in plan
