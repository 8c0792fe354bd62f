"""Test tree training against a brute-force reference and tree jobs on held-out accuracy."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barflow.functions.parsing import parse_timestamp
from barflow.models import shards
from barflow.operators.features import BASIC
from barflow.plans import features_sql, inputs
from barflow.plans import trees as queries
from barflow.sources.tables import read_table
from tests.support import assert_same_rows, day, to_sorted_pandas, mean_recall, run_sql

FEATURES = ["a", "b", "c", "constant"]
PROBS = ["prob_down", "prob_sideways", "prob_up"]


@pytest.fixture(scope="module")
def planted() -> pd.DataFrame:
    """Synthetic data with noisy rule-based labels and low-cardinality features, so binning keeps every threshold."""
    rng = np.random.default_rng(3)
    df = pd.DataFrame(
        {name: rng.integers(0, 25, 1_500).astype(float) for name in "abc"}
    ).assign(constant=1.0)
    clean_labels = np.where(df.a > 19, 2, (df.b + df.c > 15).astype(int))
    return df.assign(
        id=df.index,
        label=np.where(
            rng.random(1_500) < 0.15, rng.integers(0, 3, 1_500), clean_labels
        ),
    )


def weighted_gini_impurity(df: pd.DataFrame, class_weights: pd.Series) -> float:
    weighted_counts = (df.label.value_counts() * class_weights).fillna(0)
    return weighted_counts.sum() - (weighted_counts**2).sum() / weighted_counts.sum()


def reaching(df: pd.DataFrame, nodes: pd.DataFrame, path: str) -> pd.DataFrame:
    for depth in range(1, len(path)):
        parent = nodes.loc[path[:depth]]
        df = df[(df[parent.feature] <= parent.threshold) == (path[depth] == "L")]
    return df


def assert_node_stats_match(train_df: pd.DataFrame, nodes: pd.DataFrame) -> None:
    class_weights = 1 / train_df.label.value_counts()
    for path, node in nodes.iterrows():
        node_df = reaching(train_df, nodes, path)
        weighted_counts = (
            (node_df.label.value_counts() * class_weights).reindex(range(3)).fillna(0)
        )
        assert node.train_rows == len(node_df)
        assert list(node[PROBS]) == pytest.approx(
            list(weighted_counts / weighted_counts.sum())
        )
        assert node.gini == pytest.approx(
            weighted_gini_impurity(node_df, class_weights) / weighted_counts.sum()
        )


def with_day_numbers(df: pd.DataFrame) -> pd.DataFrame:
    return df.assign(
        day=df.ts.dt.tz_convert("UTC").dt.floor("D").rank(method="dense").astype(int)
        - 1
    )


def test_top_node_stats_match_training_data(spark, awkward_dir):
    nodes = to_sorted_pandas(queries.tree_top_nodes(spark, awkward_dir)).set_index(
        "node"
    )
    df = with_day_numbers(run_sql(features_sql.BASIC_FEATURES, awkward_dir).to_pandas())
    assert nodes.depth.max() == 3
    assert_node_stats_match(df[df.day < df.day.nunique() * 4 // 5], nodes)


def test_per_symbol_trees_match_in_single_task_and_distributed_modes(
    spark, awkward_dir, request
):
    single_task_result = queries.tree_per_symbol(spark, awkward_dir).toArrow()
    result = single_task_result.to_pandas()
    for symbol, symbol_df in to_sorted_pandas(
        inputs.features(spark, awkward_dir, BASIC), "ts"
    ).groupby("symbol"):
        train_df = symbol_df[: len(symbol_df) * 4 // 5]
        scored_df = result[result.symbol == symbol]
        assert sorted(scored_df.ts) == (
            list(symbol_df.ts[len(train_df) :]) if len(train_df) else []
        )
        if 0 < len(train_df) < 10:
            expected_probs = (
                np.isin(range(3), train_df.label) / train_df.label.nunique()
            )
            np.testing.assert_allclose(
                scored_df[PROBS], np.tile(expected_probs, (len(scored_df), 1))
            )
    request.getfixturevalue("tiny_blocks")
    assert_same_rows(
        queries.tree_per_symbol(spark, awkward_dir), single_task_result, tolerance=0
    )


def test_per_symbol_trees_beat_chance(spark, medium_dir):
    assert (
        mean_recall(to_sorted_pandas(queries.tree_per_symbol(spark, medium_dir))) > 0.35
    )


def test_cross_validation(spark, medium_dir):
    result = to_sorted_pandas(queries.tree_cross_validation(spark, medium_dir), "fold")
    df = with_day_numbers(run_sql(features_sql.BASIC_FEATURES, medium_dir).to_pandas())
    test_days = df.day.nunique() // 6
    test_starts = [df.day.nunique() - (6 - fold) * test_days for fold in range(1, 6)]
    assert list(result.train_rows) == [(df.day < start).sum() for start in test_starts]
    assert list(result.test_rows) == [
        df.day.between(start, start + test_days - 1).sum() for start in test_starts
    ]
    assert list(result.first_test_date) == [
        df[df.day == start].ts.min().date() for start in test_starts
    ]
    assert result.accuracy.mean() > 0.4


def test_walk_forward(spark, medium_dir):
    result = to_sorted_pandas(
        queries.tree_walk_forward(spark, medium_dir), "symbol", "ts"
    )
    features = run_sql(features_sql.EXTENDED_FEATURES, medium_dir).to_pandas()
    df = with_day_numbers(features.sort_values(["symbol", "ts"]))
    fold = (df.day - 252) // 63 + 1
    assert list(result.fold) == list(
        fold[fold.between(1, (df.day.nunique() - 252) // 63)]
    )
    np.testing.assert_allclose(result[PROBS].sum(axis=1), 1)
    assert list(result.predicted) == list(result[PROBS].to_numpy().argmax(axis=1))
    assert mean_recall(result) > 0.4
