"""Test reports with no SQL equivalent and operators that no named query exposes directly."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from barflow.functions.classes import DIRECTIONS
from barflow.operators import metrics, profiling
from barflow.operators.frames import create_local_df
from barflow.operators.score_logs import filter_valid_binary_scores
from barflow.sources.tables import read_table
from tests.support import closes, values


def test_direction_reports_match_known_values(spark):
    predictions = [(0, 0, 0.9), (0, 0, 0.6), (0, 1, 0.7), (1, 1, 0.4), (2, 1, 0.5)]
    scored = create_local_df(
        spark, predictions, "label int, predicted int, confidence double"
    )
    report = {
        row.entry: row[1:] for row in metrics.class_report(scored, DIRECTIONS).collect()
    }
    assert report == {
        "Down": pytest.approx((1, 2 / 3, 0.8, 3, 0.6)),
        "Sideways": pytest.approx((1 / 3, 1, 0.5, 1, 0.6)),
        "Up": pytest.approx((0, 0, 0, 1, 0.6)),
        "macro_avg": pytest.approx((4 / 9, 5 / 9, 1.3 / 3, 5, 0.6)),
        "weighted_avg": pytest.approx((2 / 3, 0.6, 0.58, 5, 0.6)),
    }
    assert sorted(metrics.signal_accuracy(scored, DIRECTIONS).collect()) == [
        ("Down", 2, 0.4, 1),
        ("Sideways", 3, 0.6, 1 / 3),
        ("Up", 0, 0, None),
    ]
    assert sorted(
        metrics.confidence_report(scored, [0.5, 0.6, 0.7, 0.9]).collect()
    ) == [
        (50, 3, 0.6, 2 / 3),
        (60, 2, 0.4, 0.5),
        (70, 1, 0.2, 1),
    ]
    assert values(
        metrics.class_hit_rates(scored, DIRECTIONS), "hit_pct", "class_name"
    ) == [200 / 3, 100, 0]


def test_profiles_match_known_values(spark):
    bars = closes(spark, [1, 2, 6, None])
    assert profiling.missing_report(bars, ["close"]).collect() == [("close", 4, 1, 25)]
    assert profiling.column_stats(bars, ["close"]).first()[1:] == pytest.approx(
        (3, 3, 7**0.5, 1, 6)
    )
    assert profiling.summarize_series(bars).first()[4:] == pytest.approx(
        (3, 2, 1.5, 0.5**0.5)
    )
    assert sorted(profiling.histogram(bars, "close", 2).collect()) == [
        (0, 1, 3.5, 2),
        (1, 3.5, 6, 1),
    ]


def test_wide_confusion_matrix(spark):
    scored = create_local_df(
        spark, [(0, 0), (0, 1), (0, 1)], "label int, predicted int"
    )
    assert sorted(metrics.confusion_matrix(scored, ["no", "yes"]).collect()) == [
        ("no", 1, 2),
        ("yes", 0, 0),
    ]


def test_inferred_types_can_be_applied(spark):
    raw_df = create_local_df(
        spark, [(" 1", "2.5", "x"), ("", "3", None)], "a string, b string, c string"
    )
    typed_df = profiling.apply_inferred_types(
        raw_df, profiling.profile_text_table(raw_df)
    )
    assert typed_df.collect() == [(1, 2.5, "x"), (None, 3.0, None)]
    expected = [
        ("a", 1, "bigint", 2, 1),
        ("b", 2, "double", 2, 2),
        ("c", 3, "string", 2, 1),
    ]
    assert profiling.profile_table(typed_df).collect() == expected
