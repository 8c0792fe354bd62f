"""Test logistic regression models against a NumPy reference solution."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from barflow.operators.features import INTRADAY
from barflow.plans import features_sql
from barflow.plans import logistic as queries
from barflow.sources.tables import read_table
from tests.support import to_sorted_pandas, run_sql

FEATURES = list(INTRADAY.features)
TERMS = [*FEATURES, "intercept"]


def load_training_rows(data_dir: str) -> pd.DataFrame:
    pdf = run_sql(features_sql.INTRADAY_FEATURES, data_dir).to_pandas()
    return pdf.sort_values(["ts", "symbol"], ignore_index=True)


def design(pdf: pd.DataFrame, train_pdf: pd.DataFrame) -> np.ndarray:
    stddevs = train_pdf[FEATURES].std(ddof=0)
    scaled = (pdf[FEATURES] - train_pdf[FEATURES].mean()) / stddevs.where(
        stddevs >= 1e-9, 1
    )
    return scaled.assign(intercept=1.0).to_numpy()


def fit_reference_coefficients(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    beta = np.zeros(7)
    ridge = np.diag([1.0] * 6 + [0.0])
    for _ in range(200):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (p - y) + ridge @ beta
        if np.abs(gradient).max() < 1e-8:
            return beta
        beta -= 0.5 * np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, gradient)
    raise AssertionError("no optimum found")


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_pooled_coefficients(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pdf = load_training_rows(data_dir)
    result = to_sorted_pandas(queries.logistic_coefficients(spark, data_dir)).set_index(
        "term"
    )
    np.testing.assert_allclose(
        result.coefficient[TERMS],
        fit_reference_coefficients(design(pdf, pdf), pdf.label.to_numpy()),
        atol=2e-5,
    )
    assert list(result.size_rank[FEATURES]) == list(
        result.coefficient[FEATURES].abs().rank(ascending=False)
    )


@pytest.mark.parametrize("distributed", [False, True])
def test_per_symbol_coefficients(spark, awkward_dir, request, distributed):
    if distributed:
        request.getfixturevalue("tiny_blocks")
    result = to_sorted_pandas(
        queries.logistic_per_symbol(spark, awkward_dir)
    ).set_index(["symbol", "term"])
    by_symbol = load_training_rows(awkward_dir).groupby("symbol")
    groups = {symbol: pdf for symbol, pdf in by_symbol if pdf.label.nunique() == 2}
    assert len(result) == 7 * len(groups)
    for symbol, pdf in groups.items():
        expected = fit_reference_coefficients(design(pdf, pdf), pdf.label.to_numpy())
        np.testing.assert_allclose(
            result.coefficient[symbol][TERMS], expected, atol=1e-6
        )
        assert set(result.train_rows[symbol]) == {len(pdf)}


def test_learning_curve(spark, awkward_dir, tiny_blocks):
    pdf = load_training_rows(awkward_dir)
    result = to_sorted_pandas(
        queries.logistic_learning_curve(spark, awkward_dir), "step"
    )
    x = design(pdf, pdf)
    y = pdf.label.to_numpy()
    folds = np.zeros(len(pdf), int)
    grouped_labels = np.array(
        [label for label, count in Counter(y).items() for _ in range(count)]
    )
    for label in (0, 1):
        folds[y == label] = np.sort(np.flatnonzero(grouped_labels == label) % 5)
    assert list(result.train_size) == [
        step * (folds != 0).sum() // 10 for step in range(1, 11)
    ]
    for step in result.itertuples():
        train_scores, val_scores = [], []
        for fold in range(5):
            train_indices = np.flatnonzero(folds != fold)[: step.train_size]
            is_correct = (
                x @ fit_reference_coefficients(x[train_indices], y[train_indices]) > 0
            ) == y
            train_scores.append(is_correct[train_indices].mean())
            val_scores.append(is_correct[folds == fold].mean())
        assert step[3:] == pytest.approx(
            (
                np.mean(train_scores),
                np.std(train_scores),
                np.mean(val_scores),
                np.std(val_scores),
            )
        )
