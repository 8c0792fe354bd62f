"""Test neural network training for reproducibility across partitionings and for holdout accuracy."""

import numpy as np
import pytest
from pyspark.sql.functions import col, cos, sin, when

from barflow.jobs import flower_species
from barflow.models.perceptron import PerceptronSettings, fit_perceptrons
from barflow.sources.tables import read_table
from tests.support import to_sorted_pandas


@pytest.fixture(scope="module")
def points(spark):
    x = sin(col("id") * 1.7)
    y = cos(col("id") * 0.37)
    split = when(col("id") % 4 == 0, "validation").otherwise("train")
    label = (x + y + sin(col("id") * col("id")) > 0).cast("int")
    return spark.range(400).withColumns(
        {"x": x, "y": y, "label": label, "split": split}
    )


def test_training_is_independent_of_partitioning(points):
    def fit_network(df):
        return fit_perceptrons(
            df, ["x", "y"], "label", ["id"], [PerceptronSettings(epochs=20)], classes=2
        )[0].network

    for left, right in zip(
        fit_network(points).layers, fit_network(points.repartition(5)).layers
    ):
        np.testing.assert_allclose(left.weights, right.weights, atol=1e-5)


def test_flower_job(spark, medium_dir, tmp_path):
    tables = flower_species.run_flower_perceptron(
        read_table(spark, medium_dir, "flowers"), str(tmp_path)
    )
    assert (
        to_sorted_pandas(tables["hit_rates"].where("species IS NULL")).hit_pct[0] > 95
    )
    assert list(to_sorted_pandas(tables["training_loss"], "epoch").epoch) == [
        1,
        *range(50, 701, 50),
    ]
    assert [
        tables[name].count() for name in ("weights", "confusion", "correlations")
    ] == [43, 9, 16]
