"""Test that the estimators work with MLlib pipelines, evaluators and hyperparameter tuning."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql.functions import col, cos, sin, timestamp_seconds

from barflow.models.estimators import (
    BalancedTreeClassifier,
    DeepClassifier,
    NeuralRegressor,
    PerceptronClassifier,
)

FEATURES = ["x", "y"]


@pytest.fixture(scope="module")
def points(spark):
    row_id = col("id")
    x, y = sin(row_id * 1.7), cos(row_id * 0.37)
    columns = {
        "x": x,
        "y": y,
        "label": (x > y).cast("int"),
        "ts": timestamp_seconds(row_id * 9_000),
    }
    return spark.range(1_000).withColumns({**columns, "fold": (row_id % 2).cast("int")})


def test_cross_validation_selects_deeper_tree(points):
    tree = BalancedTreeClassifier(FEATURES, ["id"], classes=2, candidates=2)
    grid = ParamGridBuilder().addGrid(tree.max_depth, [1, 3]).build()
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    cv = CrossValidator(
        estimator=tree,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        numFolds=2,
        foldCol="fold",
    )
    assert len(cv.fit(points).bestModel.fitted.nodes) > 3


@pytest.mark.parametrize(
    ("estimator", "params"),
    [
        (PerceptronClassifier, {"classes": 2, "epochs": 50}),
        (DeepClassifier, {"max_epochs": 6}),
    ],
)
def test_classifier_works_as_pipeline_stage(points, estimator, params):
    model = Pipeline(stages=[estimator(FEATURES, ["id"], **params)]).fit(
        points.where("id < 800")
    )
    scored_df = model.transform(points.where("id >= 800"))
    assert (
        MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored_df)
        > 0.9
    )


def test_regressor_fits_nonlinear_target(points):
    df = points.withColumn("label", col("x") * col("y") * 50 + 1_000)
    model = NeuralRegressor(FEATURES, ["id"], max_epochs=20).fit(df.where("id < 800"))
    assert (
        RegressionEvaluator(metricName="r2").evaluate(
            model.transform(df.where("id >= 800"))
        )
        > 0.95
    )
