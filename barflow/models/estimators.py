"""``pyspark.ml`` estimators wrapping the trainers, for ``Pipeline``, ``ParamGridBuilder`` and ``CrossValidator``.

They take individual feature columns instead of a vector column, and their models add a ``prediction`` column.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Sequence
from typing import Any, ClassVar

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from barflow.models.deep_classifier import Schedule, fit_deep_classifier
from barflow.models.networks import Network
from barflow.models.perceptron import PerceptronSettings, fit_perceptrons
from barflow.models.regressor import fit_regressor
from barflow.models.tree_growth import TreeSettings
from barflow.models.tree_training import fit_tree
from barflow.models.trees import Tree
from barflow.operators.calendar import Calendar
from barflow.sources.tables import BAR_KEY


def _param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class FittedModel(Model):
    """A transformer that wraps the ``fitted`` tree or network."""

    def __init__(
        self,
        fitted: Tree | Network,
        score: Callable[[DataFrame], DataFrame],
        prediction: Column,
    ) -> None:
        super().__init__()
        self.fitted = fitted
        self._score = score
        self._prediction = prediction

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._score(dataset).withColumn(
            "prediction", self._prediction.cast("double")
        )


class _ColumnEstimator(Estimator):
    """Base estimator that predicts ``label`` from ``features``. ``identity`` is the row key, used to seed sampling."""

    seed = _param("seed", "seed of all random choices")
    defaults: ClassVar[dict[str, Any]]

    def __init__(
        self, features: Sequence[str], identity: Sequence[str] = BAR_KEY, **params: Any
    ) -> None:
        super().__init__()
        self.features = tuple(features)
        self.identity = tuple(identity)
        self._setDefault(seed=42, **self.defaults)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> FittedModel:
        if dataset.isEmpty():
            raise ValueError("there are no rows to train on")
        return self._train(
            dataset,
            **{param.name: value for param, value in self.extractParamMap().items()},
        )

    @abstractmethod
    def _train(self, rows: DataFrame, **params: Any) -> FittedModel: ...


class BalancedTreeClassifier(_ColumnEstimator):
    """A decision tree classifier using Gini impurity and inverse-frequency class weights."""

    max_depth = _param("max_depth", "most splits from the root to a leaf")
    min_split = _param("min_split", "fewest rows in a node that is split")
    min_leaf = _param("min_leaf", "fewest rows in a leaf")
    candidates = _param(
        "candidates",
        "random features that compete for a split; None for the root of their number",
    )
    classes = _param("classes", "number of classes")
    defaults: ClassVar = {
        "max_depth": 8,
        "min_split": 10,
        "min_leaf": 5,
        "candidates": None,
        "classes": 3,
    }

    def _train(self, rows: DataFrame, **params: Any) -> FittedModel:
        tree = fit_tree(rows, self.features, self.identity, TreeSettings(**params))
        return FittedModel(tree, tree.score, col("predicted"))


class PerceptronClassifier(_ColumnEstimator):
    """A multilayer perceptron classifier with one hidden layer."""

    hidden_units = _param("hidden_units", "width of the hidden layer")
    activation = _param("activation", "sigmoid, tanh or relu")
    epochs = _param("epochs", "most epochs")
    rate = _param("rate", "learning rate")
    classes = _param("classes", "number of classes")
    defaults: ClassVar = {
        "hidden_units": 5,
        "activation": "sigmoid",
        "epochs": 700,
        "rate": 0.005,
        "classes": 3,
    }

    def _train(
        self, rows: DataFrame, *, classes: int, seed: int, **shape: Any
    ) -> FittedModel:
        settings = [PerceptronSettings(**shape)]
        (fitted,) = fit_perceptrons(
            rows,
            self.features,
            "label",
            self.identity,
            settings,
            classes=classes,
            seed=seed,
        )
        return FittedModel(fitted.network, fitted.network.with_class, col("predicted"))


class NeuralRegressor(_ColumnEstimator):
    """A neural network regressor with ReLU hidden layers and a linear output."""

    hidden = _param("hidden", "widths of the hidden layers")
    penalty = _param("penalty", "weight of the L2 penalty")
    max_epochs = _param("max_epochs", "most epochs")
    defaults: ClassVar = {"hidden": (64, 32), "penalty": 1e-4, "max_epochs": 500}

    def _train(self, rows: DataFrame, **params: Any) -> FittedModel:
        network = fit_regressor(rows, self.features, "label", self.identity, **params)
        return FittedModel(network, network.with_outputs, col("outputs")[0])


class DeepClassifier(_ColumnEstimator):
    """A deep binary (up/down) classifier. The latest dates in ``ts`` form the validation set for early stopping."""

    validation_share = _param("validation_share", "share of the dates that validate")
    max_epochs = _param("max_epochs", "most epochs")
    rate = _param("rate", "starting learning rate")
    defaults: ClassVar = {"validation_share": 0.2, "max_epochs": 100, "rate": 1e-3}

    def _train(
        self, rows: DataFrame, *, validation_share: float, seed: int, **schedule: Any
    ) -> FittedModel:
        split = rows.withColumn("split", Calendar.of(rows).split(1.0, validation_share))
        network, _ = fit_deep_classifier(
            split,
            self.features,
            self.identity,
            schedule=Schedule(**schedule),
            seed=seed,
        )
        return FittedModel(network, network.with_score, col("predicted"))
