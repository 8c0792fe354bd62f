"""Perceptrons with one hidden layer, trained with squared error loss on one-hot encoded labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from barflow.models.backprop import SQUARED_ERROR, Dense, Design
from barflow.models.network_training import Batching, Outcome, Scores, Step, trainer_for
from barflow.models.networks import Network
from barflow.operators.scaling import Scaler

# Model replicas are averaged and evaluated after epoch 1 and then at this epoch interval.
REPORT_EPOCHS = 50
# A network has converged once its mean loss changes by less than this over one reporting interval.
LOSS_TOLERANCE = 1e-4
PERCEPTRON_BATCHING = Batching(batch_rows=128)


@dataclass(frozen=True)
class PerceptronSettings:
    """Perceptron hyperparameters. Both layers use the same activation.

    Weights are initialized between -1 and 1, and biases to -1. This often leaves a ReLU output dead from the
    start, so it never learns. ``wake_outputs`` prevents that, but updates then deviate from the true gradient.
    """

    hidden_units: int = 5
    activation: str = "sigmoid"
    epochs: int = 700
    rate: float = 0.005
    wake_outputs: bool = False

    def design(self, classes: int) -> Design:
        layers = (
            Dense(self.hidden_units, self.activation),
            Dense(classes, self.activation),
        )
        return Design(
            layers,
            SQUARED_ERROR,
            weight_range=1.0,
            initial_bias=-1.0,
            wake_outputs=self.wake_outputs,
        )

    def report_epochs(self) -> list[int]:
        return sorted(
            {0, min(1, self.epochs), *range(0, self.epochs, REPORT_EPOCHS), self.epochs}
        )


@dataclass(frozen=True)
class FittedPerceptron:
    """A fitted network with its training and holdout scores for each report epoch.

    After convergence, the remaining report epochs repeat the final scores.
    """

    network: Network
    history: dict[int, tuple[Scores, Scores]]


def fit_perceptrons(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    id_cols: Sequence[str],
    configs: Sequence[PerceptronSettings],
    *,
    classes: int = 3,
    is_holdout: Column | None = None,
    batching: Batching = PERCEPTRON_BATCHING,
    seed: int = 123,
) -> list[FittedPerceptron]:
    """Train multiple perceptrons in shared passes over the data. Return them untrained if the training set is empty."""
    scaler = Scaler.fit(
        rows if is_holdout is None else rows.where(~is_holdout), features
    )
    runs = [_TrainingRun(config, len(features), classes, seed) for config in configs]
    if scaler is None:
        identity_scaler = Scaler(
            tuple(features), (0.0,) * len(features), (1.0,) * len(features)
        )
        return [run.result(identity_scaler) for run in runs]
    targets = [col(label) == class_id for class_id in range(classes)]
    with trainer_for(
        rows,
        scaler,
        targets,
        id_cols,
        is_holdout=is_holdout,
        batching=batching,
        seed=seed,
    ) as trainer:
        while active_runs := [run for run in runs if run.due]:
            for run, outcome in zip(
                active_runs, trainer.run([run.next_step() for run in active_runs])
            ):
                run.record(outcome)
    return [run.result(scaler) for run in runs]


class _TrainingRun:
    """Training state for one perceptron.

    ``due`` lists the report epochs still to be evaluated, and ``state`` is the model state at the first of them.
    """

    def __init__(
        self, config: PerceptronSettings, inputs: int, classes: int, seed: int
    ) -> None:
        self.design = config.design(classes)
        self.rate = config.rate
        self.state = self.design.initial_state(inputs, seed)
        self.due = config.report_epochs()
        self.history: dict[int, tuple[Scores, Scores]] = {}

    def next_step(self) -> Step:
        epochs = self.due[1] - self.due[0] if len(self.due) > 1 else 0
        return Step(self.design, self.state, self.due[0], epochs, self.rate)

    def record(self, outcome: Outcome) -> None:
        scores = (outcome.on_train, outcome.on_holdout)
        prev_scores = self.history.get(self.due[0] - REPORT_EPOCHS)
        converged = (
            prev_scores is not None
            and abs(prev_scores[0].loss - outcome.on_train.loss) < LOSS_TOLERANCE
        )
        if converged or len(self.due) == 1:
            self.history |= dict.fromkeys(self.due, scores)
            self.due = []
        else:
            self.history[self.due.pop(0)] = scores
            self.state = outcome.state

    def result(self, scaler: Scaler) -> FittedPerceptron:
        layers = self.design.fitted_layers(self.state[0], len(scaler.features))
        return FittedPerceptron(Network(scaler, layers), self.history)
