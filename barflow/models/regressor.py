"""Neural network regression on a numeric target column."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from barflow.models.backprop import SQUARED_ERROR, Dense, Design
from barflow.models.network_training import Batching, Step, trainer_for
from barflow.models.networks import Network
from barflow.operators.scaling import Scaler

# Stop early after this many epochs without the loss improving by more than LOSS_TOLERANCE.
PATIENCE_EPOCHS = 10
LOSS_TOLERANCE = 1e-4
REGRESSOR_BATCHING = Batching(batch_rows=64)
_EPOCHS_PER_PASS = 2


def fit_regressor(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    id_cols: Sequence[str],
    *,
    hidden: Sequence[int] = (64, 32),
    penalty: float = 1e-4,
    rate: float = 1e-3,
    max_epochs: int = 500,
    batching: Batching = REGRESSOR_BATCHING,
    seed: int = 42,
) -> Network | None:
    """Fit a network with ReLU hidden layers and a linear output to ``target``. Return None for empty input.

    The target is standardized for training, so the same learning rate and tolerance work at any price level.
    The returned network predicts in the target's original units.
    """
    full_scaler = Scaler.fit(rows, [*features, target])
    if full_scaler is None:
        return None
    input_scaler = Scaler(
        full_scaler.features[:-1], full_scaler.means[:-1], full_scaler.scales[:-1]
    )
    design = Design(
        (*[Dense(units, "relu") for units in hidden], Dense(1, "linear")),
        SQUARED_ERROR,
        penalty,
    )
    with trainer_for(
        rows,
        input_scaler,
        full_scaler.columns()[-1:],
        id_cols,
        batching=batching,
        seed=seed,
    ) as trainer:
        state = best_state = trainer.initial_state(design)
        best_loss, last_improved_epoch, epoch = math.inf, 0, 0
        while True:
            epochs = min(_EPOCHS_PER_PASS, max_epochs - epoch)
            (outcome,) = trainer.run([Step(design, state, epoch, epochs, rate)])
            loss = outcome.on_train.loss
            if loss < best_loss - LOSS_TOLERANCE:
                last_improved_epoch = epoch
            if loss < best_loss:
                best_loss, best_state = loss, state
            if not epochs or epoch - last_improved_epoch >= PATIENCE_EPOCHS:
                break
            state, epoch = outcome.state, epoch + epochs
        *hidden_layers, head = trainer.network(design, best_state).layers
    rescaled_head = replace(
        head,
        gains=np.array(full_scaler.scales[-1:]),
        shifts=np.array(full_scaler.means[-1:]),
    )
    return Network(input_scaler, (*hidden_layers, rescaled_head))
