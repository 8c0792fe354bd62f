"""Column expressions for classification: labels, probabilities, predictions and losses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    bround,
    exp,
    get,
    lit,
    log,
    tanh,
    when,
)

from barflow.functions.numeric import ColumnOrName, sum_columns, as_column

# Class names, indexed by class code.
DIRECTIONS = ("Down", "Sideways", "Up")
UP_OR_NOT = ("DOWN", "UP")
DOWN, SIDEWAYS, UP = range(3)

SIDEWAYS_BAND = 0.01
PROBABILITY_FLOOR = 1e-7


def direction_label(
    forward_return: ColumnOrName, band: float = SIDEWAYS_BAND
) -> Column:
    """Label a return as Up above ``band``, Down below ``-band`` and Sideways otherwise. Nulls stay null."""
    return_col = as_column(forward_return)
    return (
        when(return_col > band, UP)
        .when(return_col < -band, DOWN)
        .when(return_col.isNotNull(), SIDEWAYS)
    )


def class_name(code: ColumnOrName, names: Sequence[str] = DIRECTIONS) -> Column:
    """Return the name for a class code, or null if the code is out of range."""
    return get(lit(list(names)), as_column(code))


def binarize(
    score: ColumnOrName, threshold: float = 0.5, *, inclusive: bool = False
) -> Column:
    """Return 1 if the score exceeds the threshold (or equals it, if ``inclusive``), otherwise 0."""
    value = as_column(score)
    return (value >= threshold if inclusive else value > threshold).cast("int")


def confidence(probs: ColumnOrName) -> Column:
    """Return the maximum of an array of class probabilities."""
    return array_max(probs)


def argmax(values: ColumnOrName) -> Column:
    """Return the 0-based index of an array's maximum. Ties resolve to the first occurrence."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def is_probability_array(probs: ColumnOrName, num_classes: int) -> Column:
    """Check that an array has exactly ``num_classes`` values, each in [0, 1]."""
    is_valid = array_size(probs) == num_classes
    for code in range(num_classes):
        is_valid &= get(probs, code).between(0.0, 1.0)
    return is_valid


def probability_names(names: Sequence[str] = DIRECTIONS) -> list[str]:
    return [f"prob_{name.lower()}" for name in names]


def probability_columns(
    probs: ColumnOrName,
    names: Sequence[str] = DIRECTIONS,
    *,
    decimals: int | None = None,
) -> list[Column]:
    """Return one ``prob_<class>`` column per class, with optional half-even rounding."""
    values = [get(probs, code) for code in range(len(names))]
    if decimals is not None:
        values = [bround(value, decimals) for value in values]
    return [value.alias(name) for value, name in zip(values, probability_names(names))]


def one_hot(label: ColumnOrName, num_classes: int) -> Column:
    """One-hot encode a label as an array, or return null if the label is out of range."""
    code = as_column(label)
    return when(
        code.between(0, num_classes - 1),
        array(*[(code == i).cast("double") for i in range(num_classes)]),
    )


def squared_error(
    outputs: ColumnOrName, label: ColumnOrName, num_classes: int
) -> Column:
    """Return half the sum of squared errors between an array of outputs and the one-hot label."""
    target = one_hot(label, num_classes)
    return (
        sum_columns((get(outputs, i) - get(target, i)) ** 2 for i in range(num_classes))
        / 2
    )


def log_loss(score: ColumnOrName, label: ColumnOrName) -> Column:
    """Return the per-row binary cross-entropy, clipping the score away from 0 and 1."""
    value = as_column(score)
    low = PROBABILITY_FLOOR
    high = 1 - PROBABILITY_FLOOR
    clipped = when(value < low, low).when(value > high, high).otherwise(value)
    return -log(
        when(as_column(label) == 1, clipped).when(as_column(label) == 0, 1 - clipped)
    )


def activation(column: ColumnOrName, kind: str) -> Column:
    """Apply a ``sigmoid``, ``tanh``, ``relu`` or ``linear`` activation."""
    x = as_column(column)
    match kind:
        case "sigmoid":
            return 1 / (1 + exp(-x))
        case "tanh":
            return tanh(x)
        case "relu":
            return when(x < 0, 0.0).otherwise(x)
        case "linear":
            return x
    raise ValueError(f"unknown activation {kind!r}")
