"""DuckDB SQL for the queries that score data with saved neural networks."""

from collections.abc import Sequence

from barflow.operators.features import MOMENTUM
from barflow.plans.inputs_sql import (
    BARS,
    EXPONENTIAL_MEANS,
    INDICATORS,
    feature_rows,
    format_each,
    query,
)
from barflow.plans.networks import FLOWER_MODELS
from barflow.sources.tables import MEASUREMENTS


def network_outputs(
    source: str, keys: str, features: Sequence[str], models: Sequence[str]
) -> str:
    """Build the forward-pass CTEs. ``outputs`` holds the output layer's ``units`` per ``source`` row and model."""
    return f"""
    layers AS (
        SELECT model, unnest(layers) AS layer, generate_subscripts(layers, 1) AS depth
        FROM saved_networks WHERE model IN {list(models)}),
    layer_units AS (
        SELECT model, depth, layer.activation, generate_subscripts(layer.biases, 1) AS unit,
            unnest(layer.weights) AS weights, unnest(layer.biases) AS bias,
            coalesce(unnest(layer.gains), 1) AS gain, coalesce(unnest(layer.shifts), 0) AS shift
        FROM layers),
    signals AS (
        SELECT model, {keys}, 0 AS depth,
            [(CASE name {format_each("WHEN '{0}' THEN {0}", features, " ")} END - means[i]) / scales[i]
                FOR name, i IN features] AS units
        FROM (SELECT *, unnest({list(models)}) AS model FROM {source}) JOIN saved_networks USING (model)
        UNION ALL
        SELECT model, {keys}, depth::INT,
            list(shift + gain * CASE activation WHEN 'relu' THEN greatest(z, 0) WHEN 'tanh' THEN tanh(z)
                WHEN 'sigmoid' THEN 1 / (1 + exp(-z)) END ORDER BY unit)
        FROM (
            SELECT u.*, {keys}, bias + list_dot_product(weights, units) AS z
            FROM signals s JOIN layer_units u ON u.model = s.model AND u.depth = s.depth + 1)
        GROUP BY ALL),
    outputs AS (
        SELECT * FROM signals WHERE (model, depth) IN (SELECT (model, max(depth)) FROM layers GROUP BY model))"""


SCORE_SAVED_DEEP_NETWORK = query(
    BARS,
    INDICATORS,
    EXPONENTIAL_MEANS,
    feature_rows(MOMENTUM, labelled=False),
    network_outputs("feature_rows", "symbol, ts, label", MOMENTUM.features, ["deep"]),
    """SELECT symbol, ts, label, units[1] AS score,
        CASE WHEN score > 0.5 THEN 'UP' ELSE 'DOWN' END AS predicted_direction
    FROM outputs""",
)

SCORE_SAVED_PERCEPTRONS = query(
    f"measured AS (SELECT * FROM flowers WHERE {format_each('isfinite({})', MEASUREMENTS, ' AND ')})",
    network_outputs("measured", "flower_id, species", MEASUREMENTS, FLOWER_MODELS),
    """SELECT model, flower_id, species, (list_position(units, list_max(units)) - 1)::INT AS predicted,
        units[1] AS out_0, units[2] AS out_1, units[3] AS out_2,
        CASE WHEN species IN (0, 1, 2) THEN list_sum([pow(x - (i = species + 1)::INT, 2) FOR x, i IN units]) / 2 END
            AS squared_error
    FROM outputs""",
)
