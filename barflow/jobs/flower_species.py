"""Classify flowers by species from four measurements with a small perceptron."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from barflow.functions.numeric import ratio
from barflow.jobs.outputs import Tables, write_reports
from barflow.models.network_training import Batching
from barflow.models.perceptron import (
    PERCEPTRON_BATCHING,
    FittedPerceptron,
    PerceptronSettings,
    fit_perceptrons,
)
from barflow.operators import metrics
from barflow.operators.cleaning import nullify_non_finite
from barflow.operators.frames import create_local_df
from barflow.operators.profiling import correlation_matrix
from barflow.operators.splits import TEST, block_split
from barflow.sources.saved_models import network_table
from barflow.sources.tables import MEASUREMENTS, conform_to_schema
from barflow.workspace import releases_scratch, save_parquet, stage

SPECIES = ("0", "1", "2")


def measured(flowers: DataFrame) -> DataFrame:
    """Return the rows where all four measurements are non-null and finite."""
    return nullify_non_finite(
        conform_to_schema(flowers, "flowers"), MEASUREMENTS
    ).dropna(subset=MEASUREMENTS)


def labelled(flowers: DataFrame) -> DataFrame:
    """Return the rows with valid measurements and a valid species label."""
    return measured(flowers).where(col("species").between(0, len(SPECIES) - 1))


def output_columns() -> list[Column]:
    return [col("outputs")[code].alias(f"out_{code}") for code in range(len(SPECIES))]


@releases_scratch
def run_flower_perceptron(
    flowers: DataFrame,
    out: str,
    *,
    hidden_units: int = 5,
    activation: str = "sigmoid",
    epochs: int = 700,
    rate: float = 0.005,
    batching: Batching = PERCEPTRON_BATCHING,
    seed: int = 123,
) -> Tables:
    """Train a perceptron on 40 of every 50 randomly ordered flowers, and write ``predictions`` for both splits.

    Also writes the ``model``, its ``weights``, the ``training_loss`` and reports on the test set.
    """
    spark = flowers.sparkSession
    split_df, (model,) = _split_and_fit(
        flowers,
        [PerceptronSettings(hidden_units, activation, epochs, rate)],
        batching,
        seed,
    )
    scored_df = model.network.with_class(split_df)
    predictions_df = save_parquet(
        scored_df.select(
            "flower_id", "row_no", "split", "species", "predicted", *output_columns()
        ),
        f"{out}/predictions",
    )
    test_df = predictions_df.where(col("split") == TEST).withColumn(
        "label", col("species")
    )
    losses = [
        (epoch, train_metrics.loss)
        for epoch, (train_metrics, _) in model.history.items()
        if epoch
    ]
    reports = {
        "model": lambda: network_table(spark, {f"flower_{activation}": model.network}),
        "weights": lambda: model.network.weight_table(spark),
        "training_loss": lambda: create_local_df(
            spark, losses, "epoch int, train_loss double"
        ),
        "hit_rates": lambda: _compute_accuracy_by_species(test_df),
        "confusion": lambda: metrics.confusion_counts(test_df, SPECIES),
        "correlations": lambda: correlation_matrix(
            split_df.where(col("split") == TEST), MEASUREMENTS
        ),
    }
    return {"predictions": predictions_df, **write_reports(spark, reports, out)}


def run_perceptron_grid_search(
    flowers: DataFrame,
    grid: Mapping[PerceptronSettings, Sequence[int]],
    batching: Batching = PERCEPTRON_BATCHING,
    seed: int = 123,
) -> DataFrame:
    """Return each configuration's training loss and test accuracy at the given epochs, using one shared split."""
    _, models = _split_and_fit(flowers, list(grid), batching, seed)
    rows = []
    for (settings, epochs), model in zip(grid.items(), models):
        for epoch in epochs:
            epoch_metrics = (0, 0, None, None)
            if model.history:
                train_metrics, test_metrics = model.history[epoch]
                epoch_metrics = (
                    train_metrics.rows,
                    test_metrics.rows,
                    train_metrics.loss,
                    test_metrics.accuracy,
                )
            rows.append(
                (settings.activation, settings.hidden_units, epoch, *epoch_metrics)
            )
    schema = (
        "activation string, hidden_units int, epoch int, train_rows bigint, test_rows bigint, "
        "train_loss double, test_accuracy double"
    )
    return create_local_df(flowers.sparkSession, rows, schema)


def _split_and_fit(
    flowers: DataFrame,
    model_settings: Sequence[PerceptronSettings],
    batching: Batching,
    seed: int,
) -> tuple[DataFrame, list[FittedPerceptron]]:
    split_df = stage(
        block_split(labelled(flowers), ["flower_id"], seed=seed), "split-flowers"
    )
    options = {"is_holdout": col("split") == TEST, "batching": batching, "seed": seed}
    return split_df, fit_perceptrons(
        split_df, MEASUREMENTS, "species", ["flower_id"], model_settings, **options
    )


def _compute_accuracy_by_species(test_df: DataFrame) -> DataFrame:
    """Return accuracy and error percentages per species, plus an overall rollup row with a null species."""
    accuracy_pct = ratio(count_if(metrics.is_hit()) * 100, count("*"))
    return test_df.rollup("species").agg(
        count("*").alias("test_rows"),
        accuracy_pct.alias("hit_pct"),
        (100 - accuracy_pct).alias("fault_pct"),
    )
