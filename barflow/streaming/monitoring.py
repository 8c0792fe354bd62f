"""Track the monthly accuracy of direction models from their streaming prediction log.

Entries can arrive arbitrarily late, so deduplication requires retaining every counted entry indefinitely. They are
stored in a history table, from which each batch reads only the ID ranges it overlaps. The stream itself is stateless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright
from pyspark.sql.streaming import StreamingQuery

from barflow.functions.dates import utc_month
from barflow.functions.numeric import rate
from barflow.operators.cells import CELL_COLUMN, build_cell_filter
from barflow.operators.frames import alias_columns, union_by_name
from barflow.operators.metrics import ACTIONABLE_CONFIDENCE, is_hit
from barflow.operators.score_logs import get_labelled_predictions
from barflow.sources.keyed_table import KeyedTable
from barflow.streaming.feeds import start_foreach_batch

_MONTH_KEY = ("model", "month_start")
_COUNT_COLUMNS = ("scored_rows", "hits", "confident_rows", "confident_hits")
_MONTHLY_COUNTS_SCHEMA = ", ".join(
    ["model string", "month_start date", *[f"{name} bigint" for name in _COUNT_COLUMNS]]
)
# Ranges of 2**14 consecutive IDs are bucketed into at most _ID_CELLS cells.
_STRETCH_BITS, _ID_CELLS = 14, 65_536


def accuracy_table(spark: SparkSession, store: str) -> KeyedTable:
    """Return the table of counts and accuracy (overall and high-confidence) per model and UTC month of the bar."""
    schema = f"{_MONTHLY_COUNTS_SCHEMA}, accuracy double, confident_accuracy double"
    return KeyedTable(spark, f"{store}/monthly_accuracy", schema, _MONTH_KEY)


def keep_accuracy_current(
    log: DataFrame, store: str, interval: str | None = None
) -> StreamingQuery:
    """Add each batch's new entries to the counts in :func:`accuracy_table` exactly once, even across restarts."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        schema = f"score_id bigint, {CELL_COLUMN} bigint, {_MONTHLY_COUNTS_SCHEMA}"
        history = KeyedTable(
            spark,
            f"{store}/history",
            schema,
            ["score_id"],
            cluster_by=(CELL_COLUMN, "score_id"),
        )
        if not history.has_batch(batch_id):
            counts_df = _get_prediction_counts(batch_df)
            seen_df = history.split_after(batch_id)[0].where(
                build_cell_filter(counts_df)
            )
            history.upsert(
                counts_df.join(seen_df, "score_id", "left_anti"), batch_id=batch_id
            )
        monthly_table = accuracy_table(spark, store)
        if not monthly_table.has_batch(batch_id):
            monthly_table.upsert(
                _update_monthly_totals(
                    monthly_table, history.split_after(batch_id - 1)[1]
                ),
                batch_id=batch_id,
            )

    return start_foreach_batch(log, process_batch, store, interval)


def _get_prediction_counts(log: DataFrame) -> DataFrame:
    is_confident = col("confidence") > ACTIONABLE_CONFIDENCE
    flags = (lit(True), is_hit(), is_confident, is_confident & is_hit())
    counts = {name: flag.cast("bigint") for name, flag in zip(_COUNT_COLUMNS, flags)}
    cell = pmod(shiftright("score_id", _STRETCH_BITS), lit(_ID_CELLS)).alias(
        CELL_COLUMN
    )
    predictions_df = get_labelled_predictions(
        log.withColumn("month_start", utc_month("ts")), "month_start", "confidence"
    )
    return predictions_df.select("score_id", cell, *_MONTH_KEY, *alias_columns(counts))


def _update_monthly_totals(
    monthly_table: KeyedTable, counts_df: DataFrame
) -> DataFrame:
    existing_df = monthly_table.read(
        lambda df: df.join(
            counts_df.select(*_MONTH_KEY).distinct(), list(_MONTH_KEY), "left_semi"
        )
    )
    totals_df = (
        union_by_name(existing_df, counts_df)
        .groupBy(*_MONTH_KEY)
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
    )
    rates = {
        "accuracy": rate("hits", "scored_rows"),
        "confident_accuracy": rate("confident_hits", "confident_rows"),
    }
    return totals_df.withColumns(rates)
