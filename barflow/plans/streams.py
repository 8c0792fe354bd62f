"""Backfills that replay a stored table through a streaming job and return the job's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs.logistic_direction import MODEL_NAME
from barflow.operators.features import INTRADAY
from barflow.sources.saved_models import load_network
from barflow.sources.tables import read_table
from barflow.streaming import bars, monitoring, quotes
from barflow.streaming.feeds import replay
from barflow.workspace import reserve_scratch_folder


def stream_quote_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed quotes into a typed bar table, handling revisions and duplicates."""
    output_dir = reserve_scratch_folder(spark, "quote-stream")
    quotes.keep_quotes_current(
        _replay_table(spark, data_dir, "raw_quotes"), output_dir
    ).awaitTermination()
    return quotes.quote_table(spark, output_dir).read()


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the streamed bar feed into daily bars."""
    output_dir = reserve_scratch_folder(spark, "daily-stream")
    bars.keep_daily_bars_current(
        _replay_table(spark, data_dir, "price_bars"), output_dir
    ).awaitTermination()
    return bars.daily_table(spark, output_dir).read()


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each symbol's latest indicator values, handling corrections and late-arriving bars."""
    output_dir = reserve_scratch_folder(spark, "indicator-stream")
    bars.keep_indicators_current(
        _replay_table(spark, data_dir, "price_bars"), output_dir
    ).awaitTermination()
    return bars.indicator_table(spark, output_dir).read().drop("first_ts")


def stream_up_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed bars with the saved logistic model, rescoring them when an earlier bar changes."""
    model = load_network(
        read_table(spark, data_dir, "saved_networks"),
        MODEL_NAME,
        inputs=INTRADAY.features,
    )
    output_dir = reserve_scratch_folder(spark, "score-stream")
    bars.keep_scores_current(
        _replay_table(spark, data_dir, "price_bars"), model, output_dir
    ).awaitTermination()
    return bars.score_table(spark, output_dir).read()


def stream_accuracy_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each direction model's monthly accuracy from its streamed prediction log."""
    output_dir = reserve_scratch_folder(spark, "accuracy-stream")
    monitoring.keep_accuracy_current(
        _replay_table(spark, data_dir, "direction_scores"), output_dir
    ).awaitTermination()
    monthly_df = monitoring.accuracy_table(spark, output_dir).read()
    return monthly_df.select(
        "model",
        "month_start",
        "scored_rows",
        "accuracy",
        "confident_rows",
        "confident_accuracy",
    )


def _replay_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return replay(
        read_table(spark, data_dir, table_name),
        table_name,
        reserve_scratch_folder(spark, "landing"),
    )
