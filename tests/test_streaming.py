"""Test that streaming jobs match batch results regardless of arrival order or mid-batch interruptions."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from barflow.plans import streams_sql
from barflow.sources.tables import read_table
from barflow.streaming import bars, monitoring, quotes
from barflow.streaming.feeds import replay, start_foreach_batch
from tests.support import generate_price_bars, day

# Sink table name -> (source table, streaming job, sink table factory, SQL for the expected result).
STREAMS = {
    "quotes": (
        "raw_quotes",
        quotes.keep_quotes_current,
        quotes.quote_table,
        streams_sql.UPSERTED_QUOTES,
    ),
    "daily_bars": (
        "price_bars",
        bars.keep_daily_bars_current,
        bars.daily_table,
        streams_sql.DAILY_BARS,
    ),
    "indicators": (
        "price_bars",
        bars.keep_indicators_current,
        bars.indicator_table,
        streams_sql.LATEST_INDICATORS,
    ),
    "scores": (
        "price_bars",
        bars.keep_scores_current,
        bars.score_table,
        streams_sql.UP_SCORES,
    ),
    "monthly_accuracy": (
        "direction_scores",
        monitoring.keep_accuracy_current,
        monitoring.accuracy_table,
        streams_sql.MONTHLY_ACCURACY,
    ),
}


def test_rows_with_same_arrival_time_are_replayed_in_multiple_batches(spark, tmp_path):
    feed = generate_price_bars(spark, {"A": 90}).withColumn(
        "received_at", lit(day(100))
    )
    batch_sizes = []
    stream = replay(feed, "price_bars", str(tmp_path / "landing"))
    start_foreach_batch(
        stream, lambda batch, _: batch_sizes.append(batch.count()), str(tmp_path)
    ).awaitTermination()
    assert len(batch_sizes) > 1 and sum(batch_sizes) == 90
