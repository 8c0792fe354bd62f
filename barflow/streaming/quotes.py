"""Incrementally update a typed bar table from a stream of raw quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barflow.jobs.nightly import get_undated_quote_store
from barflow.jobs.outputs import run_concurrently
from barflow.operators.cleaning import get_quote_versions, undated_quotes
from barflow.operators.series import get_latest_versions
from barflow.sources.keyed_table import KeyedTable
from barflow.sources.tables import BAR_KEY, QUOTE_VALUES, get_schema_ddl
from barflow.streaming.feeds import start_foreach_batch


def quote_table(spark: SparkSession, store: str) -> KeyedTable:
    """Return the bar table, which keeps the highest ``quote_id`` per symbol and timestamp in any arrival order."""
    schema = f"symbol string, ts timestamp, quote_id bigint, {get_schema_ddl('price_bars', QUOTE_VALUES)}"
    return KeyedTable(spark, f"{store}/quotes", schema, BAR_KEY, version="quote_id")


def keep_quotes_current(
    raw_quotes: DataFrame, store: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each batch into :func:`quote_table` without reading the table; quarantine quotes with invalid dates."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        spark = batch_df.sparkSession
        latest_df = get_latest_versions(
            get_quote_versions(batch_df), BAR_KEY, "quote_id"
        )
        steps = {
            "quotes": lambda: quote_table(spark, store).upsert(latest_df),
            "undated": lambda: get_undated_quote_store(spark, store).upsert(
                undated_quotes(batch_df)
            ),
        }
        run_concurrently(spark, steps)

    return start_foreach_batch(raw_quotes, process_batch, store, interval)
