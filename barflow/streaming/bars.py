"""Tables derived from the live bar feed: daily bars, latest indicators and scores.

Corrections can arrive years late, so received bars are persisted in a history table instead of in streaming state.
Each micro-batch is first added to the history, then the affected rows are upserted into the derived table. Both
commits record the batch ID, so a batch replayed after a restart skips the writes that were already committed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barflow.models.networks import Network
from barflow.operators.exponential import STATE_TYPE
from barflow.operators.features import INTRADAY
from barflow.operators.incremental import (
    get_bars_on_affected_days,
    replay_indicators,
    recompute_affected_indicators,
)
from barflow.operators.resampling import daily_bars
from barflow.sources.bar_history import BarHistory
from barflow.sources.keyed_table import KeyedTable
from barflow.sources.tables import BAR_KEY, QUOTE_VALUES, get_schema_ddl
from barflow.streaming.feeds import start_foreach_batch
from barflow.workspace import scratch_scope

LATEST_INDICATORS = (
    "sma_20",
    "return_std_10",
    "rsi",
    "bb_position",
    "macd",
    "macd_signal",
)


def daily_table(spark: SparkSession, store: str) -> KeyedTable:
    schema = f"symbol string, trade_date date, {get_schema_ddl('price_bars', QUOTE_VALUES)}, bar_count bigint"
    return KeyedTable(spark, f"{store}/daily_bars", schema, ["symbol", "trade_date"])


def indicator_table(spark: SparkSession, store: str) -> KeyedTable:
    values_ddl = ", ".join(f"{name} double" for name in ("close", *LATEST_INDICATORS))
    schema = f"symbol string, ts timestamp, bar_count bigint, {values_ddl}, first_ts timestamp"
    return KeyedTable(spark, f"{store}/indicators", schema, ["symbol"])


def checkpoint_table(spark: SparkSession, store: str) -> KeyedTable:
    schema = f"symbol string, bar_count bigint, ts timestamp, state {STATE_TYPE}"
    return KeyedTable(
        spark, f"{store}/indicator_checkpoints", schema, ["symbol", "bar_count"]
    )


def score_table(spark: SparkSession, store: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{store}/scores",
        "symbol string, ts timestamp, score double, predicted int",
        BAR_KEY,
    )


def keep_daily_bars_current(
    price_bars: DataFrame, store: str, interval: str | None = None
) -> StreamingQuery:
    """Re-aggregate the days affected by each batch and upsert them into :func:`daily_table`."""

    def compute_updates(
        bar_history: BarHistory, history_df: DataFrame, new_bars_df: DataFrame
    ) -> DataFrame:
        return daily_bars(get_bars_on_affected_days(history_df, new_bars_df, "bar_id"))

    return _start_derived_table_stream(
        price_bars, QUOTE_VALUES, compute_updates, daily_table, store, interval
    )


def keep_indicators_current(
    price_bars: DataFrame, store: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest indicators of the symbols in each batch into :func:`indicator_table`."""

    def compute_updates(
        bar_history: BarHistory, history_df: DataFrame, new_bars_df: DataFrame
    ) -> DataFrame:
        latest, checkpoints = (
            table(bar_history.table.spark, store)
            for table in (indicator_table, checkpoint_table)
        )
        indicators_df, states_df = replay_indicators(
            history_df,
            new_bars_df,
            latest.read(),
            checkpoints.read(),
            LATEST_INDICATORS,
            "bar_id",
        )
        # A retry of this batch resumes from the same checkpoints, since those preceding its bars do not change.
        checkpoints.upsert(states_df)
        return indicators_df

    return _start_derived_table_stream(
        price_bars, ["close"], compute_updates, indicator_table, store, interval
    )


def keep_scores_current(
    price_bars: DataFrame, model: Network, store: str, interval: str | None = None
) -> StreamingQuery:
    """Score new bars into :func:`score_table`, and update or delete the scores of bars whose features change."""

    def compute_updates(
        bar_history: BarHistory, history_df: DataFrame, new_bars_df: DataFrame
    ) -> DataFrame:
        features_df = recompute_affected_indicators(
            history_df,
            new_bars_df,
            bar_history.trading_days(),
            INTRADAY.features,
            "bar_id",
        )
        return model.with_score(features_df)

    is_incomplete = ~INTRADAY.is_complete(labelled=False)
    return _start_derived_table_stream(
        price_bars,
        QUOTE_VALUES,
        compute_updates,
        score_table,
        store,
        interval,
        delete_where=is_incomplete,
    )


def _start_derived_table_stream(
    price_bars: DataFrame,
    value_columns: Sequence[str],
    compute_updates: Callable[[BarHistory, DataFrame, DataFrame], DataFrame],
    open_table: Callable[[SparkSession, str], KeyedTable],
    store: str,
    interval: str | None,
    delete_where: Column | None = None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        bar_history = BarHistory(spark, f"{store}/history", value_columns)
        target_table = open_table(spark, store)
        bar_history.receive(batch_df, batch_id)
        if not target_table.has_batch(batch_id):
            with scratch_scope(spark):
                updates_df = compute_updates(
                    bar_history, *bar_history.table.split_after(batch_id - 1)
                )
                target_table.upsert(
                    updates_df, delete_where=delete_where, batch_id=batch_id
                )

    return start_foreach_batch(price_bars, process_batch, store, interval)
