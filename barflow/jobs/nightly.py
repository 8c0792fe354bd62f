"""The bar store and the nightly job that updates it and publishes a signal for each symbol.

Every stage is idempotent and ends in one atomic commit, so an interrupted run can be recovered by rerunning it.
After the initial load, updates are incremental: only changed bars and their neighbouring rows are reprocessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from barflow.jobs.feature_refresh import StoredFeatures
from barflow.jobs.outputs import Tables, run_concurrently
from barflow.models.signals import predict_latest
from barflow.operators.cells import build_cell_filter, with_cell
from barflow.operators.cleaning import (
    get_bar_versions,
    get_quote_versions,
    undated_quotes,
)
from barflow.operators.features import BASIC
from barflow.operators.frames import alias_columns, union_by_name
from barflow.operators.groups import shuffle_if_large
from barflow.operators.series import get_latest_versions
from barflow.sources.bar_history import StoredBars
from barflow.sources.keyed_table import KeyedTable
from barflow.sources.saved_models import load_tree
from barflow.sources.tables import (
    BAR_KEY,
    BAR_VALUES,
    QUOTE_VALUES,
    conform_to_schema,
    get_schema_ddl,
)
from barflow.workspace import releases_scratch, stage


class BarStore(StoredBars):
    """The merged bar history from both vendors. Non-null quote values take precedence over the bar feed.

    Each row stores its ``bar_id`` and ``quoted`` flags marking the values that came from quotes, so the result
    does not depend on the order in which a bar and its corrections arrive.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        schema = (
            get_schema_ddl("price_bars", [*BAR_KEY, *BAR_VALUES, "bar_id"])
            + ", quoted array<boolean>, revision int"
        )
        super().__init__(spark, f"{store}/bars", schema, "revision")

    def read(self) -> DataFrame:
        """Return the bars with an ``origin`` column set to ``bars``, ``quotes`` or ``both``."""
        origin = (
            when(col("quoted").isNull(), "bars")
            .when(col("bar_id").isNull(), "quotes")
            .otherwise("both")
        )
        return self.table.read().select(*BAR_KEY, *BAR_VALUES, origin.alias("origin"))

    def merge(self, price_bars: DataFrame, raw_quotes: DataFrame) -> None:
        """Upsert bars and quotes, writing only changed rows. The input may include bars that are already stored."""
        bars_df = get_bar_versions(price_bars)
        if not self.table.exists():
            initial_metadata = {
                "quoted": lit(None).cast("array<boolean>"),
                "revision": lit(0),
            }
            self.table.replace(
                with_cell(get_latest_versions(bars_df, BAR_KEY, "bar_id")).withColumns(
                    initial_metadata
                ),
                batch_id=0,
            )
            bars_df = bars_df.limit(0)
        incoming_df = (
            union_by_name(bars_df, get_quote_versions(raw_quotes))
            .groupBy(*BAR_KEY)
            .agg(
                struct(
                    *[
                        max_by(name, "bar_id").alias(name)
                        for name in (*BAR_VALUES, "bar_id")
                    ]
                ).alias("bar"),
                struct(
                    *[
                        max_by(name, "quote_id").alias(name)
                        for name in (*QUOTE_VALUES, "quote_id")
                    ]
                ).alias("quote"),
            )
        )
        revision = self.table.last_batch() + 1
        changes_df = self._changed_by(stage(with_cell(incoming_df), "delivery"))
        self.table.upsert(
            changes_df.withColumn("revision", lit(revision)), batch_id=revision
        )

    def _changed_by(self, incoming_df: DataFrame) -> DataFrame:
        join_keys = list(BAR_KEY)
        old = col("old")
        bar = col("bar")
        quote = col("quote")

        def filter_to_incoming_keys(df: DataFrame) -> DataFrame:
            """Keep rows with an incoming key. Many symbols share a cell, so filter by symbol before the shuffle."""
            symbols_df = shuffle_if_large(
                stage(incoming_df.select("symbol").distinct(), "delivered-symbols")
            )
            pruned_df = df.where(build_cell_filter(incoming_df)).join(
                symbols_df, "symbol", "left_semi"
            )
            return pruned_df.join(shuffle_if_large(incoming_df), join_keys, "left_semi")

        existing_df = self.table.read(filter_to_incoming_keys)
        old_values_df = existing_df.select(
            *join_keys, struct(*BAR_VALUES, "bar_id", "quoted").alias("old")
        )
        latest_bar_id = greatest(old["bar_id"], bar["bar_id"])
        values = {
            name: when(old["bar_id"] == latest_bar_id, old[name]).otherwise(bar[name])
            for name in BAR_VALUES
        }
        overrides = [
            coalesce(quote[name], when(old["quoted"][index], old[name]))
            for index, name in enumerate(QUOTE_VALUES)
        ]
        values |= {
            name: coalesce(override, values[name])
            for name, override in zip(QUOTE_VALUES, overrides)
        }
        has_quote = quote["quote_id"].isNotNull() | old["quoted"].isNotNull()
        quoted_flags = when(
            has_quote, array(*[override.isNotNull() for override in overrides])
        )
        new = struct(
            *alias_columns(values | {"bar_id": latest_bar_id, "quoted": quoted_flags})
        )
        joined_df = incoming_df.join(old_values_df, join_keys, "left").withColumn(
            "new", new
        )
        return with_cell(
            joined_df.where(~old.eqNullSafe(col("new"))).select(*join_keys, "new.*")
        )


def get_undated_quote_store(spark: SparkSession, store: str) -> KeyedTable:
    """Return the quarantine table that holds unmodified raw quotes without a valid date."""
    return KeyedTable(
        spark, f"{store}/undated_quotes", get_schema_ddl("raw_quotes"), ["quote_id"]
    )


@releases_scratch
def merge_quotes(price_bars: DataFrame, raw_quotes: DataFrame, store: str) -> Tables:
    """Upsert the bar feed and then cleaned quotes into the bar store. The feed may be a full or incremental load."""
    spark = price_bars.sparkSession
    price_bars, raw_quotes = conform_to_schema(
        price_bars, "price_bars"
    ), conform_to_schema(raw_quotes, "raw_quotes")
    bar_store = BarStore(spark, store)
    quarantine_table = get_undated_quote_store(spark, store)
    steps = {
        "bars": lambda: bar_store.merge(price_bars, raw_quotes),
        "undated": lambda: quarantine_table.upsert(undated_quotes(raw_quotes)),
    }
    run_concurrently(spark, steps)
    return {"bars": bar_store.read(), "undated_quotes": quarantine_table.read()}


@releases_scratch
def run_nightly(
    price_bars: DataFrame, raw_quotes: DataFrame, saved_tree: DataFrame, store: str
) -> Tables:
    """Merge bars and quotes, update ``features`` and publish the tree's latest prediction per symbol to ``signals``."""
    spark = price_bars.sparkSession
    tree = load_tree(saved_tree, BASIC.features)
    merged_tables = merge_quotes(price_bars, raw_quotes, store)
    bar_store = BarStore(spark, store)
    stored_features = StoredFeatures(
        bar_store, f"{store}/features", BASIC, labelled=False, keep=["close"]
    )
    if stored_features.table.exists():
        stored_features.catch_up()
    else:
        stored_features.rebuild()
    bar_keys_df = bar_store.versions().select(*BAR_KEY).distinct()
    symbol_stats_df = bar_keys_df.groupBy("symbol").agg(
        count("*").alias("bar_count"), F.max("ts").alias("last_ts")
    )
    predictions_df = predict_latest(tree, stored_features.read())
    predictions_df = predictions_df.select(
        "symbol", "as_of_ts", "close", "predicted_direction", "confidence"
    )
    signals_df = symbol_stats_df.join(predictions_df, "symbol", "left")
    signals_table = KeyedTable(
        spark, f"{store}/signals", signals_df.schema.toNullable().toDDL(), ["symbol"]
    )
    signals_table.replace(signals_df)
    return {
        **merged_tables,
        "features": stored_features.read(),
        "signals": signals_table.read(),
    }
