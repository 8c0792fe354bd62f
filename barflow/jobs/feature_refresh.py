"""Incremental refresh of persisted feature tables as their source bars change."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from barflow.jobs.outputs import Tables
from barflow.operators.cells import CELL_COLUMN, build_cell_filter
from barflow.operators.features import INTRADAY, FeatureSet, build_feature_table
from barflow.operators.incremental import recompute_affected_indicators
from barflow.sources.bar_history import BarHistory, StoredBars
from barflow.sources.keyed_table import KeyedTable
from barflow.sources.tables import BAR_KEY, conform_to_schema, get_schema_ddl
from barflow.workspace import save_parquet, reserve_scratch_folder, scratch_scope, stage

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
# Absolute tolerance for detecting a change between a recomputed value and the stored one.
CHANGE_TOLERANCE = 1e-9


class StoredFeatures:
    """The output of :func:`~barflow.operators.features.build_feature_table` for ``bars``, persisted in ``folder``.

    Each commit records the ID of the last processed batch of bars, so the next run picks up any batches that an
    interrupted run left unprocessed.
    """

    def __init__(
        self,
        bars: StoredBars,
        folder: str,
        feature_set: FeatureSet,
        *,
        labelled: bool = True,
        keep: Sequence[str] = (),
    ) -> None:
        self.bars = bars
        self.feature_set = feature_set
        self.labelled = labelled
        self.keep = tuple(keep)
        schema = ", ".join(
            [
                feature_set.schema,
                *[get_schema_ddl("price_bars", [name]) for name in keep],
                f"{CELL_COLUMN} int",
            ]
        )
        self.table = KeyedTable(
            bars.table.spark,
            folder,
            schema,
            BAR_KEY,
            cluster_by=(CELL_COLUMN, *BAR_KEY),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(CELL_COLUMN)

    def rebuild(self) -> None:
        batch_id = self.bars.table.last_batch()
        options = {"labelled": self.labelled, "keep": [*self.keep, CELL_COLUMN]}
        features_df = build_feature_table(
            self.bars.versions(), self.feature_set, version=self.bars.version, **options
        )
        self.table.replace(features_df, batch_id, in_place=True)

    def catch_up(self) -> DataFrame:
        """Process all pending batches of bars and return the changed feature rows with their ``change`` type."""
        spark = self.table.spark
        changes_path = reserve_scratch_folder(spark, "feature-changes")
        history, new_bars = self.bars.table.split_after(self.table.last_batch())
        with scratch_scope(spark):
            trading_days = self.bars.trading_days()
            indicators = self.feature_set.indicators
            recomputed_df = self._as_feature_rows(
                recompute_affected_indicators(
                    history, new_bars, trading_days, indicators, self.bars.version
                )
            )
            changes_df = save_parquet(
                self._compare(stage(recomputed_df, "revised-features")), changes_path
            )
        self.table.upsert(
            changes_df,
            delete_where=col("change") == DELETED,
            batch_id=self.bars.table.last_batch(),
        )
        return changes_df.drop(CELL_COLUMN)

    def _as_feature_rows(self, indicators_df: DataFrame) -> DataFrame:
        values = struct(
            *self.feature_set.features,
            col(self.feature_set.label).alias("label"),
            *self.keep,
        )
        new = when(self.feature_set.is_complete(labelled=self.labelled), values)
        return indicators_df.select(*BAR_KEY, CELL_COLUMN, new.alias("new"))

    def _compare(self, recomputed_df: DataFrame) -> DataFrame:
        value_cols = (*self.feature_set.features, "label", *self.keep)
        join_keys = list(BAR_KEY)
        existing_df = self.table.read(
            lambda df: df.where(build_cell_filter(recomputed_df)).join(
                recomputed_df, join_keys, "left_semi"
            )
        )
        old, new = col("old"), col("new")

        def has_changed(name: str) -> Column:
            return coalesce(
                F.abs(new[name] - old[name]) > CHANGE_TOLERANCE,
                ~new[name].eqNullSafe(old[name]),
            )

        change_type = (
            when(old.isNull() & new.isNotNull(), INSERTED)
            .when(old.isNotNull() & new.isNull(), DELETED)
            .when(reduce(operator.or_, map(has_changed, value_cols)), UPDATED)
        )
        joined_df = recomputed_df.join(
            existing_df.select(*join_keys, struct(*value_cols).alias("old")),
            join_keys,
            "left",
        )
        return joined_df.select(
            *join_keys, change_type.alias("change"), "new.*", CELL_COLUMN
        ).dropna(subset="change")


class FeatureStore:
    """The ingested bar history and its training feature table, both stored under ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: str, feature_set: FeatureSet = INTRADAY
    ) -> None:
        self.history = BarHistory(spark, f"{folder}/bars")
        self.features = StoredFeatures(self.history, f"{folder}/features", feature_set)

    def rebuild(self, price_bars: DataFrame) -> None:
        """Fully rebuild the store from ``price_bars``. An interrupted rebuild must be rerun."""
        self.history.reset(price_bars)
        self.features.rebuild()

    def apply(self, price_bars: DataFrame) -> DataFrame:
        """Ingest new, late and corrected bars, and return the changed feature rows with their ``change`` type.

        This operation is idempotent. If it is interrupted, applying any subsequent batch completes the update.
        """
        self.history.receive(price_bars)
        return self.features.catch_up()


def refresh_features(price_bars: DataFrame, store: str) -> Tables:
    """Apply a batch of bars to a new or existing feature store, and return its ``features`` and the ``changes``."""
    feature_store = FeatureStore(price_bars.sparkSession, store)
    return {
        "changes": feature_store.apply(conform_to_schema(price_bars, "price_bars")),
        "features": feature_store.features.read(),
    }
