"""History of ingested bars, used by incremental jobs to handle late-arriving and corrected bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barflow.operators.cells import CELL_COLUMN, build_cell_filter, with_cell
from barflow.operators.cleaning import get_bar_versions
from barflow.operators.incremental import trading_days
from barflow.operators.series import get_latest_versions
from barflow.sources.keyed_table import KeyedTable
from barflow.sources.tables import BAR_KEY, BAR_VALUES, get_schema_ddl


class StoredBars:
    """A bar table stored in ``folder``, clustered by cell and updated in numbered batches.

    ``version`` is the column that orders the stored versions of a bar.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, version: str
    ) -> None:
        self.version = version
        cluster_columns = (CELL_COLUMN, *BAR_KEY)
        self.table = KeyedTable(
            spark,
            folder,
            f"{schema}, {CELL_COLUMN} int",
            BAR_KEY,
            version=version,
            cluster_by=cluster_columns,
        )

    def versions(self) -> DataFrame:
        """Return all stored versions of every bar."""
        return self.table.split_after(self.table.last_batch())[0]

    def trading_days(self) -> DataFrame:
        """Return the table's :func:`~barflow.operators.incremental.trading_days`. A bar's versions all share a date."""
        return trading_days(self.versions())


class BarHistory(StoredBars):
    """Versioned feed bars with ``value_columns``. The highest ``bar_id`` wins, regardless of arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        value_columns: Sequence[str] = BAR_VALUES,
    ) -> None:
        super().__init__(
            spark,
            folder,
            get_schema_ddl("price_bars", [*BAR_KEY, "bar_id", *value_columns]),
            "bar_id",
        )

    def receive(self, bars_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert bars as the next batch, or as micro-batch ``batch_id`` unless it is already committed."""
        batch_id = self.table.last_batch() + 1 if batch_id is None else batch_id
        if not self.table.has_batch(batch_id):
            self.table.upsert(self._latest(bars_df), batch_id=batch_id)

    def reset(self, bars_df: DataFrame) -> None:
        self.table.replace(self._latest(bars_df), self.table.last_batch() + 1)

    @staticmethod
    def _latest(bars_df: DataFrame) -> DataFrame:
        return with_cell(
            get_latest_versions(get_bar_versions(bars_df), BAR_KEY, "bar_id")
        )
