"""A merge-on-read Parquet table with one row per key, supporting upserts and deletes.

Updates write only the changed rows, and reads return the latest row per key. Late corrections can touch any
part of the market history, so rewriting the affected partitions would rewrite the whole table on each batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from barflow.operators.frames import union_by_name, create_local_df
from barflow.operators.groups import shuffle_if_large
from barflow.operators.series import get_latest_versions
from barflow.sources.commits import Commit, CommitLog
from barflow.workspace import folder_bytes, parquet_writer

# Updates are compacted once a read would have to merge more commits than this.
MAX_COMMITS = 16

NO_BATCH = -1

_DELETED = "_deleted"
_COMMIT = "_commit"

RowFilter = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A keyed table stored in ``folder``. Concurrent writers are not supported.

    If ``version`` is set, the row with the highest value in that column wins regardless of arrival order;
    otherwise the last write wins. Updates are idempotent in both cases. Files are sorted by ``cluster_by``,
    and full rewrites are range-partitioned by it, which enables data skipping for filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        *,
        version: str | None = None,
        cluster_by: Sequence[str | Column] = (),
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.keys = tuple(keys)
        self.version = version
        self.cluster_by = tuple(cluster_by)
        self.log = CommitLog(spark, folder)

    def exists(self) -> bool:
        return bool(self.log.live())

    def last_batch(self) -> int:
        """Return the highest committed batch ID, which is preserved across compaction."""
        return max(map(_get_batch_id, self.log.live()), default=NO_BATCH)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is the latest committed batch, so callers can avoid reprocessing it."""
        return self.last_batch() == batch_id

    def read(self, key_filter: RowFilter | None = None) -> DataFrame:
        """Read the current snapshot. ``key_filter`` runs before deduplication, so excluded rows are not shuffled."""
        commits = self.log.live()
        latest_df = (
            self._newest(commits, key_filter)
            if key_filter or len(commits) < 2
            else self._patched(commits)
        )
        return latest_df.where(~col(_DELETED)).select(*self.columns)

    def split_after(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return raw scans of the rows written through ``batch_id`` and after it, including superseded rows."""
        commits = self.log.live()
        split_idx = sum(_get_batch_id(commit) <= batch_id for commit in commits)
        return self._scan(commits[:split_idx]).select(*self.columns), self._scan(
            commits[split_idx:]
        ).select(*self.columns)

    def replace(
        self, rows: DataFrame, batch_id: int | None = None, *, in_place: bool = False
    ) -> None:
        """Overwrite the table with ``rows``, which must be unique by key.

        ``in_place`` sorts within the existing partitions, as an upsert does. This avoids the second evaluation and
        the shuffle that range partitioning requires; filters then skip row groups and pages instead of whole files.
        """
        rows = rows.select(*self.columns, lit(False).alias(_DELETED))
        partitioned_df = (
            rows.repartitionByRange(*self.cluster_by)
            if self.cluster_by and not in_place
            else rows
        )
        self.log.replace(self._writer(partitioned_df), batch_id=batch_id)

    def upsert(
        self,
        rows: DataFrame,
        *,
        delete_where: Column | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``rows``, which must be unique by key, and delete the keys of rows matching ``delete_where``."""
        if len(self.log.live()) >= MAX_COMMITS:
            self._merge_updates()
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        self.log.append(
            self._writer(rows.select(*self.columns, is_deleted.alias(_DELETED))),
            batch_id,
        )

    def compact(self) -> None:
        """Rewrite the table as a single commit so that it can be read without a shuffle."""
        self.replace(
            self.read(),
            next((commit.batch_id for commit in self.log.live()[-1:]), None),
        )

    def _merge_updates(self) -> None:
        """Compact the updates into one commit. The base commit is rewritten only once they reach its size in bytes."""
        self.log.remove_superseded()
        base_commit, *updates = self.log.live()
        update_bytes = sum(folder_bytes(self.spark, commit.path) for commit in updates)
        if update_bytes >= folder_bytes(self.spark, base_commit.path):
            self.compact()
        elif updates:
            self.log.replace(
                self._writer(self._newest(updates)),
                updates[0].first,
                updates[-1].batch_id,
            )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return parquet_writer(
            rows.sortWithinPartitions(*self.cluster_by) if self.cluster_by else rows
        )

    def _newest(
        self, commits: Sequence[Commit], key_filter: RowFilter | None = None
    ) -> DataFrame:
        df = key_filter(self._scan(commits)) if key_filter else self._scan(commits)
        if len(commits) > 1:
            df = get_latest_versions(df, self.keys, self.version or _COMMIT)
        return df.drop(_COMMIT)

    def _patched(self, commits: Sequence[Commit]) -> DataFrame:
        """Merge updates into the base, deduplicating only updated keys. Small updates avoid shuffling the base."""
        base_df = self._scan(commits[:1])
        updates_df = self._scan(commits[1:])
        keys = list(self.keys)
        lookup_df = shuffle_if_large(updates_df)
        candidates_df = (
            union_by_name(base_df.join(lookup_df, keys, "left_semi"), updates_df)
            if self.version
            else updates_df
        )
        return union_by_name(
            base_df.join(lookup_df, keys, "left_anti"),
            get_latest_versions(candidates_df, keys, self.version or _COMMIT),
        )

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        storage_schema = f"{self.schema}, {_DELETED} boolean"
        if not commits:
            return create_local_df(self.spark, [], storage_schema)
        reader = self.spark.read.schema(storage_schema)
        return union_by_name(
            *[
                reader.parquet(commit.path).withColumn(_COMMIT, lit(commit.number))
                for commit in commits
            ]
        )


def _get_batch_id(commit: Commit) -> int:
    return NO_BATCH if commit.batch_id is None else commit.batch_id
