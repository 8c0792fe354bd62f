"""Window operations on ordered series that stay distributed regardless of series length."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lead,
    lit,
    max_by,
    row_number,
    struct,
)

from barflow.operators.blocks import (
    BLOCK_COLUMN,
    IS_OWNED_COLUMN,
    UNSPLIT_BLOCK,
    BlockPlan,
    plan_blocks,
)
from barflow.operators.frames import alias_columns

KEYS = ("symbol",)
ORDER = ("ts",)

Columns = Mapping[str, Column]


def get_latest_versions(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version``. Tied rows must be exact duplicates.

    This uses an aggregation, so any number of duplicates is combined map-side before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *[max_by(name, version).alias(name) for name in value_columns]
    )


def get_last_rows(
    df: DataFrame,
    count: int,
    keys: Sequence[str] = KEYS,
    order: Sequence[str] = ORDER,
    rank_column: str = "recency",
) -> DataFrame:
    """Return the last ``count`` rows of each series, with the latest ranked 1.

    Spark applies the limit within each task before shuffling, so a long series does not cause partition skew.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*[desc(name) for name in order])
    return df.withColumn(rank_column, row_number().over(newest_first)).where(
        col(rank_column) <= count
    )


@dataclass(frozen=True)
class Series:
    """The rows of multiple series, partitioned for window functions with a single shuffle.

    Long series are split into blocks. Bounded windows work because each block also holds overlap rows copied
    from its neighbours. Row positions and series-wide sums are adjusted using small per-block aggregates.
    """

    rows: DataFrame
    plan: BlockPlan

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = KEYS,
        order: Sequence[str] = ORDER,
        *,
        before: int = 0,
        after: int = 0,
        version: str | None = None,
    ) -> Series:
        """Partition ``df`` for window frames of at most ``before`` preceding and ``after`` following rows.

        ``order`` must be unique within a series, unless ``version`` names a column to deduplicate by, keeping
        the highest value. Planning scans the key and order columns of ``df``, so materialize an expensive
        input first.
        """
        return cls.arranged(df, plan_blocks(df, keys, order, before, after), version)

    @classmethod
    def arranged(
        cls, df: DataFrame, plan: BlockPlan, version: str | None = None
    ) -> Series:
        """Partition ``df`` using an existing plan. A plan without overlap can be reused from any similar table."""
        if version is None:
            return cls(plan.assign(df), plan)
        if plan.crowded:
            return cls(
                plan.assign(
                    get_latest_versions(df, [*plan.keys, *plan.order], version)
                ),
                plan,
            )
        # Deduplicate within the sort that the windows already require, which saves a shuffle.
        sort_key = struct(*plan.order)
        version_window = Window.partitionBy(*plan.keys, BLOCK_COLUMN).orderBy(
            *plan.order, version
        )
        flagged = plan.assign(df).withColumn(
            "_stale", lead(sort_key).over(version_window).eqNullSafe(sort_key)
        )
        return cls(flagged.where(~col("_stale")).drop("_stale"), plan)

    @property
    def is_cut(self) -> bool:
        return self.plan.is_cut

    @property
    def block(self) -> WindowSpec:
        """The unordered window partitioned by series keys and block."""
        return Window.partitionBy(*self.plan.keys, BLOCK_COLUMN)

    @property
    def window(self) -> WindowSpec:
        """The ordered window, valid for frames within the planned ``before`` and ``after`` bounds."""
        return self.block.orderBy(*self.plan.order)

    def with_columns(self, columns: Columns) -> Series:
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def drop(self, *names: str) -> Series:
        return replace(self, rows=self.rows.drop(*names))

    def where(self, condition: Column) -> Series:
        """Filter rows. Apply bounded windows first, since filtering can remove overlap rows."""
        return replace(self, rows=self.rows.where(condition))

    def without_overlap(self) -> Series:
        return self.where(col(IS_OWNED_COLUMN)) if self.is_cut else self

    def to_frame(self) -> DataFrame:
        """Return a DataFrame without the overlap rows and helper columns."""
        return self.without_overlap().rows.drop(BLOCK_COLUMN, IS_OWNED_COLUMN)

    def numbered(
        self,
        position: str = "row_idx",
        length: str = "row_count",
        minima: Columns | None = None,
    ) -> Series:
        """Add each row's zero-based position in its series, the series length, and any ``minima``."""
        with_counts = self.with_aggregates(
            running={position: lit(1)}, totals={length: lit(1)}, minima=minima
        )
        return with_counts.with_columns({position: col(position) - 1})

    def with_aggregates(
        self,
        *,
        running: Columns | None = None,
        totals: Columns | None = None,
        minima: Columns | None = None,
    ) -> Series:
        """Add ``running`` sums through the current row, and series-wide ``totals`` and ``minima``.

        The summed values must not be null. One call is cheaper than several, since its aggregates share a pass.
        """
        running = {name: F.sum(value) for name, value in (running or {}).items()}
        agg_funcs = dict.fromkeys(totals or {}, F.sum) | dict.fromkeys(
            minima or {}, F.min
        )
        series_aggs = {
            name: agg_funcs[name](value)
            for name, value in {**(totals or {}), **(minima or {})}.items()
        }
        non_overlapping = self.without_overlap()
        running_window = self.window.rowsBetween(Window.unboundedPreceding, 0)
        unbounded_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        block_local = non_overlapping.with_columns(
            {
                name: aggregate.over(running_window)
                for name, aggregate in running.items()
            }
            | {
                name: aggregate.over(unbounded_window)
                for name, aggregate in series_aggs.items()
            }
        )
        if not self.is_cut:
            return block_local

        all_blocks = Window.partitionBy(*self.plan.keys)
        preceding_blocks = all_blocks.orderBy(BLOCK_COLUMN).rowsBetween(
            Window.unboundedPreceding, -1
        )
        cross_block_aggs = struct(
            *[F.sum(name).over(preceding_blocks).alias(name) for name in running],
            *[
                agg_func(name).over(all_blocks).alias(name)
                for name, agg_func in agg_funcs.items()
            ],
        )
        per_block = non_overlapping.summarize_blocks(running | series_aggs).withColumn(
            "_beyond", cross_block_aggs
        )
        cross_block = col("_beyond")
        merged_aggs = {
            name: col(name) + coalesce(cross_block[name], lit(0)) for name in running
        }
        merged_aggs |= {
            name: coalesce(cross_block[name], col(name)) for name in series_aggs
        }
        return (
            block_local.with_block_facts(per_block, "_beyond")
            .with_columns(merged_aggs)
            .drop("_beyond")
        )

    def summarize_blocks(self, aggregates: Columns) -> DataFrame:
        """Aggregate each block of the split series, returning at most two rows per split point."""
        blocks = self.rows.where(col(BLOCK_COLUMN) != UNSPLIT_BLOCK).groupBy(
            *self.plan.keys, BLOCK_COLUMN
        )
        return blocks.agg(*alias_columns(aggregates))

    def with_block_facts(self, per_block: DataFrame, column: str) -> Series:
        """Broadcast join a column derived from :meth:`summarize_blocks`. It is null for unsplit series."""
        join_key = struct(*self.plan.keys, BLOCK_COLUMN).alias("_place")
        lookup = broadcast(per_block.select(join_key, column))
        return replace(
            self,
            rows=self.rows.select("*", join_key)
            .join(lookup, "_place", "left")
            .drop("_place"),
        )
