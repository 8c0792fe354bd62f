"""Split long series into blocks of consecutive rows, so window functions do not sort a whole series in one task.

A count over the key columns checks whether any series is too long; if none is, splitting is skipped. Otherwise
split points are chosen from a sample, as in range partitioning. They are fixed before the main query runs and
only affect partitioning: results are the same for any choice of split points.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
)

from barflow.operators.frames import pushdown_barrier, constant_array

BLOCK_COLUMN = "_block"
IS_OWNED_COLUMN = "_own"
UNSPLIT_BLOCK = -1

MIN_ROWS_SETTING = "spark.barflow.minBlockRows"
DEFAULT_MIN_ROWS = 50_000
MAX_BLOCKS = 32_768
_BLOCKS_PER_PARTITION = 4
_MIN_SAMPLES_PER_BLOCK = 32
_SAMPLES_PER_OVERLAP_ROW = 16


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_min_block_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group never triggers splitting across tasks."""
    return int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))


def compute_rows_per_block(spark: SparkSession, total_rows: int) -> int:
    """Return the target rows per task for one group: a fraction of the average shuffle partition size."""
    return max(get_min_block_rows(spark), total_rows // _compute_num_blocks(spark))


def group_sizes(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Return the total row count and the row count of the largest group."""
    total_rows, max_group_size = (
        df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    return total_rows or 0, max_group_size or 0


@dataclass(frozen=True)
class BlockPlan:
    """The split points that divide series into blocks.

    ``cuts`` is sorted and has one row per split point, capped at ``2 * MAX_BLOCKS`` rows regardless of data size.
    Each row holds the ``series`` being split, the first position of the next block (``start``), and the overlap
    range shared by both blocks (``lead_in`` to ``lead_out``). ``crowded`` flags skew that splitting cannot fix,
    because too many rows share the same position.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: pa.Table | None = None
    overlaps: bool = False
    crowded: bool = False

    @property
    def is_cut(self) -> bool:
        return self.cuts is not None

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``BLOCK_COLUMN`` and ``IS_OWNED_COLUMN``.

        Rows in an overlap range are replicated to the adjacent block with ``IS_OWNED_COLUMN`` set to false.
        """
        if self.cuts is None:
            return df.withColumns(
                {BLOCK_COLUMN: lit(UNSPLIT_BLOCK), IS_OWNED_COLUMN: lit(True)}
            )
        position = struct(*self.keys, *self.order)
        splits = constant_array(
            df.sparkSession, self.cuts.drop_columns("start").to_struct_array().chunk(0)
        )
        split_index = col("_passed")
        prev_split = col("_previous")
        next_split = col("_following")
        indexed_df = self._count_cuts_passed(df).withColumns(
            {
                "_previous": get(splits, split_index - 1),
                "_following": get(splits, split_index),
            }
        )
        series_id = _series_id(self.keys)
        is_split = (prev_split["series"] == series_id) | (
            next_split["series"] == series_id
        )
        owner = when(is_split, split_index).otherwise(UNSPLIT_BLOCK)
        if not self.overlaps:
            return indexed_df.select(
                *df.columns,
                pushdown_barrier(owner).alias(BLOCK_COLUMN),
                lit(True).alias(IS_OWNED_COLUMN),
            )
        first = when(position <= prev_split["lead_out"], split_index - 1).otherwise(
            owner
        )
        last = when(position >= next_split["lead_in"], split_index + 1).otherwise(owner)
        exploded_df = indexed_df.select(
            *df.columns,
            owner.alias(IS_OWNED_COLUMN),
            explode(sequence(first, last)).alias(BLOCK_COLUMN),
        )
        return exploded_df.withColumn(
            IS_OWNED_COLUMN, col(IS_OWNED_COLUMN) == col(BLOCK_COLUMN)
        )

    def _count_cuts_passed(self, df: DataFrame) -> DataFrame:
        """Count the split points at or before each row by binary search, using one projection per result bit."""
        position = struct(*self.keys, *self.order)
        starts = self.cuts["start"].chunk(0)
        df = df.withColumn("_passed", lit(0))
        for bit in reversed(range(len(starts).bit_length())):
            midpoints = constant_array(
                df.sparkSession, starts[2**bit - 1 :: 2 ** (bit + 1)]
            )
            bit_value = when(get(midpoints, col("_passed")) <= position, 1).otherwise(0)
            df = df.withColumn("_passed", col("_passed") * 2 + bit_value)
        return df


@dataclass(frozen=True)
class HashBlockPlan(BlockPlan):
    """A block plan for a whole table ordered by a 64-bit hash. Hashes are uniform, so no scan is needed."""

    @property
    def is_cut(self) -> bool:
        return True

    def assign(self, df: DataFrame) -> DataFrame:
        num_bits = _compute_num_blocks(df.sparkSession).bit_length() - 1
        leading_bits = shiftright(self.order[0], 64 - num_bits) + 2 ** (num_bits - 1)
        return df.withColumns(
            {BLOCK_COLUMN: leading_bits.cast("int"), IS_OWNED_COLUMN: lit(True)}
        )


def plan_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int = 0,
    lookahead: int = 0,
) -> BlockPlan:
    """Plan blocks that give each row access to ``lookback`` preceding and ``lookahead`` following positions.

    Sampled positions are actual rows, so ``lookback`` samples before a split point span at least ``lookback``
    rows. This bounds the overlap without a second pass over the data.
    """
    spark = df.sparkSession
    keys = tuple(keys)
    order_by = tuple(order_by)
    total_rows, max_group_size = group_sizes(df, keys)
    if max_group_size <= compute_rows_per_block(spark, total_rows):
        return BlockPlan(keys, order_by)

    # Once splitting is worth the overhead, allow blocks below the minimum size for better load balancing.
    block_rows = max(
        1,
        get_min_block_rows(spark) // _BLOCKS_PER_PARTITION,
        total_rows // _compute_num_blocks(spark),
    )
    target_samples = max(
        _MIN_SAMPLES_PER_BLOCK, _SAMPLES_PER_OVERLAP_ROW * (lookback + lookahead)
    )
    stride = max(min(target_samples, block_rows), lookback + lookahead + 1)
    sample_df = df.select(*keys, *order_by).sample(
        min(1.0, stride / block_rows), seed=0
    )
    candidates = _find_split_points(
        sample_df, keys, order_by, stride, lookback, lookahead
    )
    splits = candidates.filter(candidates["is_cut"]).select(
        ["series", "start", "lead_in", "lead_out"]
    )
    splits = splits[:: 1 + splits.num_rows // (2 * MAX_BLOCKS)].combine_chunks()
    is_skewed = bool(pc.any(candidates["crowded"]).as_py())
    return BlockPlan(
        keys,
        order_by,
        splits if splits.num_rows else None,
        lookback + lookahead > 0,
        is_skewed,
    )


def _find_split_points(
    sample_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    stride: int,
    lookback: int,
    lookahead: int,
) -> pa.Table:
    """Return every ``stride``-th distinct position of each series, in sorted order.

    The result also has a marker row, flagged ``crowded``, for each series with too many duplicate positions.
    """
    position = struct(*keys, *order_by)
    series_window = Window.partitionBy(*keys)
    ordered_window = series_window.orderBy(*order_by)
    rank = row_number().over(ordered_window) - 1
    overlap_end = lead(position, lookahead - 1).over(ordered_window)
    points_df = (
        sample_df.groupBy(*keys, *order_by)
        .count()
        .select(
            _series_id(keys).alias("series"),
            position.alias("start"),
            coalesce(lag(position, lookback).over(ordered_window), position).alias(
                "lead_in"
            ),
            coalesce(overlap_end, position).alias("lead_out"),
            ((rank > 0) & (rank % stride == 0) & overlap_end.isNotNull()).alias(
                "is_cut"
            ),
            (
                (rank == 0) & (F.sum(col("count") - 1).over(series_window) > stride)
            ).alias("crowded"),
        )
    )
    return (
        points_df.where(col("is_cut") | col("crowded"))
        .repartition(1)
        .sortWithinPartitions("start")
        .toArrow()
    )


def _compute_num_blocks(spark: SparkSession) -> int:
    return min(_BLOCKS_PER_PARTITION * get_shuffle_partitions(spark), MAX_BLOCKS)


def _series_id(keys: Sequence[str]) -> Column:
    return struct(*keys) if keys else lit(0)
