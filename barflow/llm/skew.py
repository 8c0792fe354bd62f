"""Skew-resistant joins and pairwise comparisons for tables with hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from barflow.operators.blocks import get_shuffle_partitions
from barflow.operators.frames import explode_range

TILE_KEYS = ("low_block", "high_block")
_SLICES_PER_PARTITION, _MIN_SLICE_ROWS = 2, 64


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``skewed_df`` to ``lookup_df`` (one row per key), salting hot keys.

    Rows with a hot key are hashed into slices by ``salt_by``, and the key's lookup row is replicated to each slice.
    The number of hot keys cannot exceed the total slice count, which bounds the size of the broadcast.
    ``skewed_df`` is scanned three times, so it should be materialised first.
    """
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(skewed_df.sparkSession)
    rows_per_slice = max(_MIN_SLICE_ROWS, skewed_df.count() // num_slices + 1)
    hot_keys = (
        skewed_df.groupBy(struct(join_key).alias("_hot"))
        .count()
        .where(col("count") > rows_per_slice)
    )
    slice_counts = broadcast(
        hot_keys.select("_hot", ceil(col("count") / rows_per_slice).alias("_slices"))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = (
            df.withColumn("_hot", struct(join_key))
            .join(slice_counts, "_hot", "left")
            .fillna({"_slices": 1})
        )
        return joined_df.withColumn("_salt", salt).drop("_hot", "_slices")

    replicated_df = add_salt(lookup_df, explode_range(0, col("_slices") - 1))
    return (
        add_salt(skewed_df, pmod(xxhash64(salt_by), "_slices"))
        .join(replicated_df, [join_key, "_salt"], how)
        .drop("_salt")
    )


def into_tiles(
    df: DataFrame, num_blocks: Column, num_active_blocks: Column
) -> DataFrame:
    """Replicate each row to the tiles (block pairs, including self-pairs) that involve its ``block``.

    Blocks are numbered from 0 within a group. Only the first ``num_active_blocks`` are paired with every block.
    """
    num_partners = when(col("block") < num_active_blocks, num_blocks).otherwise(
        num_active_blocks
    )
    paired_df = df.where(num_partners > 0).withColumn(
        "_partner", explode(sequence(lit(0), num_partners - 1))
    )
    tile_columns = least("block", "_partner"), greatest("block", "_partner")
    return paired_df.withColumns(dict(zip(TILE_KEYS, tile_columns))).drop("_partner")
