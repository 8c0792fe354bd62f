"""Join per-group aggregates to rows, handling high-cardinality and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from barflow.operators.blocks import compute_rows_per_block
from barflow.operators.frames import explode_range
from barflow.workspace import stage

BROADCAST_GROUPS_SETTING = "spark.barflow.maxBroadcastGroups"
DEFAULT_BROADCAST_GROUPS = 200_000


def join_group_aggregates(
    df: DataFrame,
    aggregates: DataFrame,
    keys: Sequence[str],
    *,
    allow_broadcast: bool = True,
) -> DataFrame:
    """Perform a null-safe inner join with a table that has one row per group.

    The aggregates are broadcast if their row count is within the limit. Otherwise a shuffle join is used, salting
    skewed groups and replicating their aggregates per salt. Pass ``allow_broadcast=False`` for wide aggregates.
    """
    spark = df.sparkSession
    join_key = struct(*keys).alias("_group")
    df = df.select("*", join_key)
    aggregates = aggregates.select("*", join_key).drop(*keys)
    limit = _get_broadcast_limit(spark)
    if (
        allow_broadcast
        and (collected := aggregates.limit(limit + 1).toArrow()).num_rows <= limit
    ):
        return df.join(
            broadcast(spark.createDataFrame(collected, aggregates.schema)), "_group"
        ).drop("_group")

    group_sizes = stage(df.groupBy("_group").count(), "group-sizes")
    rows_per_block = compute_rows_per_block(
        spark, group_sizes.agg(F.sum("count")).first()[0] or 0
    )
    # Safe to broadcast: groups larger than a block cannot outnumber the blocks, and the block count is capped.
    skewed_groups = group_sizes.where(col("count") > rows_per_block)
    salt_counts = broadcast(
        skewed_groups.select(
            "_group", ceil(col("count") / rows_per_block).cast("int").alias("_slices")
        )
    )
    num_salts = coalesce("_slices", lit(1))
    # Salting by input partition ID spreads even identical rows, and a retried task gets the same salt.
    salted_df = df.join(salt_counts, "_group", "left").withColumn(
        "_slice", spark_partition_id() % num_salts
    )
    replicated_df = aggregates.join(salt_counts, "_group", "left").withColumn(
        "_slice", explode_range(0, num_salts - 1)
    )
    return salted_df.join(replicated_df, ["_group", "_slice"]).drop(
        "_group", "_slice", "_slices"
    )


def with_group_aggregate(
    df: DataFrame, keys: Sequence[str], name: str, aggregate: Column
) -> DataFrame:
    """Add a per-group aggregate to each row. Unlike a window, this does not need a whole group in one task."""
    aggregates = df.groupBy(*keys).agg(aggregate.alias(name))
    return (
        join_group_aggregates(df, aggregates, keys)
        if keys
        else df.withColumn(name, aggregates.scalar())
    )


def shuffle_if_large(scan_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join if a file scan has too many rows to broadcast.

    Spark estimates from file size, and sorted keys compress so well that millions of them look small.
    """
    return (
        scan_df.hint("merge")
        if scan_df.count() > _get_broadcast_limit(scan_df.sparkSession)
        else scan_df
    )


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_GROUPS_SETTING, str(DEFAULT_BROADCAST_GROUPS)))
