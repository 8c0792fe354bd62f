"""Fit one model per group, handling heavily skewed group sizes."""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barflow.operators.blocks import group_sizes, compute_rows_per_block
from barflow.operators.frames import union_by_name, create_local_df
from barflow.workspace import stage

MODEL_COLUMN = "_model"
# Maximum size of a group loaded into a single task, regardless of table size.
MAX_TASK_ROWS = 2_000_000
MODELS_PER_BATCH = 64


def fit_per_group(
    df: DataFrame,
    key: str,
    schema: str,
    fit_local: Callable[[pa.Table], pa.Table],
    fit_distributed: Callable[[DataFrame, DataFrame, list[int]], DataFrame],
) -> DataFrame:
    """Run ``fit_local`` on each group that fits in a single task, and ``fit_distributed`` on the rest.

    Large groups are trained in batches that share passes over the data. ``fit_distributed`` receives a batch's
    rows and its group keys, both with the model ID in ``MODEL_COLUMN``, followed by the group sizes. Both
    functions must return equivalent results matching ``schema``, so that a group's result does not depend on
    the other groups.
    """
    spark = df.sparkSession
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def fit_group(table: pa.Table) -> pa.Table:
        return fit_local(table).cast(arrow_schema)

    total_rows, max_group_size = group_sizes(df, [key])
    row_limit = min(compute_rows_per_block(spark, total_rows), MAX_TASK_ROWS)
    if max_group_size <= row_limit:
        return df.groupBy(key).applyInArrow(fit_group, schema)

    # Safe to collect: each of these groups exceeds one task's share of rows, so there are fewer groups than tasks.
    large_groups = df.groupBy(key).count().where(col("count") > row_limit).collect()
    assignments = [
        (*divmod(i, MODELS_PER_BATCH), group[key])
        for i, group in enumerate(large_groups)
    ]
    key_type = df.schema[key].dataType.simpleString()
    keys_df = broadcast(
        create_local_df(
            spark, assignments, f"_batch int, {MODEL_COLUMN} int, _key {key_type}"
        )
    )
    join_condition = col(key).eqNullSafe(col("_key"))
    results = [
        df.join(keys_df, join_condition, "left_anti")
        .groupBy(key)
        .applyInArrow(fit_group, schema)
    ]
    large_df = stage(
        df.join(keys_df, join_condition).drop("_key"),
        "large-groups",
        partition_by=["_batch"],
    )
    for batch_id, batch in enumerate(batched(large_groups, MODELS_PER_BATCH)):
        batch_df, batch_keys = (
            src.where(col("_batch") == batch_id).drop("_batch")
            for src in (large_df, keys_df)
        )
        results.append(
            fit_distributed(
                batch_df,
                batch_keys.withColumnRenamed("_key", key),
                [g["count"] for g in batch],
            )
        )
    return union_by_name(*results)
