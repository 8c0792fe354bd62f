"""Helpers for reshaping DataFrames and using small driver-side data in a query plan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, sequence, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model parameters. Reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def constant_array(spark: SparkSession, values: pa.Array) -> Column:
    """Return a constant array for lookups. It is sent to the JVM in one transfer and omitted from the plan text."""
    offsets = pa.array([0, len(values)], pa.int32())
    return spark.createDataFrame(
        pa.table({"lookup": pa.ListArray.from_arrays(offsets, values)})
    ).scalar()


def collect_bounded(
    df: DataFrame, limit: int, description: str
) -> list[dict[str, Any]]:
    """Collect a small DataFrame to the driver. Raise rather than truncate if it has more than ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return table.to_pylist()


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def record(**fields: Any) -> Column:
    """Build a struct from columns and literals."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def explode_records(records: Iterable[Column]) -> Column:
    """Explode each input row into one row per struct in ``records``, with the struct fields as columns."""
    return inline(array(*records))


def pushdown_barrier(column: Column) -> Column:
    """Wrap ``column`` in a single-row generator to block predicate pushdown.

    Pushing a filter below a projection inlines the projected expression into it. For a chain of projections
    that each reference the previous one twice, the inlined expression doubles in size at every step.
    """
    return explode(array(column))


def aggregate_to_rows(
    df: DataFrame, group_keys: Sequence[str], records: Iterable[Column]
) -> DataFrame:
    """Compute several structs of aggregates in one pass, and return one row per group and struct."""
    return (
        df.groupBy(*group_keys)
        .agg(array(*records).alias("_records"))
        .select(*group_keys, inline("_records"))
    )


def explode_range(start: Column | int, end: Column | int) -> Column:
    """Generate one row per integer from ``start`` to ``end`` inclusive, or no rows if ``end < start``."""
    start, end = lit(start), lit(end)
    return explode(when(start <= end, sequence(start, end)))
