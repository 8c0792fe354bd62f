"""Helpers for adding columns to a DataFrame without affecting its other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_SCALARS = (
    BooleanType,
    NumericType,
    StringType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def scalar_columns(df: DataFrame) -> list[Column]:
    """Return the boolean, numeric, string, date and timestamp columns of ``df``, excluding ambiguous names."""
    lower_names = [name.lower() for name in df.columns]
    scalar_names = [
        field.name for field in df.schema if isinstance(field.dataType, _SCALARS)
    ]
    return [
        col(f"`{name.replace('`', '``')}`")
        for name in scalar_names
        if lower_names.count(name.lower()) == 1
    ]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, evaluating it once and overwriting columns of the same name."""
    temp_col = make_unique_column_name(df, "_record")
    temp_df = df.withColumn(temp_col, struct_col)
    return temp_df.withColumns(
        {name: col(temp_col)[name] for name in temp_df.schema[temp_col].dataType.names}
    ).drop(temp_col)
