"""Declared schemas of the input tables, and readers that validate files against them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PRICES = ("open", "high", "low", "close", "adj_close")
BAR_VALUES = (*PRICES, "volume")
QUOTE_VALUES = ("open", "high", "low", "close", "volume")
BAR_KEY = ("symbol", "ts")
MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")

SCHEMAS: dict[str, dict[str, str]] = {
    "price_bars": {
        "bar_id": "bigint",
        "symbol": "string",
        "ts": "timestamp",
        **dict.fromkeys(PRICES, "double"),
        "volume": "bigint",
        "received_at": "timestamp",
    },
    "raw_quotes": {
        "quote_id": "bigint",
        "symbol": "string",
        "date_text": "string",
        **{f"{name}_text": "string" for name in QUOTE_VALUES},
        "received_at": "timestamp",
    },
    "quote_files": {
        "file_id": "bigint",
        "symbol": "string",
        "fetched_at": "timestamp",
        "body": "string",
    },
    "direction_scores": {
        "score_id": "bigint",
        "model": "string",
        "fold": "int",
        "symbol": "string",
        "ts": "timestamp",
        "close": "double",
        "label": "int",
        "probs": "array<double>",
        "logged_at": "timestamp",
    },
    "binary_scores": {
        "row_id": "bigint",
        "model": "string",
        "label": "int",
        "score": "double",
    },
    "regression_scores": {
        "row_id": "bigint",
        "model": "string",
        "label": "double",
        "prediction": "double",
    },
    "flowers": {
        "flower_id": "bigint",
        **dict.fromkeys(MEASUREMENTS, "double"),
        "species": "int",
    },
    "saved_tree": {
        "node": "string",
        "feature": "string",
        "threshold": "double",
        "prob_down": "double",
        "prob_sideways": "double",
        "prob_up": "double",
    },
    "saved_networks": {
        "model": "string",
        "features": "array<string>",
        "means": "array<double>",
        "scales": "array<double>",
        "layers": "array<struct<activation:string,weights:array<array<double>>,biases:array<double>,"
        "gains:array<double>,shifts:array<double>>>",
    },
}


def get_schema_ddl(table: str, columns: Iterable[str] | None = None) -> str:
    """Return the declared schema of a table, or of a subset of its columns, as a DDL string."""
    return ", ".join(
        f"{name} {SCHEMAS[table][name]}" for name in columns or SCHEMAS[table]
    )


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def require_columns(
    df: DataFrame, required_columns: Iterable[str], dataset_name: str
) -> None:
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"{dataset_name} lacks the columns: {', '.join(missing_columns)}"
        )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to match the declared schema of ``table``. Raise if a column is missing."""
    require_columns(df, SCHEMAS[table], table)
    return df.to(StructType.fromDDL(get_schema_ddl(table)))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a folder.

    The columns are validated against the declared schema after loading, because passing a schema to the Parquet
    reader would silently fill a missing column with nulls. A table without a declared schema is returned as stored.
    """
    df = spark.read.parquet(table_path(data_dir, table))
    return conform_to_schema(df, table) if table in SCHEMAS else df
