"""Helpers shared by the tests."""

from __future__ import annotations

import contextlib
import datetime as dt
import itertools
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from barflow.operators.blocks import MIN_ROWS_SETTING
from barflow.operators.frames import create_local_df
from barflow.sources.tables import get_schema_ddl

# Lower the single-task row threshold so that small test tables exercise the code paths for large tables.
SMALL_BLOCK_CONF = {MIN_ROWS_SETTING: "20"}
START = dt.datetime(2022, 1, 3, tzinfo=dt.UTC)


def day(offset: float) -> dt.datetime:
    return START + dt.timedelta(days=offset)


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


def to_sorted_pandas(df: DataFrame, *order_by: str) -> pd.DataFrame:
    """Convert ``df`` to pandas with UTC timestamps, sorted by the ``order_by`` columns if given."""
    result = df.toArrow().to_pandas()
    return result.sort_values(list(order_by), ignore_index=True) if order_by else result


def values(df: DataFrame, column: str, order_by: str = "ts") -> list:
    return df.toArrow().sort_by(order_by)[column].to_pylist()


def closes(spark: SparkSession, prices: Sequence[float | None]) -> DataFrame:
    """Create a daily series for a single symbol with the given closing prices."""
    rows = [
        ("A", day(i), None if price is None else float(price))
        for i, price in enumerate(prices)
    ]
    return create_local_df(spark, rows, "symbol string, ts timestamp, close double")


def generate_price_bars(
    spark: SparkSession, bars_per_symbol: Mapping[str, int], seed: int = 0
) -> DataFrame:
    """Generate a ``price_bars`` table of complete, valid OHLCV bars from one random walk per symbol."""
    rng, rows = np.random.default_rng(seed), []
    for symbol, n_bars in bars_per_symbol.items():
        for i, close in enumerate(
            (100 * np.exp(rng.normal(0, 0.02, n_bars).cumsum())).tolist()
        ):
            open_price = close * rng.uniform(0.98, 1.02)
            high = max(open_price, close) * rng.uniform(1, 1.02)
            low = min(open_price, close) * rng.uniform(0.98, 1)
            volume = int(rng.integers(10_000, 90_000))
            rows.append(
                (
                    len(rows),
                    symbol,
                    day(i),
                    open_price,
                    high,
                    low,
                    close,
                    close * 0.99,
                    volume,
                    day(i + 1),
                )
            )
    return create_local_df(spark, rows, get_schema_ddl("price_bars"))


def run_selected_queries(
    request, test_name: str, spark: SparkSession, data_dir: str
) -> dict[Callable, Future]:
    """Run the ``query`` of each selected case of ``test_name`` concurrently, since small queries are latency-bound."""
    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.originalname == test_name
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(lambda query=query: query(spark, data_dir).toArrow())
            for query in queries
        }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def mean_recall(scored: pd.DataFrame) -> float:
    return (scored.label == scored.predicted).groupby(scored.label).mean().mean()


def assert_standard_normal(sample: pd.Series) -> None:
    tolerance = 5 / np.sqrt(len(sample))
    assert abs(sample.mean()) < tolerance
    assert abs(sample.std() - 1) < tolerance


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-7,
) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats may differ by ``tolerance``; null never equals NaN."""
    actual, expected = (
        _canonicalize_table(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    rtol = 1e-12 if tolerance else 0
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.is_null().equals(right.is_null()), f"{name}: nulls differ"
        if pa.types.is_list(left.type):
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol, tolerance, err_msg=name
            )
        else:
            assert left.equals(
                right
            ), f"{name}: {pc.sum(pc.not_equal(left, right))} values differ"


def _canonicalize_table(table: pa.Table) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_list(data_type):
            return pa.list_(data_type.value_type)
        return (
            pa.timestamp("us", "UTC") if pa.types.is_timestamp(data_type) else data_type
        )

    table = table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
