"""Helpers for writing a job's output tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from barflow.workspace import save_parquet

CONCURRENT_STEPS = 8

Tables = dict[str, DataFrame]
Reports = Mapping[str, Callable[[], DataFrame]]


def run_concurrently[K, V](
    spark: SparkSession, steps: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run independent steps in a thread pool so that small Spark stages do not leave the cluster idle."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(CONCURRENT_STEPS) as pool:
        futures = {
            name: pool.submit(copy_context().run, wrap_target(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}


def write_reports(
    spark: SparkSession, reports: Reports, folder: str, **options: str
) -> Tables:
    """Build each report, write it as Parquet to the new folder ``<folder>/<name>`` and read it back."""

    def write_report(name: str) -> DataFrame:
        return save_parquet(reports[name](), f"{folder}/{name}", **options)

    return run_concurrently(
        spark, {name: partial(write_report, name) for name in reports}
    )
