"""Build an index of archived captures, ordered by URL key and timestamp, with an external merge sort.

Each task sorts its input captures and writes them to shared storage as a run. The runs are range-partitioned,
and each partition merges its run segments with a loser tree. Partition boundaries use the full sort key, so
even a single URL with many captures is spread across multiple tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, spark_partition_id, unix_micros
from pyspark.sql.types import LongType, StructField, StructType

from barflow.llm.urls import url_key
from barflow.models.shards import ship_module_to_executors
from barflow.workspace import stage

ship_module_to_executors(__name__)

CAPTURES_PER_SHARD = 32_768
_SORT_COLUMNS = ("url_key", "_micros", "_page", "path", "offset")
_EXHAUSTED = object()


def build_capture_index(
    captures: DataFrame, shard_captures: int = CAPTURES_PER_SHARD
) -> DataFrame:
    """Add ``url_key``, ``shard`` and ``position`` to the output of ``read_archives``, ordered by shard and position.

    Rows are sorted by URL key, ``fetched_at``, ``page_id``, archive path and offset, with nulls first. Each shard
    has about ``shard_captures`` rows. When written, each shard is a sorted file covering its own key range, so a
    lookup by ``url_key`` can skip all other files.
    """
    null_sentinel = lit(-(2**63))
    keyed_df = captures.withColumns(
        {
            "url_key": url_key("url"),
            "_micros": coalesce(unix_micros("fetched_at"), null_sentinel),
            "_page": coalesce("page_id", null_sentinel),
        }
    )
    runs_df = stage(
        keyed_df.drop("shard", "position").sortWithinPartitions(*_SORT_COLUMNS),
        "capture-runs",
    )
    partitioned_df = runs_df.repartitionByRange(
        max(2, math.ceil(runs_df.count() / shard_captures)), *_SORT_COLUMNS
    )
    merged_df = partitioned_df.mapInArrow(
        _merge_range, StructType([*runs_df.schema, StructField("position", LongType())])
    )
    return merged_df.withColumn("shard", spark_partition_id()).drop("_micros", "_page")


def merge_runs(runs: Sequence[Iterable[Any]]) -> Iterator[Any]:
    """Merge sorted runs with a loser tree, using one comparison per tree level for each item."""
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]
    num_runs = len(iterators)

    def sorts_before(run: int, other: int) -> bool:
        return heads[run] is not _EXHAUSTED and (
            heads[other] is _EXHAUSTED or heads[run] < heads[other]
        )

    # Node n has children 2n and 2n + 1, and the leaf for run r is at index num_runs + r.
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in reversed(range(1, num_runs)):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not _EXHAUSTED:
        yield heads[winner]
        heads[winner] = next(iterators[winner], _EXHAUSTED)
        node = num_runs + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (input_batches := list(batches)):
        return
    table = pa.Table.from_batches(input_batches)
    keys = list(
        zip(*[table[name].to_pylist() for name in _SORT_COLUMNS], range(len(table)))
    )
    # Runs arrive concatenated. Start a new run wherever the key decreases, so shuffle fetch order does not matter.
    starts = [row for row in range(len(keys)) if row == 0 or keys[row] < keys[row - 1]]
    order = [
        key[-1]
        for key in merge_runs(
            [keys[start:end] for start, end in zip(starts, [*starts[1:], len(keys)])]
        )
    ]
    yield from table.take(order).append_column(
        "position", pa.array(range(len(order)), pa.int64())
    ).to_batches()
