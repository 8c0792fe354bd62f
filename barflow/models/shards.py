"""Pack training data into NumPy shards on the executors and aggregate over them.

Every trainer repeats the same step: send the current parameters to the executors, compute partial results per
shard, and sum them. Only parameters and partial sums cross the network; the training data stays on the
executors. Shards are cached with their lineage, so Spark can recompute them if an executor is lost.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from barflow.functions.draws import RandomGenerator

SHARD_ROWS = 65_536
# Maximum number of partial sums merged by one reducer. Above this, tree aggregation is used.
FAN_IN = 16
# Maximum shuffled shards per task. Partitions fill whole waves of tasks while leaving each enough shards to stack.
SHARDS_PER_TASK = 128
# Buffer limit, in full stacks, for shards that a task holds while grouping them by kind.
_MAX_PENDING_STACKS = 4

# Shards contain only built-in types and arrays, so workers can deserialize them without this package.
PackFunction = Callable[[pa.Table], Any]
ShardFunction = Callable[[Any], np.ndarray]
# Sums a function's results over all shards, or returns None if there are no shards.
ShardAggregator = Callable[[ShardFunction], np.ndarray | None]

_PAYLOAD_SCHEMA = "payload binary, size bigint"


def ship_module_to_executors(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


ship_module_to_executors(__name__)


def matrix(
    table: pa.Table, columns: Sequence[str], dtype: type = np.float64
) -> np.ndarray:
    """Convert ``columns`` to a matrix with one row per table row.

    Nulls are rejected because they would become NaN and propagate through the whole model.
    """
    if cols_with_nulls := [name for name in columns if table[name].null_count]:
        raise ValueError(
            f"cannot train on rows with nulls in {', '.join(cols_with_nulls)}"
        )
    return np.column_stack([table[name].to_numpy() for name in columns]).astype(
        dtype, copy=False
    )


def extract_class_labels(table: pa.Table, classes: int) -> np.ndarray:
    """Return the ``label`` column, validating that it contains only integers from 0 to ``classes - 1``."""
    labels = table["label"].to_numpy()
    if not np.isin(labels, range(classes)).all():
        raise ValueError(f"labels must be whole numbers from 0 to {classes - 1}")
    return labels.astype(np.min_scalar_type(classes))


def members(table: pa.Table, column: str) -> dict[int, np.ndarray]:
    """Map each model ID in an ``array<int>`` column to the indices of its training rows."""
    id_lists = table[column].combine_chunks()
    model_ids = pc.list_flatten(id_lists).to_numpy()
    row_indices = pc.list_parent_indices(id_lists).to_numpy()
    sort_order = np.argsort(model_ids, kind="stable")
    unique_ids, offsets = np.unique(model_ids[sort_order], return_index=True)
    return dict(
        zip(
            unique_ids.tolist(),
            np.split(row_indices[sort_order].astype(np.int32), offsets[1:]),
        )
    )


def make_local_aggregator(shard: Any) -> ShardAggregator:
    """Return a single-shard aggregator, for training on a group that fits in one task."""
    return lambda shard_fn: shard_fn(shard)


class Shards:
    """A cached DataFrame of shards. Use it as a context manager to unpersist it on exit."""

    def __init__(self, packed_df: DataFrame) -> None:
        self._packed = packed_df.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._partitions = self._packed.rdd.getNumPartitions()

    @classmethod
    def in_place(cls, rows: DataFrame, pack: PackFunction) -> Self:
        """Pack rows without a shuffle, for aggregations that do not depend on how rows are assigned to shards."""

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (_serialize_to_batch(pack(table)) for table in _rebatch(batches))

        return cls(rows.mapInArrow(pack_partition, _PAYLOAD_SCHEMA))

    @classmethod
    def shuffled(
        cls,
        rows: DataFrame,
        pack: PackFunction,
        num_shards: int,
        id_cols: Sequence[str],
        seed: int,
    ) -> Self:
        """Randomly assign rows to ``num_shards`` shards. The result does not depend on the input partitioning."""
        cores = rows.sparkSession.sparkContext.defaultParallelism
        partitions = min(
            num_shards, cores * math.ceil(num_shards / (cores * SHARDS_PER_TASK))
        )
        rng = RandomGenerator(id_cols, seed)
        df = rows.withColumns(
            {
                "_shard": rng.below("shard", num_shards).cast("int"),
                "_draw": rng.bits("place"),
            }
        )

        def pack_shard(table: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [_serialize_to_batch(pack(table.sort_by("_draw")))]
            )

        return cls(
            df.repartitionById(partitions, "_shard")
            .groupBy("_shard")
            .applyInArrow(pack_shard, _PAYLOAD_SCHEMA)
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._packed.unpersist()

    def total(self, shard_fn: ShardFunction) -> np.ndarray | None:
        """Sum ``shard_fn`` over all shards in a single Spark job."""
        return self.total_of_stacks(lambda stack: shard_fn(*stack), lambda shard: 0, 1)

    def total_of_stacks(
        self, stack_fn: ShardFunction, kind: Callable[[Any], int], max_size: int
    ) -> np.ndarray | None:
        """Like :meth:`total`, but ``stack_fn`` takes a list of up to ``max_size`` shards of the same ``kind``."""

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shards = (shard for batch in batches for shard in _deserialize_batch(batch))
            partial_sum = _sum_arrays(
                map(stack_fn, _stack_shards(shards, kind, max_size))
            )
            if partial_sum is not None:
                yield _serialize_to_batch(partial_sum)

        def combine(table: pa.Table) -> pa.Table:
            combined = pa.Table.from_batches(
                [
                    _serialize_to_batch(
                        _sum_arrays(_deserialize_batch(table.sort_by("slot")))
                    )
                ]
            )
            return combined.append_column("slot", table["parent"][:1])

        sums_df = self._packed.mapInArrow(aggregate_partition, _PAYLOAD_SCHEMA)
        if self._partitions <= FAN_IN:
            return _sum_arrays(_deserialize_batch(sums_df.toArrow()))
        sums_df = sums_df.withColumn("slot", spark_partition_id())
        num_partials = self._partitions
        while num_partials > FAN_IN:
            num_partials = math.ceil(num_partials / FAN_IN)
            by_parent = sums_df.withColumn(
                "parent", col("slot") % num_partials
            ).groupBy("parent")
            sums_df = by_parent.applyInArrow(combine, f"{_PAYLOAD_SCHEMA}, slot int")
        return _sum_arrays(_deserialize_batch(sums_df.toArrow().sort_by("slot")))


def _rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(batch)
        num_rows += batch.num_rows
        if num_rows >= SHARD_ROWS:
            yield pa.Table.from_batches(pending)
            pending, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(pending)


def _stack_shards(
    shards: Iterable[Any], kind: Callable[[Any], int], max_size: int
) -> Iterator[list]:
    buffers: dict[int, list] = {}
    for shard in shards:
        buffers.setdefault(kind(shard), []).append(shard)
        largest_kind = max(buffers, key=lambda key: len(buffers[key]))
        if (
            len(buffers[largest_kind]) == max_size
            or sum(map(len, buffers.values())) >= _MAX_PENDING_STACKS * max_size
        ):
            yield buffers.pop(largest_kind)
    yield from buffers.values()


def _serialize_to_batch(value: Any) -> pa.RecordBatch:
    """Pickle ``value`` into a single-row batch, compressed because per-node histograms are mostly zeros."""
    pickled = pickle.dumps(value, pickle.HIGHEST_PROTOCOL)
    return pa.record_batch(
        {"payload": [pa.compress(pickled, "lz4", asbytes=True)], "size": [len(pickled)]}
    )


def _deserialize_batch(batch: pa.RecordBatch | pa.Table) -> Iterator[Any]:
    for payload, size in zip(batch["payload"], batch["size"]):
        yield pickle.loads(pa.decompress(payload.as_buffer(), size.as_py(), "lz4"))


def _sum_arrays(arrays: Iterable[np.ndarray]) -> np.ndarray | None:
    total = None
    for array in arrays:
        total = array if total is None else total + array
    return total
