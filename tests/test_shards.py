"""Test shard aggregation for completeness, size limits and recovery after cache loss."""

import numpy as np

from barflow.models import shards
from barflow.models.shards import Shards
from tests.support import settings


def test_shards_are_bounded_and_tree_aggregated(spark, monkeypatch):
    monkeypatch.setattr(shards, "FAN_IN", 2)
    with Shards.in_place(
        spark.range(0, 500_000, 1, 5), lambda table: table["id"].to_numpy()
    ) as sharded:
        count, total, oversized = sharded.total(
            lambda ids: np.array([1, ids.sum(), len(ids) > 80_000])
        )
    assert (count, total, oversized) == (10, sum(range(500_000)), 0)


def test_evicted_shards_are_recomputed_with_same_rows_and_order(spark):
    def compute_checksum(ids):
        return np.array([1, ids @ np.arange(len(ids))])

    df = spark.range(20_000).repartition(3)
    with Shards.shuffled(
        df, lambda table: table["id"].to_numpy(), 8, ["id"], seed=1
    ) as sharded:
        before = sharded.total(compute_checksum)
        spark.catalog.clearCache()
        assert before[0] == 8 and list(sharded.total(compute_checksum)) == list(before)


def test_total_returns_none_for_empty_input(spark):
    with Shards.in_place(spark.range(0), lambda table: table.num_rows) as sharded:
        assert sharded.total(np.array) is None


def test_batches_include_each_shard_once_and_do_not_mix_keys(spark):
    def summarize_batch(batch):
        return np.array(
            [
                len(batch),
                sum(batch),
                len({shard_id % 7 for shard_id in batch}) > 1,
                len(batch) > 3,
            ]
        )

    with Shards.shuffled(
        spark.range(9_000),
        lambda table: table["_shard"][0].as_py(),
        300,
        ["id"],
        seed=1,
    ) as sharded:
        assert list(
            sharded.total_of_stacks(summarize_batch, lambda shard_id: shard_id % 7, 3)
        ) == [300, sum(range(300)), 0, 0]


def test_high_shuffle_partition_count_does_not_reduce_batch_size(spark):
    cores = spark.sparkContext.defaultParallelism
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        with Shards.shuffled(
            spark.range(400 * cores), len, 4 * cores, ["id"], seed=1
        ) as sharded:
            batch_count, row_count = sharded.total_of_stacks(
                lambda batch: np.array([1, sum(batch)]), lambda shard: 0, 4
            )
    assert (batch_count, row_count) == (cores, 400 * cores)
