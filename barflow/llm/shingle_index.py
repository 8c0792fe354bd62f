"""Index for the Jaccard similarity join: the shared shingles and prefix signatures of each distinct text.

Shingles are ordered by document frequency across the whole corpus. Two similar texts must overlap in their
rarest shingles (prefix filtering). Rare shingles are indexed individually. Frequent ones would produce long
posting lists, so they are indexed in pairs or triples, and the prefix is extended until no match can be missed
(k-wise signatures; Wang et al., 2016).

Texts are hash-partitioned into blocks by a single shuffle that is read twice. In the first pass, each block
counts its shingles and sends the packed counts to hash buckets, which return totals only for shingles found in
multiple texts. In the second pass, each block is cogrouped with its totals. This pre-aggregation means that even
a shingle found in a third of all texts is shuffled only once per block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from barflow.llm.batches import (
    from_blobs,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_list_array,
    find_run_starts,
    to_blobs,
)
from barflow.llm.shingles import compute_shingle_sets
from barflow.llm.text import or_empty
from barflow.models.shards import ship_module_to_executors
from barflow.workspace import stage

ship_module_to_executors(__name__)

_BLOCKS_PER_BUCKET = 3
# Texts with more than max(_MIN_CROWD, row count / _MAX_CROWDS) copies are deduplicated by a broadcast join
# before the shuffle.
_MAX_CROWDS, _MIN_CROWD = 100_000, 64
_COUNTS_SCHEMA = "block int, bucket int, shingles binary, texts binary"
_INDEX_SCHEMA = (
    "block int, doc_id bigint, digest binary, n_shingles bigint, n_unshared bigint, "
    "shared binary, signatures array<bigint>"
)


@dataclass(frozen=True)
class JoinSettings:
    """Settings for matching texts whose ``width``-word shingles reach ``percent`` percent Jaccard similarity.

    The other settings affect only performance, never results. Shingles in up to ``singles_up_to`` texts are
    indexed individually, those in up to ``pairs_up_to`` in pairs, and the rest in triples. A task shingles about
    ``block_bytes`` of text at a time, and verifies blocks of about ``block_texts`` typical texts.
    """

    width: int = 5
    percent: int = 75
    singles_up_to: int = 32
    pairs_up_to: int = 4096
    block_bytes: int = 4 << 20
    block_texts: int = 256

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")


def index_texts(docs: DataFrame, settings: JoinSettings) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``digest`` and the index, which has one row per digest with its smallest ``doc_id``.

    A text that shares too few shingles with the rest of the corpus to match gets no shingles or signatures.
    """
    texts = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"),
        or_empty("text").alias("text"),
        _digest(or_empty("text")).alias("digest"),
    )
    digests = stage(
        texts.select("doc_id", "digest", octet_length("text").alias("bytes")), "digests"
    )
    num_rows, total_bytes = digests.agg(count("*"), F.sum(col("bytes") + 64)).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, math.ceil((total_bytes or 0) / settings.block_bytes))
    num_buckets = max(parallelism, num_blocks // _BLOCKS_PER_BUCKET)

    digest_counts = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    )
    hot_digests = digest_counts.where(
        col("copies") > max(_MIN_CROWD, num_rows / _MAX_CROWDS)
    ).drop("copies")
    prefiltered = texts.join(broadcast(hot_digests), "digest", "left").where(
        col("doc_id") == coalesce("first", "doc_id")
    )
    partitioned = prefiltered.withColumn(
        "block", pmod(xxhash64("digest"), lit(num_blocks)).cast("int")
    ).repartition("block")
    text_blocks = (
        partitioned.groupBy("block", "digest", "text")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("block")
    )

    counts = text_blocks.applyInArrow(
        lambda block: _count_block_shingles(block, settings.width, num_buckets),
        _COUNTS_SCHEMA,
    )
    shared_counts = (
        counts.groupBy("bucket")
        .applyInArrow(_aggregate_bucket_counts, _COUNTS_SCHEMA)
        .groupBy("block")
    )
    index = text_blocks.cogroup(shared_counts).applyInArrow(
        lambda a, b: _index_block(a, b, settings, num_buckets), _INDEX_SCHEMA
    )
    return digests.drop("bytes"), stage(index, "shingle-index")


def compute_prefix_signatures(
    shared: np.ndarray, frequencies: np.ndarray, size: int, settings: JoinSettings
) -> np.ndarray:
    """Return the single-shingle and k-wise signatures for a set of ``size`` shingles, given its ``shared`` subset.

    Only shingles in the same frequency class and hash group are combined, which keeps the number of combinations
    linear. Both texts in a pair must use the same groups, so the group count is derived from the larger text's
    size, rounded down to a power of two. A text is indexed for every such power that a match could have.
    """
    order = np.lexsort((shared, frequencies))
    shared = shared[order]
    frequencies = frequencies[order]
    frequency_classes = 1 + np.searchsorted(
        [settings.singles_up_to, settings.pairs_up_to], frequencies
    )
    signatures = [shared[:0]]
    for level in range(
        size.bit_length() - 1, (size * 100 // settings.percent).bit_length()
    ):
        min_overlap = -(-settings.percent * max(size, 2**level) // 100)
        # Each group can leave one shingle unmatched for pairs and two for triples; the overlap must cover the total.
        num_groups = settings.percent * 2**level // 600
        arity = frequency_classes if num_groups else np.ones_like(frequency_classes)
        group_ids = (shared % max(num_groups, 1)).astype(np.int64) * 4 + arity
        by_group = np.argsort(group_ids, kind="stable")
        rank_in_group = np.empty_like(by_group)
        rank_in_group[by_group] = np.arange(len(group_ids)) - np.searchsorted(
            group_ids[by_group], group_ids[by_group]
        )
        # A text with no signature in common is missing at least this many shingles of each prefix.
        min_missing = (
            size - len(shared) + lengths_to_offsets(rank_in_group >= arity - 1)
        )
        prefix = by_group[
            by_group < np.searchsorted(min_missing, size - min_overlap + 1)
        ]
        for k in (1, 2, 3):
            if len(selected := prefix[arity[prefix] == k]):
                signatures.append(
                    _sum_hash_combinations(shared[selected], group_ids[selected], k)
                )
    return np.unique(np.concatenate(signatures))


def _sum_hash_combinations(
    hashes: np.ndarray, group_ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the sum of each combination of ``k`` hashes within a group. ``group_ids`` must be sorted."""
    last = np.arange(len(hashes))
    sums = hashes
    group_ends = np.searchsorted(group_ids, group_ids, "right")
    for _ in range(k - 1):
        offsets = lengths_to_offsets(group_ends[last] - last - 1)
        parents = offsets_to_row_indices(offsets)
        last = last[parents] + 1 + np.arange(len(parents)) - offsets[parents]
        sums = sums[parents] + hashes[last]
    return sums


def _digest(text: Column) -> Column:
    return unhex(substring(sha2(text, 256), 1, 32))


def _make_count_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack each shingle's bucket and low 32 bits into a key. Collisions inflate counts but never drop a match."""
    return (shingles >> 32) % num_buckets << 32 | shingles & 0xFFFFFFFF


def _count_block_shingles(block: pa.Table, width: int, num_buckets: int) -> pa.Table:
    shingles = np.concatenate(
        compute_shingle_sets(block["text"].combine_chunks(), width)
    )
    keys, frequencies = np.unique(
        _make_count_keys(shingles, num_buckets), return_counts=True
    )
    starts = find_run_starts(keys >> 32)
    offsets = np.append(starts, len(keys))
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(starts)),
            "bucket": (keys[starts] >> 32).astype(np.int32),
            "shingles": to_blobs(offsets, keys.astype(np.uint32)),
            "texts": to_blobs(offsets, frequencies.astype(np.uint32)),
        }
    )


def _aggregate_bucket_counts(counts: pa.Table) -> pa.Table:
    offsets, shingles = from_blobs(counts["shingles"], np.uint32)
    # Sorting shingles packed with their positions is several times faster than an argsort.
    packed = np.sort(
        shingles.astype(np.uint64) << 32 | np.arange(len(shingles), dtype=np.uint64)
    )
    positions = packed.astype(np.uint32)
    starts = find_run_starts(packed >> 32)
    totals = np.add.reduceat(
        from_blobs(counts["texts"], np.uint32)[1][positions], starts, dtype=np.uint64
    )
    frequencies = np.empty(len(shingles), np.uint32)
    frequencies[positions] = np.repeat(
        totals.clip(max=2**32 - 1), np.diff(starts, append=len(positions))
    )
    offsets = lengths_to_offsets(frequencies > 1)[offsets]
    is_shared = frequencies > 1
    shared_counts = counts.select(["block", "bucket"]).append_column(
        "shingles", to_blobs(offsets, shingles[is_shared])
    )
    return shared_counts.append_column(
        "texts", to_blobs(offsets, frequencies[is_shared])
    ).filter(np.diff(offsets) > 0)


def _index_block(
    block: pa.Table, shared_counts: pa.Table, settings: JoinSettings, num_buckets: int
) -> pa.Table:
    shared_counts = shared_counts.sort_by("bucket")
    offsets, shared_keys = from_blobs(shared_counts["shingles"], np.uint32)
    shared_keys = np.append(
        shared_counts["bucket"]
        .to_numpy()
        .astype(np.uint64)[offsets_to_row_indices(offsets)]
        << 32
        | shared_keys,
        ~np.uint64(0),
    )
    frequencies = from_blobs(shared_counts["texts"], np.uint32)[1]

    shingle_sets = compute_shingle_sets(block["text"].combine_chunks(), settings.width)
    num_unshared, entries = [], []
    for shingles in shingle_sets:
        keys = _make_count_keys(shingles, num_buckets)
        positions = np.searchsorted(shared_keys, keys)
        is_shared = shared_keys[positions] == keys
        shared = shingles[is_shared]
        num_unshared.append(len(shingles) - len(shared))
        if len(shared) and 100 * len(shared) >= settings.percent * len(shingles):
            entries.append(
                (
                    shared,
                    compute_prefix_signatures(
                        shared,
                        frequencies[positions[is_shared]],
                        len(shingles),
                        settings,
                    ),
                )
            )
        else:
            entries.append((shared[:0], shared[:0]))
    shared, signatures = (
        (
            lengths_to_offsets([len(row) for row in column]),
            np.concatenate(column).view(np.int64),
        )
        for column in zip(*entries)
    )
    return pa.table(
        {
            "block": block["block"],
            "doc_id": block["doc_id"],
            "digest": block["digest"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "n_unshared": num_unshared,
            "shared": to_blobs(*shared),
            "signatures": to_list_array(*signatures),
        }
    )
