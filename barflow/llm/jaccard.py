"""Exact similarity self-join of documents, using Jaccard similarity over word shingles.

Candidates are texts that share a signature in :mod:`barflow.llm.shingle_index`. Candidate pairs are never
materialised. Instead, each signature's posting list uses the text with the fewest unshared shingles as its pivot,
and lists with the same pivot form a neighbourhood. A text is therefore shuffled once per neighbourhood rather
than once per signature or candidate pair. Neighbourhoods are verified in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from barflow.llm.batches import (
    from_blobs,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_list_array,
    from_list_array,
)
from barflow.llm.columns import scalar_columns, make_unique_column_name
from barflow.llm.components import connected_components, with_component
from barflow.llm.shingle_index import JoinSettings, index_texts
from barflow.llm.skew import TILE_KEYS, into_tiles, salted_join
from barflow.models.shards import ship_module_to_executors
from barflow.workspace import stage

ship_module_to_executors(__name__)

# Shingles per unit of weight when sizing blocks. Each text's weight is rounded up.
_ORDINARY_SHINGLES = 2048
# Small blocks are batched into one Python UDF call, up to roughly the size of this many full blocks.
_BLOCKS_PER_BUNDLE = 4
_MERGES_SCHEMA = "old bigint, new bigint"


class JaccardJoin:
    """Matches rows of ``docs`` (``doc_id``, ``text``) with similar shingle sets, with no false negatives.

    Shingles are compared by 64-bit hash. Texts are never truncated. Null, empty and blank texts match nothing,
    including each other. The similarity threshold is inclusive. Rows with a null ``doc_id`` are dropped, rows
    with the same ``doc_id`` are treated as one document, and other columns are ignored.
    """

    def __init__(
        self, docs: DataFrame, settings: JoinSettings = JoinSettings()
    ) -> None:
        self._settings = settings
        self._digests, self._index = index_texts(docs, settings)
        candidates = stage(_with_pivots(self._index), "candidates")
        weight = ceil(col("n_shingles") / _ORDINARY_SHINGLES)
        self._members = candidates.withColumns(
            {"weight": weight, "pivot": explode("pivots")}
        ).drop("pivots")
        block_counts = self._members.groupBy("pivot").agg(
            self._blocks_for(F.sum("weight")).alias("blocks")
        )
        self._divided = stage(
            block_counts.where(col("blocks") > 1), "divided-neighbourhoods"
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``representative`` for each input row.

        ``component_id`` is the smallest id in the connected component, and ``representative`` is the smallest id
        with identical text. Already connected texts are not compared, so the cost of a large near-duplicate
        cluster is linear in its size.
        """
        text_components = with_component(
            self._index.select("doc_id", "digest", "n_shingles"),
            self._components(),
            "doc_id",
        )
        joined_df = salted_join(
            self._digests,
            text_components.withColumnRenamed("doc_id", "representative"),
            "digest",
            "doc_id",
        )
        id_cols = [
            when(col("n_shingles") > 0, col(name)).otherwise(col("doc_id")).alias(name)
            for name in ("component_id", "representative")
        ]
        return joined_df.select("doc_id", "n_shingles", *id_cols)

    def links(self) -> DataFrame:
        """Return all similar pairs of representatives as ``left_id`` < ``right_id``, with their ``similarity``.

        Exact duplicates are not expanded, but the output is still quadratic in the size of a near-duplicate cluster.
        """
        tiles = into_tiles(self._in_blocks(), col("blocks"), col("blocks"))
        return self._verify(
            tiles,
            _find_similar_pairs,
            "left_id bigint, right_id bigint, similarity double",
        ).distinct()

    def _in_blocks(self) -> DataFrame:
        """Assign each neighbourhood member to a ``block`` and initialise it as a singleton component."""
        members = salted_join(
            self._members, self._divided, "pivot", "doc_id", "left"
        ).fillna({"blocks": 1})
        return members.withColumns(
            {"block": _assign_block(col("blocks")), "component_id": col("doc_id")}
        )

    def _components(self) -> DataFrame:
        """Compute connected components within blocks, then merge them across blocks.

        Cross-block comparisons are only needed for texts outside their neighbourhood's largest component.
        """
        diagonal_tiles = self._in_blocks().withColumns(
            dict.fromkeys(TILE_KEYS, col("block"))
        )
        components = connected_components(
            self._verify(diagonal_tiles, _merge_components, _MERGES_SCHEMA)
        )
        if self._divided.isEmpty():
            return components

        members = with_component(self._members, components, "doc_id")
        component_weights = members.groupBy("pivot", "component_id").agg(
            F.sum("weight").alias("weight")
        )
        max_weight = F.max("weight")
        remaining_weight = F.sum("weight") - F.max("weight")
        main_components = (
            component_weights.join(self._divided, "pivot", "left_semi")
            .groupBy("pivot")
            .agg(
                max_by("component_id", "weight").alias("main"),
                self._blocks_for(max_weight).alias("main_blocks"),
                self._blocks_for(remaining_weight).alias("open_blocks"),
            )
        )
        open_blocks = col("open_blocks")
        main_blocks = col("main_blocks")
        main_components = stage(main_components.where(open_blocks > 0), "main-groups")
        if main_components.isEmpty():
            return components

        is_outside_main = col("component_id") != col("main")
        block = when(is_outside_main, _assign_block(open_blocks)).otherwise(
            open_blocks + _assign_block(main_blocks)
        )
        block_members = salted_join(
            members, main_components, "pivot", "doc_id"
        ).withColumn("block", block)
        tiles = into_tiles(block_members, open_blocks + main_blocks, open_blocks)
        return connected_components(
            components.union(self._verify(tiles, _merge_components, _MERGES_SCHEMA))
        )

    def _verify(
        self,
        tiles: DataFrame,
        compare: Callable[[pa.Table, int], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``compare`` to every tile, batching the first tiles of different neighbourhoods together."""
        percent = self._settings.percent
        parallelism = tiles.sparkSession.sparkContext.defaultParallelism
        n_blocks = self._members.agg(self._blocks_for(F.sum("weight"))).first()[0] or 0
        first_tile_bucket = pmod(
            xxhash64("pivot"), lit(max(parallelism, n_blocks // _BLOCKS_PER_BUNDLE))
        )
        bundle = (
            when(col(TILE_KEYS[1]) == 0, first_tile_bucket)
            .otherwise(xxhash64("pivot", *TILE_KEYS))
            .alias("bundle")
        )

        def compare_tiles(batch: pa.Table) -> pa.Table:
            batch = batch.sort_by(
                [(name, "ascending") for name in ("pivot", *TILE_KEYS)]
            )
            key_changed = np.diff(
                [batch[name].to_numpy() for name in ("pivot", *TILE_KEYS)]
            ).any(axis=0)
            boundaries = [0, *np.flatnonzero(key_changed) + 1, len(batch)]
            return pa.concat_tables(
                [
                    compare(batch[start:end], percent)
                    for start, end in pairwise(boundaries)
                ]
            ).combine_chunks()

        bundled_df = tiles.select(
            bundle,
            "pivot",
            *TILE_KEYS,
            "block",
            "doc_id",
            "component_id",
            "n_shingles",
            "shared",
        )
        return bundled_df.groupBy("bundle").applyInArrow(compare_tiles, schema)

    def _blocks_for(self, weight: Column) -> Column:
        return ceil(weight / self._settings.block_texts)


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row with the smallest id in each :class:`JaccardJoin` group.

    Ties on id are broken by text, then by the remaining scalar columns. Texts with no words keep one row per
    id, and rows with a null id are dropped. Empty input produces empty output.
    """
    retained_ids = (
        JaccardJoin(docs, settings)
        .groups()
        .where(col("doc_id") == col("component_id"))
        .select("doc_id")
    )
    temp_col = make_unique_column_name(docs, "_repeat")
    dedup_window = Window.partitionBy("doc_id").orderBy(
        "text", *scalar_columns(docs.drop("doc_id", "text"))
    )
    ranked_df = docs.withColumn(temp_col, row_number().over(dedup_window))
    deduped_df = ranked_df.where(col(temp_col) == 1).drop(temp_col)
    return deduped_df.join(
        retained_ids.toDF(temp_col), col("doc_id") == col(temp_col), "left_semi"
    )


def _with_pivots(index: DataFrame) -> DataFrame:
    """Return texts that share a signature with another text, with the ``pivots`` of their posting lists.

    Posting lists are aggregated, never materialised. Each list's pivot is sent once to every index block that
    contains one of its texts.
    """
    indexed_df = index.where(F.size("signatures") > 0)
    signature_stats = (
        indexed_df.withColumn("signature", explode("signatures"))
        .groupBy("signature")
        .agg(
            F.min(struct("n_unshared", "doc_id"))["doc_id"].alias("pivot"),
            count("*").alias("texts"),
            collect_set("block").alias("blocks"),
        )
    )
    pivot_lookup = signature_stats.where(col("texts") > 1).select(
        explode("blocks").alias("block"), "signature", "pivot"
    )
    cogrouped = (
        indexed_df.drop("digest", "n_unshared")
        .groupBy("block")
        .cogroup(pivot_lookup.groupBy("block"))
    )
    return cogrouped.applyInArrow(
        _look_up_pivots,
        "doc_id bigint, n_shingles bigint, shared binary, pivots array<bigint>",
    )


def _look_up_pivots(texts: pa.Table, answers: pa.Table) -> pa.Table:
    offsets, signatures = from_list_array(texts["signatures"])
    pivots = answers["pivot"].take(
        pc.index_in(signatures, answers["signature"].combine_chunks())
    )
    pairs = pa.table(
        {"text": offsets_to_row_indices(offsets), "pivot": pivots}
    ).drop_null()
    pairs = (
        pairs.group_by(["text", "pivot"], use_threads=False)
        .aggregate([])
        .sort_by("text")
    )
    pivot_counts = np.bincount(pairs["text"].to_numpy(), minlength=len(texts))
    pivot_lists = to_list_array(
        lengths_to_offsets(pivot_counts), pairs["pivot"].to_numpy()
    )
    return (
        texts.select(["doc_id", "n_shingles", "shared"])
        .append_column("pivots", pivot_lists)
        .filter(pivot_counts > 0)
    )


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("pivot", "doc_id"), n_blocks)


def _find_similar_texts(
    tile: pa.Table, labels: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (row index, indices of later matching rows, similarities), skipping pairs with equal ``labels``."""
    offsets, shingles = from_blobs(tile["shared"], np.int64)
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    shingle_sets = to_list_array(offsets, codes)
    in_current_row = np.zeros(len(codes), bool)
    sizes = tile["n_shingles"].to_numpy()
    blocks = tile["block"].to_numpy()
    on_diagonal = tile[TILE_KEYS[0]][0] == tile[TILE_KEYS[1]][0]
    for row_idx, size in enumerate(sizes[:-1]):
        is_candidate = (labels != labels[row_idx]) & (
            100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size)
        )
        candidates = (
            row_idx
            + 1
            + np.flatnonzero(
                (is_candidate & (on_diagonal | (blocks != blocks[row_idx])))[
                    row_idx + 1 :
                ]
            )
        )
        if not len(candidates):
            continue
        row_codes, (candidate_offsets, candidate_codes) = codes[
            offsets[row_idx] : offsets[row_idx + 1]
        ], from_list_array(shingle_sets.take(candidates))
        in_current_row[row_codes] = True
        intersection = np.add.reduceat(
            in_current_row[candidate_codes], candidate_offsets[:-1], dtype=np.int64
        )
        in_current_row[row_codes] = False
        union = size + sizes[candidates] - intersection
        if (is_match := 100 * intersection >= percent * union).any():
            yield row_idx, candidates[is_match], (intersection / union)[is_match]


def _merge_components(tile: pa.Table, percent: int) -> pa.Table:
    old_labels = tile["component_id"].to_numpy()
    new_labels = old_labels.copy()
    for row_idx, matches, _ in _find_similar_texts(tile, new_labels, percent):
        labels_to_merge = np.append(new_labels[matches], new_labels[row_idx])
        new_labels[np.isin(new_labels, labels_to_merge)] = labels_to_merge.min()
    return pa.table({"old": old_labels, "new": new_labels}).filter(
        old_labels != new_labels
    )


def _find_similar_pairs(tile: pa.Table, percent: int) -> pa.Table:
    ids = tile["doc_id"].to_numpy()
    pairs = [(ids[:0], ids[:0], np.zeros(0))]
    for row_idx, matches, similarity in _find_similar_texts(tile, ids, percent):
        pairs.append(
            (
                np.minimum(ids[matches], ids[row_idx]),
                np.maximum(ids[matches], ids[row_idx]),
                similarity,
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*pairs)],
        ["left_id", "right_id", "similarity"],
    )
