"""Near-duplicate detection for embeddings using spherical k-means cells and blockwise cosine similarity.

Exact duplicates are collapsed first. Each distinct vector is assigned to one cell, and cells are split into
bounding balls, each with a centre and an angular radius. By the triangle inequality, any vector that matches a
member of a ball lies within that radius plus the threshold angle of its centre. Each ball is compared with all
vectors within this bound, so no match is missed. Pruning depends on how well the vectors cluster; uniformly
distributed vectors require an all-pairs comparison.

Balls are distributed across blocks, and each task compares a pair of blocks (a tile). It returns match counts and
a spanning forest instead of pairs, so its output is linear in its input however many vectors match.

The vectors within half the threshold angle of a centroid form its core. They are guaranteed to match each other,
so they are counted without being compared, and a large cluster of near-identical vectors takes linear time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    forall,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from barflow.llm.batches import find_run_starts
from barflow.llm.components import connected_components, with_component
from barflow.llm.skew import TILE_KEYS, into_tiles, salted_join
from barflow.llm.vector_cells import (
    CellSettings,
    as_matrix,
    to_unit_vectors,
    with_cells,
)
from barflow.models.shards import ship_module_to_executors
from barflow.operators.frames import explode_range
from barflow.workspace import stage

ship_module_to_executors(__name__)

# Cosine similarities to centroids use single precision. This margin is well above their rounding error.
_CORE_MARGIN = 1e-3
_NO_CORE = -1
_BALL_KEYS = ["cell", "core", "width", "piece"]


def group_similar_embeddings(
    vectors: DataFrame, settings: CellSettings = CellSettings()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors`` (``vec_id``, ``embedding``).

    Two vectors match if their cosine similarity, computed in double precision, is at or above the threshold. The
    smallest id in each component is kept. Vectors that are null, empty, all zero, or contain a null or non-finite
    value match nothing, and vectors of different dimensions never match each other. Rows with a null id are
    dropped. A duplicate row counts as another copy and is repeated in the result. Other columns are ignored.
    """
    vector = col("embedding")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    # Use two independent hashes as the join key instead of the full vector, to keep the joined rows small.
    digest = when(
        is_valid,
        struct(xxhash64(vector).alias("a"), xxhash64(size(vector), vector).alias("b")),
    )
    hashed_df = vectors.where(col("vec_id").isNotNull()).select(
        col("vec_id").cast("bigint"), vector, digest.alias("digest")
    )
    by_vector = hashed_df.where(col("digest").isNotNull()).groupBy(
        "digest", "embedding"
    )
    distinct_df = stage(
        by_vector.agg(F.min("vec_id").alias("first"), count("*").alias("copies")),
        "vectors",
    )

    in_core = (
        col("cosine") >= math.cos(math.acos(settings.threshold) / 2) + _CORE_MARGIN
    )
    core = when(in_core, col("cell")).otherwise(_NO_CORE)
    assigned = with_cells(distinct_df, "digest", settings).withColumns(
        {"core": core, "width": size("embedding")}
    )
    assigned = stage(assigned.drop("digest", "cosine"), "cells")
    matches_df = stage(
        _compare_candidate_blocks(assigned, settings).union(
            _count_links_within_cores(assigned)
        ),
        "vector-links",
    )
    match_counts = matches_df.groupBy("first").agg(F.sum("partners").alias("partners"))
    stats_df = with_component(
        distinct_df, connected_components(matches_df.select("first", "root")), "first"
    )
    n_links = col("copies") - 1 + coalesce("partners", lit(0))
    stats_df = stats_df.join(match_counts, "first", "left").select(
        "digest", n_links.alias("n_links"), "component_id"
    )

    component_id = coalesce("component_id", "vec_id")
    return salted_join(
        stage(hashed_df.drop("embedding"), "vector-digests"),
        stats_df,
        "digest",
        "vec_id",
        "left",
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _count_links_within_cores(assigned: DataFrame) -> DataFrame:
    members = assigned.where(col("core") != _NO_CORE).select("core", "first", "copies")
    core_stats = members.groupBy("core").agg(
        F.sum("copies").alias("rows"), F.min("first").alias("root")
    )
    match_count = (col("rows") - col("copies")).alias("partners")
    return salted_join(members, core_stats, "core", "first").select(
        "first", match_count, "root"
    )


def _compare_candidate_blocks(assigned: DataFrame, settings: CellSettings) -> DataFrame:
    tiles = _needed_tiles(assigned, settings).groupBy("width", *TILE_KEYS)
    return tiles.applyInArrow(
        lambda tile: _compare_tile(tile, settings),
        "first bigint, partners bigint, root bigint",
    )


def _needed_tiles(assigned: DataFrame, settings: CellSettings) -> DataFrame:
    """Replicate each ``ball`` to the tiles that pair its block with a block containing a candidate match."""
    piece_counts = assigned.groupBy("cell").agg(
        ceil(count("*") / settings.block_rows).alias("pieces")
    )
    num_blocks = lit(_compute_num_blocks(assigned, settings))
    blocked_df = salted_join(assigned, piece_counts, "cell", "first").withColumn(
        "piece", pmod(xxhash64("first"), "pieces")
    )
    blocked_df = blocked_df.withColumn(
        "block", pmod(col("cell") + col("piece"), num_blocks)
    )
    tiles = into_tiles(
        blocked_df.join(
            _find_candidate_blocks(blocked_df, num_blocks, settings), _BALL_KEYS
        ),
        num_blocks,
        num_blocks,
    )
    candidate_tiles = tiles.where(
        array_contains("near", sum(map(col, TILE_KEYS)) - col("block"))
    )
    return candidate_tiles.select(
        "first", "copies", "embedding", "width", "core", "ball", "block", *TILE_KEYS
    )


def _compute_num_blocks(vectors: DataFrame, settings: CellSettings) -> int:
    return math.ceil(
        (vectors.agg(F.sum("width")).first()[0] or 1) / settings.block_values
    )


def _find_candidate_blocks(
    blocked_df: DataFrame, blocks: Column, settings: CellSettings
) -> DataFrame:
    """Identify each ``ball`` by its smallest vector id, and collect the blocks with candidate matches in ``near``."""

    def summarise_ball(members: pa.Table) -> pa.Table:
        centre, min_cosine = _compute_bounding_ball(
            to_unit_vectors(members["embedding"], members["width"][0].as_py()),
            settings.threshold,
        )
        summary = {
            "ball": [members["first"].to_numpy().min()],
            "centre": [centre.tobytes()],
            "reach": [min_cosine],
        }
        return pa.table({name: members[name][:1] for name in _BALL_KEYS} | summary)

    def filter_candidate_balls(block: pa.Table, balls: pa.Table) -> pa.Table:
        has_candidates = np.zeros(len(balls), bool)
        if len(block):
            unit_vectors = to_unit_vectors(
                block["embedding"], block["width"][0].as_py()
            )
            cores = block["core"].to_numpy()
            for i, ball in enumerate(
                balls.select(["centre", "reach", "core"]).to_pylist()
            ):
                centre = np.frombuffer(ball["centre"], np.float32)
                has_candidates[i] = _compute_candidate_mask(
                    unit_vectors, cores, centre, ball["reach"], ball["core"]
                ).any()
        return balls.select([*_BALL_KEYS, "ball", "block"]).filter(has_candidates)

    schema = "cell bigint, core bigint, width int, piece bigint, ball bigint"
    balls_df = stage(
        blocked_df.groupBy(*_BALL_KEYS).applyInArrow(
            summarise_ball, f"{schema}, centre binary, reach double"
        ),
        "balls",
    )
    # The centres may not fit in one task, so compare each block with one slice of them at a time.
    num_slices = lit(_compute_num_blocks(balls_df, settings)).cast("bigint")
    keys = ("width", "block", "slice")
    vectors_df = blocked_df.select(
        "embedding",
        "core",
        "width",
        "block",
        explode_range(0, num_slices - 1).alias("slice"),
    )
    balls_df = balls_df.withColumn("slice", pmod(xxhash64("ball"), num_slices))
    balls_df = balls_df.withColumn("block", explode_range(0, blocks.cast("bigint") - 1))
    candidates_df = (
        vectors_df.groupBy(*keys)
        .cogroup(balls_df.groupBy(*keys))
        .applyInArrow(filter_candidate_balls, f"{schema}, block bigint")
    )
    return stage(
        candidates_df.groupBy(*_BALL_KEYS, "ball").agg(
            collect_list("block").alias("near")
        ),
        "near-blocks",
    )


def _compare_tile(tile: pa.Table, settings: CellSettings) -> pa.Table:
    """Return the number of matching rows and the smallest connected id for each vector with a match in this tile."""
    tile = tile.sort_by("first")
    width, left_block, right_block = (
        tile[name][0].as_py() for name in ("width", *TILE_KEYS)
    )
    ids, copies, cores, balls, blocks = (
        tile[name].to_numpy() for name in ("first", "copies", "core", "ball", "block")
    )
    embeddings = as_matrix(tile["embedding"], width)
    norms = np.linalg.norm(embeddings, axis=1)
    unit_vectors = (embeddings / norms[:, None]).astype(np.float32)
    match_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))

    def record_matches(left: np.ndarray, right: np.ndarray) -> None:
        # Use single precision only as a prefilter, then verify the remaining pairs in double precision.
        is_candidate = unit_vectors[left] @ unit_vectors[
            right
        ].T >= settings.threshold - _cosine_error_bound(width)
        left = left[is_candidate.any(axis=1)]
        right = right[is_candidate.any(axis=0)]
        is_match = (
            embeddings[left] @ embeddings[right].T / np.outer(norms[left], norms[right])
            >= settings.threshold
        )
        is_match &= (balls[left, None] != balls[right]) | (left[:, None] < right)
        match_counts[left] += np.einsum("ij,j->i", is_match, copies[right])
        match_counts[right] += np.einsum("ij,i->j", is_match, copies[left])
        rows, columns = np.nonzero(is_match & (roots[left, None] != roots[right]))
        _union_components(roots, np.stack([left[rows], right[columns]]))

    by_ball = np.argsort(balls, kind="stable")
    left_indices = by_ball[blocks[by_ball] == left_block]
    right_indices = by_ball[blocks[by_ball] == right_block]
    right_vectors = unit_vectors[right_indices]
    right_cores = cores[right_indices]
    starts = find_run_starts(balls[left_indices])
    for start, members in zip(starts, np.split(left_indices, starts[1:])):
        # When comparing a block with itself, skip earlier balls: they have already been compared with this one.
        remaining = slice(start if left_block == right_block else 0, None)
        centre, min_cosine = _compute_bounding_ball(
            unit_vectors[members], settings.threshold
        )
        candidates = right_indices[remaining][
            _compute_candidate_mask(
                right_vectors[remaining],
                right_cores[remaining],
                centre,
                min_cosine,
                cores[members[0]],
            )
        ]
        for offset in range(0, len(candidates), settings.block_rows):
            record_matches(members, candidates[offset : offset + settings.block_rows])
    return pa.table(
        {"first": ids, "partners": match_counts, "root": ids[roots]}
    ).filter(match_counts > 0)


def _compute_bounding_ball(
    unit_vectors: np.ndarray, threshold: float
) -> tuple[np.ndarray, float]:
    """Return the ball's centre and ``reach``, the minimum cosine similarity to the centre for any possible match."""
    total = unit_vectors.sum(axis=0, dtype=np.float64)
    centre = (
        (total / np.linalg.norm(total)).astype(np.float32)
        if total.any()
        else unit_vectors[0]
    )
    error_bound = _cosine_error_bound(len(centre))
    radius = math.acos(max(float((unit_vectors @ centre).min()) - error_bound, -1))
    return centre, math.cos(min(radius + math.acos(threshold), math.pi)) - error_bound


def _compute_candidate_mask(
    unit_vectors: np.ndarray,
    cores: np.ndarray,
    centre: np.ndarray,
    reach: float,
    core: int,
) -> np.ndarray:
    """Return a mask of the vectors to compare with a ball. Pairs within the same core are counted separately."""
    return (unit_vectors @ centre >= reach) & ((cores != core) | (core == _NO_CORE))


def _cosine_error_bound(width: int) -> float:
    """Return an upper bound on the rounding error of single-precision cosine similarity in ``width`` dimensions."""
    return 2 * (width + 4) * float(np.finfo(np.float32).eps)


def _union_components(roots: np.ndarray, edges: np.ndarray) -> None:
    """Union the components connected by ``edges``, updating ``roots`` in place to each component's smallest member."""
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
