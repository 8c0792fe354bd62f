"""Two-level spherical k-means clustering, where the number of cells scales with the table size.

A large table has too many centroids to fit on one node or to broadcast, so vectors are first partitioned into
regions using a bounded number of coarse centroids. One task then fits the cells of each region, and those
centroids are sent only to the tasks that process that region. A small table has a single region.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from barflow.llm.batches import offsets_to_row_indices, from_list_array
from barflow.models.shards import ship_module_to_executors
from barflow.operators.frames import explode_range
from barflow.workspace import stage

ship_module_to_executors(__name__)

_SCORES_PER_BATCH = 1 << 22
_SAMPLED_PER_REGION = 256
_SLICE_ROWS = 16_384


@dataclass(frozen=True)
class CellSettings:
    """Settings for matching vectors with cosine similarity of at least ``threshold``. The rest only tune performance.

    There is one region per ``region_rows`` distinct vectors, and one cell per ``cell_rows`` within a region. Each fit
    produces at most ``max_cells`` centroids from a sample of up to about ``sample_rows``. Each task compares two
    blocks of about ``block_values`` values, in batches of about ``block_rows`` vectors per block.
    """

    threshold: float = 0.95
    cell_rows: int = 256
    region_rows: int = 524_288
    max_cells: int = 8192
    sample_rows: int = 65_536
    iterations: int = 8
    block_rows: int = 2048
    block_values: int = 1 << 22
    seed: int = 42


def with_cells(vectors: DataFrame, key: str, settings: CellSettings) -> DataFrame:
    """Add the nearest ``cell`` within each ``embedding``'s nearest region, and the ``cosine`` to that centroid.

    ``vectors`` should be materialised and have one row per ``key``. Vectors that differ from the most common
    dimension are truncated or zero-padded for cell assignment, and get a null cosine.
    """
    region_centroids = _fit_regions(vectors, key, settings)
    dim = region_centroids.shape[1]

    def assign_regions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for embeddings in batches:
            yield pa.array(
                _find_nearest_centroids(
                    to_unit_vectors(embeddings, dim), region_centroids
                )[0]
            )

    with_region = stage(
        vectors.withColumn("region", arrow_udf(assign_regions, "bigint")("embedding")),
        "regions",
    )
    # At most max_cells rows, so this is safe to broadcast.
    region_sizes = with_region.groupBy("region").agg(
        count("*").alias("residents"), ceil(count("*") / _SLICE_ROWS).alias("slices")
    )
    with_sizes = with_region.select(key, "embedding", "region").join(
        broadcast(region_sizes), "region"
    )
    assignments = _assign_cells_within_regions(
        with_sizes.withColumn("draw", xxhash64(lit(settings.seed), key)),
        key,
        dim,
        settings,
    )
    return vectors.join(assignments, key).withColumn(
        "cosine", when(size("embedding") == dim, col("cosine"))
    )


def spherical_kmeans(points: np.ndarray, k: int, settings: CellSettings) -> np.ndarray:
    """Fit up to ``k`` unit-length centroids to unit-length ``points``. An empty cluster keeps its last centroid.

    Initial centroids are deduplicated at the similarity threshold to avoid splitting a large near-duplicate group.
    """
    seeds = points[
        np.random.default_rng(settings.seed).permutation(len(points))[
            : min(k, settings.max_cells)
        ]
    ]
    centroids = seeds[
        [
            not (seeds[:i] @ point >= settings.threshold).any()
            for i, point in enumerate(seeds)
        ]
    ]
    for _ in range(settings.iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(points, centroids)[0], points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``dim``, scaling each by a power of two so that squaring cannot overflow."""
    offsets, values = from_list_array(vectors)
    if (np.diff(offsets) == dim).all():
        points = values.reshape(-1, dim).astype(np.float64)
    else:
        points = np.zeros((len(vectors), dim))
        rows = offsets_to_row_indices(offsets)
        columns = np.arange(len(values)) - offsets[rows]
        points[rows[columns < dim], columns[columns < dim]] = values[columns < dim]
    return np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``dim`` and L2-normalise them as float32."""
    points = as_matrix(vectors, dim).astype(np.float32)
    return points / np.maximum(
        np.linalg.norm(points, axis=1, keepdims=True), np.finfo(np.float32).tiny
    )


def _fit_regions(vectors: DataFrame, key: str, settings: CellSettings) -> np.ndarray:
    if not (row_count := vectors.count()):
        return np.ones((1, 1), np.float32)
    region_count = math.ceil(row_count / settings.region_rows)
    sample_size = min(settings.sample_rows, region_count * _SAMPLED_PER_REGION)
    sample_hash = pmod(xxhash64(lit(settings.seed), key), lit(row_count))
    sample = (
        vectors.where(sample_hash < sample_size + 32)
        .orderBy(sample_hash, key)
        .limit(sample_size)
    )
    embeddings = sample.select("embedding").toArrow()["embedding"]
    most_common_dim = np.bincount(np.diff(from_list_array(embeddings)[0])).argmax()
    return spherical_kmeans(
        to_unit_vectors(embeddings, most_common_dim), region_count, settings
    )


def _assign_cells_within_regions(
    vectors: DataFrame, key: str, dim: int, settings: CellSettings
) -> DataFrame:
    """Fit cell centroids per region, then assign each vector to its nearest cell, one region slice per task."""

    def fit_centroids(sample: pa.Table) -> pa.Table:
        cell_count = math.ceil(sample["residents"][0].as_py() / settings.cell_rows)
        centroids = spherical_kmeans(
            to_unit_vectors(sample.sort_by("draw")["embedding"], dim),
            cell_count,
            settings,
        )
        return sample.select(["region", "slices"])[:1].append_column(
            "centroids", pa.array([centroids.tobytes()])
        )

    def assign_cells(vector_slice: pa.Table, region: pa.Table) -> pa.Table:
        centroids = np.frombuffer(region["centroids"][0].as_py(), np.float32).reshape(
            -1, dim
        )
        cell_indices, cosines = _find_nearest_centroids(
            to_unit_vectors(vector_slice["embedding"], dim), centroids
        )
        cell_offset = region["region"][0].as_py() * settings.max_cells
        return pa.table(
            {
                key: vector_slice[key],
                "cell": cell_offset + cell_indices,
                "cosine": cosines,
            }
        )

    sample = vectors.where(pmod("draw", "residents") < settings.sample_rows + 32)
    fitted = sample.groupBy("region").applyInArrow(
        fit_centroids, "region bigint, slices bigint, centroids binary"
    )
    replicated_centroids = stage(fitted, "centroids").withColumn(
        "slice", explode_range(0, col("slices") - 1)
    )
    sliced = vectors.select(
        key, "embedding", "region", pmod("draw", "slices").alias("slice")
    )
    cogrouped = sliced.groupBy("region", "slice").cogroup(
        replicated_centroids.groupBy("region", "slice")
    )
    return cogrouped.applyInArrow(
        assign_cells, f"{vectors.select(key).schema.toDDL()}, cell bigint, cosine float"
    )


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and cosine similarity of each point's nearest centroid."""
    indices, cosines = [], []
    for batch in np.array_split(
        points, 1 + len(points) * len(centroids) // _SCORES_PER_BATCH
    ):
        scores = batch @ centroids.T
        indices.append(scores.argmax(axis=1))
        cosines.append(scores.max(axis=1))
    return np.concatenate(indices), np.concatenate(cosines)
