"""Test near-duplicate embedding detection against a brute-force reference."""

import math

import numpy as np
import pytest

from barflow.llm import embedding_dedup, queries
from barflow.llm.embedding_dedup import group_similar_embeddings
from barflow.llm.skew import into_tiles
from barflow.llm.vector_cells import CellSettings
from barflow.operators.frames import create_local_df
from tests.llm.corpus import (
    collect_sorted_rows,
    find_connected_components,
    with_clashing_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def collect_embedding_groups(
    spark, vectors: np.ndarray, settings: CellSettings
) -> list[dict]:
    return collect_sorted_rows(
        group_similar_embeddings(
            create_local_df(spark, enumerate(vectors.tolist()), SCHEMA), settings
        ),
        "vec_id",
    )


def test_skewed_cluster_split_into_blocks_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(300, 16))
    vectors = np.vstack(
        [
            centroids,
            centroids[0] + rng.normal(0, 0.2, (200, 16)),
            centroids[[1] * 30],
            centroids[:40] * 3,
        ]
    )
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    rows = collect_embedding_groups(
        spark, vectors, CellSettings(cell_rows=1, max_cells=7, block_rows=90)
    )
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert [row["n_links"] for row in rows] == adjacency.sum(axis=1).tolist()
    assert [(row["component_id"], row["kept"]) for row in rows] == [
        (root, i == root) for i, root in roots.items()
    ]


def test_large_near_duplicate_cluster_keeps_all_links_at_linear_cost(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(2_000, 64))
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors[0] + rng.normal(0, 0.05, (1_000, 64)),
            base_vectors[0] + rng.normal(0, 0.3, (9, 64)),
        ]
    )
    captured_tiles = []
    monkeypatch.setattr(
        embedding_dedup,
        "into_tiles",
        lambda *args: captured_tiles.append(into_tiles(*args)) or captured_tiles[0],
    )
    rows = collect_embedding_groups(
        spark, vectors, CellSettings(cell_rows=8, block_rows=64)
    )
    assert [row["n_links"] for row in rows] == (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95).sum(axis=1) - 1
    ).tolist()
    assert captured_tiles[0].where("first >= 2000").count() < 3 * 4 * 1_000


@pytest.mark.parametrize("region_rows", [4_000, 250])
def test_high_recall_just_above_threshold_and_no_links_below(spark, region_rows):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(2_000, 64)))
    noise = rng.normal(size=(2_000, 64))
    orthogonal = l2_normalize(
        noise - (noise * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    cosines = np.where(np.arange(2_000) < 1_500, 0.9501, 0.9499)[:, None]
    vectors = np.vstack(
        [base_vectors, cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    settings = CellSettings(cell_rows=16, region_rows=region_rows, sample_rows=1_000)
    link_counts = [
        row["n_links"] for row in collect_embedding_groups(spark, vectors, settings)
    ]
    assert np.mean(link_counts[:1_500]) > 0.97 and not any(link_counts[1_500:2_000])


@pytest.mark.parametrize(
    "layout", [{}, {"region_rows": 500, "block_values": 16_000}], ids=["whole", "cut"]
)
def test_diffuse_cluster_spanning_many_cells_keeps_all_links(spark, layout):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.normal(size=(1_000, 64)))
    vectors = np.vstack(
        [base_vectors, base_vectors[0] + rng.normal(0, 0.0365, (3_000, 64))]
    )
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    rows = collect_embedding_groups(spark, vectors, CellSettings(cell_rows=8, **layout))
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert [row["n_links"] for row in rows] == adjacency.sum(axis=1).tolist()
    assert [row["component_id"] for row in rows] == list(roots.values())


def test_near_duplicates_are_replicated_only_to_blocks_with_nearby_vectors(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    base_vectors = rng.normal(size=(2_000, 64))
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors[0] + rng.normal(0, 0.3, (1, 64)),
            base_vectors[0] + rng.normal(0, 0.05, (1_000, 64)),
        ]
    )
    captured_tiles = []
    original_needed_tiles = embedding_dedup._needed_tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_needed_tiles",
        lambda *args: captured_tiles.append(original_needed_tiles(*args))
        or captured_tiles[0],
    )
    rows = collect_embedding_groups(
        spark, vectors, CellSettings(cell_rows=8, block_rows=64, block_values=10_000)
    )
    assert [row["n_links"] for row in rows] == (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95).sum(axis=1) - 1
    ).tolist()
    # Only one of the 20 blocks has a vector that is close to the near duplicates without being one of them.
    assert captured_tiles[0].where("first > 2000").count() <= 1_000


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_embedding_rows = [
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (21, [1e300, 2e300]),
        (22, [1.0, 2.0, 0.0]),
        (None, [1.0, 2.0]),
    ]
    vectors_df = with_clashing_columns(
        create_local_df(
            spark, [*enumerate(invalid_embeddings), *valid_embedding_rows], SCHEMA
        )
    )
    assert [
        tuple(row.values())
        for row in collect_sorted_rows(group_similar_embeddings(vectors_df), "vec_id")
    ] == [
        *[(i, 0, i, True) for i in range(12)],
        (20, 2, 20, True),
        *[(21, 2, 20, False)] * 2,
        (22, 0, 22, True),
    ]


def test_embedding_duplicates_query_matches_brute_force(spark, small_dir):
    input_rows = collect_sorted_rows(
        spark.read.parquet(f"{small_dir}/embeddings.parquet"), "vec_id"
    )
    vectors = l2_normalize(np.array([row["embedding"] for row in input_rows]))
    link_counts = [
        row["n_links"]
        for row in collect_sorted_rows(
            queries.embedding_duplicates(spark, small_dir), "vec_id"
        )
    ]
    assert link_counts == ((vectors @ vectors.T >= 0.95).sum(axis=1) - 1).tolist()
