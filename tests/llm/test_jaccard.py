"""Test the Jaccard similarity join and connected components against brute-force references."""

import itertools
import random
from dataclasses import replace

import numpy as np
import pytest

from barflow.llm import components, queries, queries_sql
from barflow.llm.components import connected_components
from barflow.llm.jaccard import JaccardJoin, drop_near_duplicates
from barflow.llm.shingle_index import JoinSettings, compute_prefix_signatures
from barflow.operators.frames import create_local_df
from tests.llm.corpus import (
    documents,
    create_edge_case_documents,
    generate_random_text,
    collect_sorted_rows,
    find_connected_components,
)
from tests.support import assert_same_rows, run_sql

# Low limits, so that a few dozen texts exercise pair and triple signatures, multiple blocks and tiling.
SMALL_JOIN_SETTINGS = JoinSettings(
    singles_up_to=3, pairs_up_to=12, block_bytes=4_000, block_texts=5
)


def shingles(text: str) -> set:
    words = text.encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def generate_near_duplicate_texts() -> list[str]:
    """Generate near duplicates around the threshold, a transitive chain, exact duplicates and shared boilerplate."""
    rng, texts = random.Random(0), []
    for seed, (length, group_size) in enumerate(
        [(12, 6), (45, 30), (70, 25), (300, 6)]
    ):
        for _ in range(group_size):
            words = generate_random_text(length, seed).split()
            for position in rng.sample(range(length), rng.randint(0, 1 + length // 45)):
                words[position] = rng.choice(["other", "else"])
            texts.append(" ".join(words))
    chain_words = generate_random_text(200, 7).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 100, 7)]
    texts += [generate_random_text(30, 8)] * 70 + [
        f"{generate_random_text(55, 9)} {generate_random_text(15, 100 + i)}"
        for i in range(20)
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "One  two",
        "one\ttwo",
        "one two three",
        "École",
        "école",
    ]
    rng.shuffle(texts)
    return texts


def test_groups_and_links_match_brute_force(spark):
    texts = generate_near_duplicate_texts()
    sets = list(map(shingles, texts))
    similarity = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in itertools.combinations(range(len(sets)), 2)
    }
    edges = [pair for pair, score in similarity.items() if score >= 0.75]
    assert 0.75 in similarity.values() and any(
        0.7 < score < 0.75 for score in similarity.values()
    )

    join = JaccardJoin(documents(spark, texts), SMALL_JOIN_SETTINGS)
    rows = collect_sorted_rows(join.groups())
    assert [row["component_id"] for row in rows] == list(
        find_connected_components(range(len(texts)), edges).values()
    )
    assert [row["n_shingles"] for row in rows] == list(map(len, sets))
    assert [row["representative"] for row in rows] == list(map(texts.index, texts))
    expected_links = {
        pair: similarity[pair]
        for pair in edges
        if all(texts.index(texts[i]) == i for i in pair)
    }
    assert {
        (left, right): score for left, right, score in join.links().collect()
    } == expected_links


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_similar_sets_always_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    settings = replace(SMALL_JOIN_SETTINGS, percent=percent)
    for _ in range(1_500):
        union_size = int(rng.integers(1, rng.choice([12, 70, 600])))
        hashes = rng.integers(0, 2**64, union_size, np.uint64)
        frequencies = np.sort(rng.integers(rng.choice([2, 5, 20]), 25, union_size))
        # Worst case: the minimum overlap that meets the threshold, consisting of the most frequent shingles.
        membership = np.where(
            np.arange(union_size) >= union_size + (-percent * union_size // 100),
            2,
            rng.random(union_size) < rng.random(),
        )
        signatures = [
            compute_prefix_signatures(
                hashes[mask], frequencies[mask], int(mask.sum()), settings
            )
            for mask in (membership != 0, membership != 1)
        ]
        assert len(np.intersect1d(*signatures))


def test_combination_signature_count_is_linear():
    hashes = np.random.default_rng(0).integers(0, 2**64, 30_000, np.uint64)
    signatures = compute_prefix_signatures(
        hashes, np.full(30_000, 10**6), 30_000, JoinSettings()
    )
    assert not np.isin(signatures, hashes).any() and len(signatures) < 6 * 30_000


def test_handles_edge_case_rows(spark):
    rows = collect_sorted_rows(JaccardJoin(create_edge_case_documents(spark)).groups())
    assert [
        (row["doc_id"], row["n_shingles"], row["component_id"]) for row in rows
    ] == [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 59_996, 4),
        (5, 76, 5),
        (5, 76, 5),
    ]


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, small_dir)
    assert_same_rows(queries.near_duplicate_groups(spark, small_dir), expected)


@pytest.mark.parametrize("task_edges", [0, 1_000], ids=["star_steps", "one_task"])
def test_connected_components_of_path_and_star_graphs(spark, monkeypatch, task_edges):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)
    path = random.Random(0).sample(range(-10, 14), 24)
    edges = [
        *itertools.pairwise(path),
        *[(900, leaf) for leaf in range(100, 400)],
        (50, 50),
        (60, 61),
        (61, 60),
    ]
    actual = dict(
        connected_components(
            create_local_df(spark, [*edges, (None, 70)], "a bigint, b bigint")
        ).collect()
    )
    expected = find_connected_components(set(itertools.chain(*edges)), edges)
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_converged_components_are_excluded_from_later_iterations(spark, monkeypatch):
    edge_counts = []
    original_flatten = components._flattened
    monkeypatch.setattr(components, "TASK_EDGES", 50)
    monkeypatch.setattr(
        components,
        "_flattened",
        lambda edges_df: edge_counts.append(edges_df.count())
        or original_flatten(edges_df),
    )
    short_path_edges = [
        (start + offset, start + offset + 1)
        for start in range(100, 400, 3)
        for offset in (0, 1)
    ]
    edges = [
        *itertools.pairwise(random.Random(0).sample(range(41), 41)),
        *short_path_edges,
    ]
    actual = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    ).collect()
    expected = find_connected_components(set(itertools.chain(*edges)), edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
    assert edge_counts == [240]


def test_deduplication_breaks_id_and_text_ties_on_other_columns(spark):
    rows = [(1, "same text", source, {"tag": 1}) for source in ("web", "books", "news")]
    docs = create_local_df(
        spark,
        rows,
        "doc_id bigint, text string, `from.where` string, tags map<string, int>",
    )
    assert drop_near_duplicates(docs).collect() == [rows[1]]
