"""Test per-source targets against an iterative reference allocation, and the guarantees of systematic sampling."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from barflow.llm import mixing, queries
from barflow.llm.mixing import CorpusMix, cyclic_weights, named_weights
from barflow.operators.frames import create_local_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_edge_case_documents,
    collect_sorted_rows,
)
from tests.support import (
    assert_same_rows,
    to_sorted_pandas,
    get_physical_plan,
    settings,
)


def compute_reference_allocation(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                s: max_epochs * sizes[s]
                for s, share in shares.items()
                if share > max_epochs * sizes[s]
            }
        ):
            return capped | shares
        capped |= newly_capped


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 3_000 + ["Zeta"] * 700 + ["small"] * 40 + ["é"] * 900 + [None] * 600
    )
    lengths = [rng.choice([rng.randint(20, 22), rng.randint(1, 90)]) for _ in sources]
    rows = [
        (i, "w " * length, "en", source, 0)
        for i, (source, length) in enumerate(zip(sources, lengths))
    ]
    return create_local_df(spark, [*rows, (-1, "", "en", "blank", 0)], DOCUMENTS_SCHEMA)


def test_mix_meets_source_targets_and_rounds_expected_copy_counts(docs):
    mix = queries.build_corpus_mix(docs)
    report = to_sorted_pandas(mix.report()).fillna({"source": "none"})
    sizes = report.groupby("source")["size"].sum().to_dict()
    targets = compute_reference_allocation(
        sizes, {"Zeta": 3, "blank": 1, "hot": 2, "small": 3, "é": 1, "none": 2}, 1.5, 2
    )
    assert 1 < sum(targets[source] < 2 * sizes[source] for source in sizes) < 5
    for source, group in report.groupby("source"):
        np.testing.assert_allclose(group.target, targets[source], rtol=1e-12)
        assert set(group.source_size) == {sizes[source]}
        assert abs(group.taken.sum() - targets[source]) <= group["size"].max()
        expected_copies = targets[source] / max(sizes[source], 1)
        assert (abs(group.copies - expected_copies) < 1).all() and abs(
            group.copies.sum() - expected_copies * len(group)
        ) < 1
    output_counts = Counter(to_sorted_pandas(mix.documents()).doc_id)
    assert output_counts == Counter(dict(zip(report.doc_id, report.copies)))


def test_mix_depends_on_seed_but_not_on_partitioning_or_join_strategy(
    docs, monkeypatch
):
    def build_mix_report(df, seed):
        return (
            CorpusMix(df, named_weights({"hot": 1, None: 1}), 0.1, 1, seed)
            .report()
            .toArrow()
        )

    baseline = build_mix_report(docs, 1)
    assert set(baseline.to_pandas().query("taken > 0").source) == {"hot", None}
    assert (
        baseline.sort_by("doc_id")["copies"]
        != build_mix_report(docs, 2).sort_by("doc_id")["copies"]
    )
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 0)
    assert_same_rows(build_mix_report(docs.repartition(3), 1), baseline)


def test_skewed_high_cardinality_sources_avoid_single_partition(
    spark, monkeypatch, capsys
):
    rng = random.Random(1)
    sources = [*[f"site{i}" for i in range(600)], *["hot"] * 300, None]
    rows = [
        (i, "w " * rng.randint(1, 40), "en", source, 0)
        for i, source in enumerate(sources)
    ]
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 100)
    monkeypatch.setattr(mixing, "_MIN_SLICE_ROWS", 8)
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, spark_conf):
        mix = CorpusMix(
            create_local_df(spark, rows, DOCUMENTS_SCHEMA),
            cyclic_weights([0.3, 0.1, 0.2]),
            1.2,
            2,
        )
        report = to_sorted_pandas(mix.report()).fillna({"source": "~"})
        plan = get_physical_plan(mix.documents(), capsys)

    sizes = report.groupby("source")["size"].sum().to_dict()
    targets = compute_reference_allocation(
        sizes,
        {name: [0.3, 0.1, 0.2][i % 3] for i, name in enumerate(sorted(sizes))},
        1.2,
        2,
    )
    np.testing.assert_allclose(report.target, report.source.map(targets), rtol=1e-12)
    assert (
        (report.copies - report.target / report.source_size)
        .groupby(report.source)
        .sum()
        .abs()
        < 1
    ).all()
    assert "SinglePartition" not in plan
    assert re.findall(
        r"Exchange \w+\((\w+)|(SortMergeJoin)", plan.partition("LocalTableScan")[0]
    ) == [
        ("", "SortMergeJoin"),
        ("slice", ""),
    ]


def test_sampling_equal_size_texts_with_null_ids_is_order_independent(spark):
    rows = [(None, f"text {i}", "en", "web", 0) for i in range(300)]
    mixes = [
        CorpusMix(
            create_local_df(spark, input_rows, DOCUMENTS_SCHEMA),
            cyclic_weights([1]),
            0.5,
            1,
        )
        for input_rows in (rows, rows[::-1])
    ]
    forward_sample, reversed_sample = (
        sorted(to_sorted_pandas(mix.documents()).text) for mix in mixes
    )
    assert forward_sample == reversed_sample and len(forward_sample) == 150


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    mix = CorpusMix(docs, named_weights({"web": 1, None: 1}), budget=5, max_epochs=2)
    assert [row["taken"] for row in collect_sorted_rows(mix.report())] == [
        0,
        0,
        0,
        120_000,
        160,
        160,
        140,
    ]
    non_blank_docs = docs.where("length(text) > 3")
    assert_same_rows(mix.documents(), non_blank_docs.union(non_blank_docs))


def test_query_allocates_full_budget(spark, small_dir, capsys):
    mix_df = queries.source_mix(spark, small_dir)
    assert not any(
        node in get_physical_plan(mix_df, capsys)
        for node in ("Python", "Arrow", "SinglePartition")
    )
    report = to_sorted_pandas(mix_df)
    assert report.groupby("source").target.first().sum() == pytest.approx(
        1.5 * report["size"].sum()
    )
    assert (report.taken <= 2 * report["size"]).all()
