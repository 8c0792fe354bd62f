"""Test ordinal regression against synthetic grades and held-out labels. The insults are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from barflow.llm import queries
from barflow.llm.ordinal import SparseRows, fit_ordinal
from barflow.llm.toxicity import fit_toxicity, with_severity
from barflow.operators.frames import create_local_df
from barflow.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    create_edge_case_documents,
    generate_random_text,
    collect_sorted_rows,
)
from tests.support import to_sorted_pandas

GRADES_SCHEMA = "doc_id bigint, grade int"


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((8_000, 4)) < 0.3
    latent = features @ [0.0, 1.0, 2.0, 4.0] + rng.logistic(size=8_000)
    sparse_features = SparseRows(
        8_000, 4, *np.nonzero(features), np.ones(features.sum())
    )
    model = fit_ordinal(
        sparse_features, np.searchsorted([1.0, 2.5, 5.0], latent), sparsity=0
    )
    np.testing.assert_allclose(model.weights, [0, 1, 2, 4], atol=0.2)
    np.testing.assert_allclose(model.thresholds, [1, 2.5, 5], atol=0.2)


def test_predicts_four_grades_on_held_out_texts(spark):
    rng = random.Random(0)
    neutral_words = generate_random_text(400, 0).split()
    insults = [[], ["dunderpate"] * 2, ["gormwit"] * 2, ["vilesnark"] * 2]
    docs = documents(
        spark,
        [
            " ".join(rng.choices(neutral_words, k=60) + insults[i % 4])
            for i in range(400)
        ],
    )
    model = fit_toxicity(
        docs, create_local_df(spark, [(i, i % 4) for i in range(300)], GRADES_SCHEMA)
    )
    scored = to_sorted_pandas(with_severity(docs.where("doc_id >= 300"), model))
    assert (scored.grade == scored.doc_id % 4).mean() > 0.95
    probabilities = np.stack(scored.grade_probabilities)
    assert probabilities.min() >= 0
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    np.testing.assert_allclose(probabilities @ range(4), scored.severity)


@pytest.mark.parametrize("stem, lookalike", [("zug", "zu"), ("grümble", "grümb")])
def test_flags_unseen_stem_variants_but_not_partial_stem_matches(
    spark, stem, lookalike
):
    rng = random.Random(0)
    neutral_words = generate_random_text(400, 0).split()
    variants = [
        (stem if i % 4 == 0 else lookalike) + "".join(rng.choices("cjqvwxy", k=6))
        for i in range(400)
    ]
    docs = documents(
        spark,
        [
            " ".join([*rng.choices(neutral_words, k=60), f"({word.title()}!)"])
            for word in variants
        ],
    )
    model = fit_toxicity(
        docs,
        create_local_df(
            spark, [(i, int(i % 4 == 0)) for i in range(300)], GRADES_SCHEMA
        ),
    )
    scored = to_sorted_pandas(with_severity(docs.where("doc_id >= 300"), model))
    assert (scored.toxic == (scored.doc_id % 4 == 0)).all()


def test_detects_toxic_passage_at_any_offset_in_long_text(spark):
    rng = random.Random(0)
    neutral_words = generate_random_text(400, 0).split()
    train_texts = [
        " ".join(rng.choices(neutral_words, k=60) + ["gormwit"] * 3 * (i % 4 == 0))
        for i in range(300)
    ]
    grades = create_local_df(
        spark, [(i, int(i % 4 == 0)) for i in range(300)], GRADES_SCHEMA
    )
    model = fit_toxicity(documents(spark, train_texts), grades)
    clean_words = rng.choices(neutral_words, k=20_000)
    toxic_texts = [
        " ".join([*clean_words[:offset], train_texts[0], *clean_words[offset:]])
        for offset in (0, 39, 139, 10_038, 20_000)
    ]
    rows = collect_sorted_rows(
        with_severity(
            documents(spark, [*toxic_texts, " ".join(clean_words), ""]), model
        )
    )
    assert [row["toxic"] for row in rows] == [True] * 5 + [False] * 2


def test_recall_and_false_positive_rate_on_held_out_labels(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(
        docs, labels.where("doc_id % 4 > 0").withColumn("grade", col("toxic"))
    )
    held_out_df = docs.join(
        labels.where("doc_id % 4 = 0").withColumnRenamed("toxic", "label"), "doc_id"
    )
    scored = to_sorted_pandas(with_severity(held_out_df, model))
    assert (
        scored.toxic[scored.label == 1].mean() > 0.6
        and scored.toxic[scored.label == 0].mean() < 0.03
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs = create_edge_case_documents(spark)
    grades = create_local_df(
        spark,
        [(1, 0), (2, 0), (3, None), (4, 0), (5, 0), (5, 1), (None, 1), (99, 1)],
        GRADES_SCHEMA,
    )
    rows = collect_sorted_rows(with_severity(docs, fit_toxicity(docs, grades)))
    assert len(rows) == 7 and all(
        0 < row["severity"] < 0.5 and not row["toxic"] for row in rows
    )


def test_predicts_non_toxic_without_training_labels(spark):
    docs = documents(spark, ["anything"])
    scored_df = with_severity(
        docs, fit_toxicity(docs, create_local_df(spark, [], GRADES_SCHEMA))
    )
    assert scored_df.select("severity", "toxic", "grade_probabilities").collect() == [
        (0, False, [1])
    ]


def test_query_agrees_with_labels(spark, medium_dir):
    scores = to_sorted_pandas(queries.toxicity_scores(spark, medium_dir))
    labels = to_sorted_pandas(read_table(spark, medium_dir, "labels"))
    joined = scores.merge(labels, on="doc_id")
    assert len(scores) == 1_000 and (joined.toxic_x == joined.toxic_y).mean() > 0.98
