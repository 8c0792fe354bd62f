"""Toxicity severity scoring using cumulative-link ordinal regression on sparse word features.

A single weight vector scores each text, and ordered thresholds convert the score to cumulative probabilities:
P(grade >= k) = sigmoid(score - threshold k). Their sum is the expected severity. Labels may have any number of
grades; with binary labels there is one threshold, and the severity is the probability of being toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    desc,
    lit,
    sqrt,
    when,
    xxhash64,
)

from barflow.llm.batches import (
    BLOCK_BYTES,
    borrowed_memory,
    map_texts,
    offsets_to_row_indices,
    to_list_array,
    slices,
    from_list_array,
)
from barflow.llm.columns import with_struct_fields
from barflow.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from barflow.llm.shingles import compute_shingle_sets
from barflow.llm.text import or_empty
from barflow.llm.word_features import WordFeatures
from barflow.models.shards import ship_module_to_executors
from barflow.workspace import stage

ship_module_to_executors(__name__)


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for fitting on at most ``sample_rows`` labelled documents with at most ``max_features`` features.

    A feature is a candidate if, for some grade, the share of its documents at or above that grade has a z-score of
    at least ``min_evidence`` and an odds ratio of at least ``min_odds`` against the base rate. The odds ratio is
    needed because even common words can be statistically significant in a large sample.
    ``sparsity`` is the L1 penalty, in units of the log-likelihood.
    """

    sample_rows: int = 20_000
    max_features: int = 4_096
    min_evidence: float = 3.5
    min_odds: float = 3.0
    sparsity: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``features`` holds the sorted word and word-prefix hashes that ``regression`` has weights for."""

    features: np.ndarray
    regression: OrdinalModel

    def score_block(self, texts: pa.Array) -> pa.StructArray:
        offsets, passages = WordFeatures.of(texts).passages(self.features)
        # All grades share one score, so the same passage maximises every cumulative probability.
        cumulative_probs = np.maximum.reduceat(
            self.regression.reaching(passages), offsets[:-1]
        )
        grade_probs = -np.diff(cumulative_probs, prepend=1.0, append=0.0)
        grade = (cumulative_probs > 0.5).sum(axis=1, dtype=np.int32)
        probabilities = to_list_array(
            np.arange(len(texts) + 1) * grade_probs.shape[1], grade_probs.ravel()
        )
        names = ["severity", "grade", "toxic", "grade_probabilities"]
        return pa.StructArray.from_arrays(
            [cumulative_probs.sum(axis=1), grade, grade > 0, probabilities], names
        )


def fit_toxicity(
    docs: DataFrame, grades: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``grades`` (``doc_id``, ``grade``), where 0 is non-toxic.

    Rows with a null id, or a null or negative grade, are ignored. A document with multiple grades uses the highest.
    Exact duplicates and most near duplicates count once, so the words of a heavily duplicated text are not learned
    as toxic. With no labelled documents, or only non-toxic ones, the model predicts non-toxic for every input.
    """
    sample = _sample_training_data(docs, grades, settings)
    features = _select_features(sample, settings)

    def extract_features(texts: pa.Array) -> pa.StructArray:
        matrix = WordFeatures.of(texts).rows(features)
        offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
        return pa.StructArray.from_arrays(
            [
                to_list_array(offsets, matrix.columns),
                to_list_array(offsets, matrix.values),
            ],
            ["at", "x"],
        )

    features_df = with_struct_fields(
        sample,
        map_texts(
            "text", lambda: extract_features, "at array<bigint>, x array<double>"
        ),
    )
    table = features_df.drop("text").toArrow().sort_by("fingerprint")
    offsets, columns = from_list_array(table["at"])
    matrix = SparseRows(
        len(table),
        len(features),
        offsets_to_row_indices(offsets),
        columns,
        from_list_array(table["x"])[1],
    )
    return ToxicityModel(
        features, fit_ordinal(matrix, table["grade"].to_numpy(), settings.sparsity)
    )


def with_severity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``grade_probabilities``, the expected ``severity``, the median ``grade`` and ``toxic`` (grade above 0).

    Each text is scored as a whole and in overlapping windows that cover all of it. The maximum score is used, so
    clean text cannot dilute a toxic passage. A null or empty text scores the same as one with no model features.
    A grade is assigned only if its cumulative probability is strictly above 0.5. Does not shuffle.
    """
    schema = (
        "severity double, grade int, toxic boolean, grade_probabilities array<double>"
    )
    return with_struct_fields(docs, map_texts(text, lambda: model.score_block, schema))


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Drop the rows that :func:`with_severity` would flag as toxic, leaving the rest unchanged."""

    def is_toxic(texts: pa.Array) -> pa.Array:
        return model.score_block(texts).field("toxic")

    return docs.where(~map_texts(text, lambda: is_toxic, "boolean"))


def _sample_training_data(
    docs: DataFrame, grades: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    valid_grades = grades.where(col("doc_id").isNotNull() & (col("grade") >= 0))
    valid_grades = valid_grades.groupBy("doc_id").agg(
        F.max("grade").cast("int").alias("grade")
    )
    sampled_grades = valid_grades.orderBy(
        xxhash64(lit(settings.seed), "doc_id"), "doc_id"
    ).limit(settings.sample_rows)
    labelled = docs.select("doc_id", or_empty("text").alias("text")).join(
        broadcast(sampled_grades), "doc_id"
    )

    def compute_minhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.array(
                [shingles[:1].sum() for shingles in compute_shingle_sets(texts, 5)],
                np.uint64,
            ).view(np.int64)
        )

    fingerprinted = labelled.withColumn(
        "fingerprint", map_texts("text", lambda: compute_minhash, "bigint")
    )
    return stage(
        fingerprinted.groupBy("fingerprint", "grade").agg(F.min("text").alias("text")),
        "graded-sample",
    )


def _select_features(sample: DataFrame, settings: ToxicitySettings) -> np.ndarray:
    """Return the sorted hashes of the candidate features with the highest z-scores at any grade cutoff."""
    grade_counts = dict(sample.groupBy("grade").count().collect())
    cutoffs = sorted(grade_counts)[1:]
    base_rates = {
        cutoff: sum(n for grade, n in grade_counts.items() if grade >= cutoff)
        / sum(grade_counts.values())
        for cutoff in cutoffs
    }
    if not cutoffs:
        return np.zeros(0, np.int64)

    def count_block_features(block: pa.RecordBatch) -> pa.RecordBatch:
        occurrences = WordFeatures.of(block["text"])
        features = np.unique(occurrences.hashes)
        matrix = occurrences.rows(features)
        grades = block["grade"].to_numpy()[matrix.rows]
        columns_by_cutoff = {
            f"from_{cutoff}": matrix.columns[grades >= cutoff]
            for cutoff in (0, *cutoffs)
        }
        counts = {
            name: np.bincount(columns, minlength=len(features))
            for name, columns in columns_by_cutoff.items()
        }
        return pa.record_batch({"feature": features, **counts}).filter(
            counts["from_0"] > 0
        )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with borrowed_memory():
            for batch in batches:
                for row_slice in slices(
                    pc.binary_length(batch["text"]).to_numpy(), 2 * BLOCK_BYTES
                ):
                    yield count_block_features(batch[row_slice])

    def compute_z_score(cutoff: int, base_rate: float) -> Column:
        num_docs = F.sum("from_0")
        num_positive = F.sum(f"from_{cutoff}")
        meets_min_odds = num_positive * (1 - base_rate) >= (num_docs - num_positive) * (
            base_rate * settings.min_odds
        )
        return when(
            meets_min_odds,
            (num_positive - num_docs * base_rate)
            / sqrt(num_docs * (base_rate * (1 - base_rate))),
        )

    schema = ", ".join(
        ["feature bigint", *[f"from_{cutoff} bigint" for cutoff in (0, *cutoffs)]]
    )
    max_z_score = array_max(
        array(
            *[
                compute_z_score(cutoff, base_rate)
                for cutoff, base_rate in base_rates.items()
            ]
        )
    )
    feature_counts = sample.select("text", "grade").mapInArrow(count_features, schema)
    feature_scores = feature_counts.groupBy("feature").agg(
        max_z_score.alias("evidence")
    )
    ranked_features = feature_scores.where(
        col("evidence") >= settings.min_evidence
    ).orderBy(desc("evidence"), "feature")
    return np.sort(
        ranked_features.limit(settings.max_features).toArrow()["feature"].to_numpy()
    )
