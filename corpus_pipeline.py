"""Build a tokenized training mix from raw documents. Each stage writes Parquet that the next stage reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from barflow.llm import bpe
from barflow.llm.jaccard import drop_near_duplicates
from barflow.llm.quality import filter_by_quality
from barflow.llm.queries import (
    build_corpus_mix,
    fit_corpus_toxicity_model,
    load_corpus_vocabulary,
    read_documents,
)
from barflow.llm.toxicity import drop_toxic_documents
from barflow.workspace import save_parquet, reserve_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including those with null or empty text. Other rows are unchanged."""
    return filter_by_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on the labelled documents in ``sf_dir``. Keep null and empty texts."""
    return drop_toxic_documents(docs, fit_corpus_toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ID, per near-duplicate group. Keep texts without words and drop null IDs."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice, preserving its ID, to meet the per-source targets. Drop texts without words."""
    return build_corpus_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, their ``decoded`` text and ``n_tokens``. Null text yields no tokens."""
    encoded_df = bpe.round_trip(docs, load_corpus_vocabulary())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``, storing each result in the shared scratch space."""
    docs = read_documents(spark, sf_dir)
    for stage_name, transform in STAGES:
        output_dir = reserve_scratch_folder(spark, stage_name)
        with scratch_scope(spark):
            docs = save_parquet(transform(spark, docs, sf_dir), output_dir)
    return docs
