"""Named corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to a full table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, octet_length, sha2, size

from barflow.llm import bpe, token_counts
from barflow.llm.capture_index import build_capture_index
from barflow.llm.embedding_dedup import group_similar_embeddings
from barflow.llm.jaccard import JaccardJoin
from barflow.llm.licenses import with_licenses
from barflow.llm.mixing import CorpusMix, cyclic_weights
from barflow.llm.quality import BASE_SIGNALS, with_quality
from barflow.llm.text import or_empty
from barflow.llm.toxicity import ToxicityModel, fit_toxicity, with_severity
from barflow.llm.url_filter import ALLOW, BLOCK, UrlList
from barflow.llm.vocabulary import Vocabulary
from barflow.llm.warc import read_archives, write_archives
from barflow.operators.frames import create_local_df
from barflow.sources.tables import read_table, table_path
from barflow.workspace import folder_bytes, reserve_scratch_folder

VOCABULARY_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
_TASK_BYTES = 2 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table.

    Text processing is expensive, so a table too small for Spark to split its scan is repartitioned for parallelism.
    """
    docs = read_table(spark, data_dir, "documents")
    n_partitions = folder_bytes(spark, table_path(data_dir, "documents")) // _TASK_BYTES
    return (
        docs.repartition(n_partitions)
        if 1 < n_partitions <= spark.sparkContext.defaultParallelism
        else docs
    )


def load_corpus_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the corpus vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return Vocabulary.load(os.path.join(tokenizer_dir, VOCABULARY_FILE))


def fit_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity severity model on the documents that have a row in ``labels``."""
    labels_df = read_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels_df)


def build_corpus_mix(docs: DataFrame) -> CorpusMix:
    return CorpusMix(docs, cyclic_weights(SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    round_trip_df = bpe.round_trip(
        read_documents(spark, data_dir), load_corpus_vocabulary()
    )
    return round_trip_df.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and the number of characters that fit in the context window."""
    counts_df = token_counts.with_prefix_counts(
        read_documents(spark, data_dir), load_corpus_vocabulary()
    )
    return counts_df.select(
        "doc_id",
        octet_length(or_empty("text")).cast("bigint").alias("n_bytes"),
        token_counts.total_tokens().alias("n_tokens"),
        (token_counts.total_tokens() > TOKEN_LIMIT).alias("over_limit"),
        token_counts.max_prefix_length(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether deduplication keeps it."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the quality rules."""
    quality_df = with_quality(read_documents(spark, data_dir))
    return quality_df.select("doc_id", *BASE_SIGNALS, "base_failed", "kept")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary licence and category, plus all detected licences and licence sentences."""
    list_cols = [
        array_join(name, " ").alias(name) for name in ("licenses", "license_sentences")
    ]
    licenses_df = with_licenses(read_documents(spark, data_dir))
    return licenses_df.select("doc_id", "license", "license_category", *list_cols)


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the records sorted by URL key and timestamp."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"), reserve_scratch_folder(spark, "archives")
    )
    index = build_capture_index(read_archives(archives))
    return index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of at least 0.75 on five-word shingles."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).groups()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and whether it is classified as toxic."""
    scored_df = with_severity(
        read_documents(spark, data_dir), fit_corpus_toxicity_model(spark, data_dir)
    )
    return scored_df.select("doc_id", "severity", "grade", "toxic")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    return build_corpus_mix(read_documents(spark, data_dir)).report()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy's allow or block decision for each page, with the matching rule."""
    rules_df = create_local_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    verdicts_df = UrlList.build(
        rules_df, reserve_scratch_folder(spark, "url-list")
    ).judge(read_table(spark, data_dir, "pages"))
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")
