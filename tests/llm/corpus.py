"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barflow.operators.frames import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "token_ids",
    "prefix_tokens",
    "kept",
    "n_words",
    "license",
    "severity",
    "size",
    "copies",
    "digest",
    "block",
    "component_id",
    "first",
    "host",
    "rule",
    "row",
    "payload",
    "_record",
    "_salt",
    "_parts",
    "_repeat",
    "_copy",
    "a.b",
)


def generate_random_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdfghklmnprst", k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_local_df(
        spark,
        [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents that cover edge cases.

    Includes nulls in every column, empty, blank and very long texts, a duplicate row and conflicting column names.
    """
    duplicate_row = (5, generate_random_text(80, 5), "en", "web", 1)
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "web", 0),
        (3, " \n\t", "en", "web", 3),
        (4, generate_random_text(60_000, 4), "en", None, 1),
        duplicate_row,
        duplicate_row,
        (None, generate_random_text(70, 6), None, "web", None),
    ]
    return with_clashing_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def collect_sorted_rows(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect all rows as dicts sorted by ``key``, with nulls last."""
    return df.toArrow().sort_by(key).to_pylist()


def find_connected_components(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
