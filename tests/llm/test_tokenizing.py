"""Test encoding, decoding and prefix token counts against the tokenizers library. The fuzz inputs are synthetic."""

import json
import os
import random
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from barflow.llm import bpe, queries, token_counts, vocabulary
from barflow.llm.vocabulary import Vocabulary
from barflow.sources.tables import table_path
from tests.llm.corpus import documents, create_edge_case_documents, collect_sorted_rows

FRAGMENTS = (
    "a",
    "aa",
    "the ",
    "ing",
    "tion",
    "'re",
    "'ll",
    "'s",
    " ",
    "\n",
    "\xa0",
    " ",
    "\x85",
    "\x00",
    "\x1c",
    "İ",
    "Σ",
    "ß",
    "É",
    "ǅ",
    "ﬁ",
    "é",
    "̣̇",
    "Å",
    "क़",
    "̈́",
    "각",
    "한",
    "中文",
    "😀",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "!",
    "!!",
    "...",
    "1",
    "42",
)


def generate_fuzz_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 20))) for _ in range(count)]


def get_tokenizer_path(filename: str = queries.VOCABULARY_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_with_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def words() -> Vocabulary:
    return queries.load_corpus_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_and_decoding_match_reference_tokenizer(name):
    vocab = Vocabulary.load(get_tokenizer_path(name))
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    texts = [
        *generate_fuzz_texts(1_000),
        "a" * 50_001,
        "ab" * 999,
        " ".join(map(chr, range(0x3000))),
    ]
    ids = bpe.Encoder(vocab)(pa.array(texts))
    assert ids.to_pylist() == [encode_with_reference(reference, text) for text in texts]
    truncated_ids = [row[:-1] for row in ids.to_pylist()]
    decoded = bpe.Decoder(vocab)(pa.array(truncated_ids)).to_pylist()
    assert decoded == [
        reference.decode(row, skip_special_tokens=False) for row in truncated_ids
    ]


def test_prefix_counts_match_reference_tokenizer(words, library):
    texts = [*generate_fuzz_texts(400), "a" * 300, "unbelievably,they'll've!!!1990s"]
    for text, counts in zip(
        texts,
        token_counts.PrefixCounter(words)(pa.array(texts)).to_pylist(),
        strict=True,
    ):
        assert len(counts) == len(text) + 1 and counts[-1] is not None
        assert all(
            n in (None, len(encode_with_reference(library, text[:k])))
            for k, n in enumerate(counts)
        ), ascii(text)


def test_prefix_count_is_null_only_inside_added_tokens_and_composed_characters(words):
    prefix_counts = token_counts.PrefixCounter(words)(
        pa.array(["éx́", "a<|endoftext|>"])
    ).to_pylist()
    assert [
        [k for k, n in enumerate(counts) if n is None] for counts in prefix_counts
    ] == [[1], list(range(2, 14))]


@pytest.mark.parametrize("memory", [0, 10**9])
def test_cache_size_does_not_affect_results(words, library, monkeypatch, memory):
    monkeypatch.setattr(vocabulary, "MEMO_BYTES", memory)
    monkeypatch.setattr(token_counts, "_REMEMBERED_MOVES", memory)
    encoder = bpe.Encoder(words)
    counter = token_counts.PrefixCounter(words)
    texts = pa.array(generate_fuzz_texts(90))
    for batch in (texts[:40], texts[20:], texts[30:35]):
        expected = [encode_with_reference(library, text) for text in batch.to_pylist()]
        assert encoder(batch).to_pylist() == expected
        assert [counts[-1] for counts in counter(batch).to_pylist()] == list(
            map(len, expected)
        )


def test_rejects_out_of_order_merges():
    with open(get_tokenizer_path(), encoding="utf-8") as file:
        spec = json.load(file)
    spec["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="earlier merges"):
        Vocabulary(json.dumps(spec))


def test_null_and_unknown_ids_are_skipped(words):
    assert bpe.Decoder(words)(
        pa.array([None, [], [320, None, -4, 10**6, 49_407]])
    ).to_pylist() == [
        "",
        "",
        "a</w> <|endoftext|>",
    ]


def test_handles_edge_case_rows(spark, words, library):
    round_trip_df = bpe.decode(
        bpe.encode(create_edge_case_documents(spark).coalesce(1), words), words
    )
    rows = collect_sorted_rows(token_counts.with_prefix_counts(round_trip_df, words))
    assert len(rows) == 7
    for row in rows:
        assert (
            row["token_ids"] == encode_with_reference(library, row["text"])
            and row["a.b"] == row["_record"] == "extra"
        )
        assert row["decoded"] == library.decode(
            row["token_ids"], skip_special_tokens=False
        )
        assert row["prefix_tokens"][-1] == len(row["token_ids"])


def test_truncation_and_prefix_count_lookup_match_reference_tokenizer(
    spark, words, library
):
    texts = ["internationalisation is unquestionably difficult", "short", ""]
    counts_df = token_counts.with_prefix_counts(
        documents(spark, texts).coalesce(1), words
    )
    columns = {
        "cut": token_counts.truncate_to_token_budget(4),
        "in_nine": token_counts.prefix_token_count(9),
    }
    for text, row in zip(
        texts, collect_sorted_rows(counts_df.withColumns(columns)), strict=True
    ):
        prefixes_within_budget = [
            text[:k]
            for k in range(len(text) + 1)
            if len(encode_with_reference(library, text[:k])) <= 4
        ]
        assert (row["cut"], row["in_nine"]) == (
            prefixes_within_budget[-1],
            len(encode_with_reference(library, text[:9])),
        )


def test_queries_match_reference_tokenizer(spark, small_dir, library):
    texts = (
        pq.read_table(table_path(small_dir, "documents"))
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    results = collect_sorted_rows(
        queries.bpe_round_trip(spark, small_dir)
    ), collect_sorted_rows(queries.token_budgets(spark, small_dir))
    for text, round_trip_row, budget_row in zip(texts, *results, strict=True):
        ids = encode_with_reference(library, text)
        assert round_trip_row["n_tokens"] == budget_row["n_tokens"] == len(ids)
        assert (
            round_trip_row["ids_sha256"]
            == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        )
        assert (
            round_trip_row["decoded_sha256"]
            == sha256(
                library.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest()
        )
        assert (budget_row["n_bytes"], budget_row["over_limit"]) == (
            len(text.encode()),
            len(ids) > 2048,
        )
        assert (
            0
            <= min(len(ids), 2048)
            - len(
                encode_with_reference(library, text[: budget_row["chars_within_limit"]])
            )
            <= 2
        )
