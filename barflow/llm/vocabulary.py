"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library.

The library is used only for normalisation, pre-tokenization and matching added tokens, as configured in the
file. Merging and counting are implemented in :mod:`barflow.llm.bpe` and :mod:`barflow.llm.token_counts`.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barflow.llm.batches import lengths_to_offsets, offsets_to_row_indices
from barflow.models.shards import ship_module_to_executors

ship_module_to_executors(__name__)

MEMO_BYTES = 48 << 20

# Normalizer and pre-tokenizer steps of vocabularies that lowercase text and remove whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PIECE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PIECE},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin-1 letters followed by ASCII punctuation other than apostrophes. The steps above emit one pre-token per run.
_PLAIN_WORD = r"^[A-Za-zÀ-ÖØ-öø-ÿ]*[!-&(-/:-@\[-`{-~]*$"


def build_byte_to_unicode_table() -> list[str]:
    """Map each byte to its token character: itself if printable, otherwise the next unused code point from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(256)
    ]


class WordSymbols(NamedTuple):
    """Words encoded as base BPE symbols (``letters``): 0 to 255 are bytes, and 256 and above are added tokens.

    ``ends`` marks the last symbol of each pre-token; merges never cross this boundary. ``reach`` holds each
    symbol's end offset in the original word, in characters.
    """

    offsets: np.ndarray
    letters: np.ndarray
    ends: np.ndarray
    reach: np.ndarray


class Vocabulary:
    """Lookup tables for one tokenizer file. ``merges`` holds ``(left, right, merged)`` token ids in rank order."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        spec = json.loads(tokenizer_json)
        model, added = spec["model"], spec["added_tokens"]
        unsupported = [
            name
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(name)
        ]
        self.decoder = (spec["decoder"] or {}).get("type")
        if (
            model["type"] != "BPE"
            or unsupported
            or self.decoder not in (None, "ByteLevel")
        ):
            raise ValueError("only plain byte-level BPE vocabularies are supported")

        ids = model["vocab"] | {token["content"]: token["id"] for token in added}
        self.tokens: list[str | None] = [None] * (max(ids.values()) + 1)
        for token, token_id in ids.items():
            self.tokens[token_id] = token
        self.added = [token["content"] for token in added]
        self.suffix = model["end_of_word_suffix"] or ""
        # Token id of each symbol inside a pre-token (row 0) and at the end of one (row 1).
        base_tokens = [
            [*(char + suffix for char in build_byte_to_unicode_table()), *self.added]
            for suffix in ("", self.suffix)
        ]
        self.alphabet = np.array(
            [[ids[symbol] for symbol in row] for row in base_tokens], np.int32
        )

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        ranks = np.arange(len(pairs))
        self.made_at = np.full(len(self.tokens), -1)
        self.made_at[self.merges[:, 2]] = ranks
        if (self.made_at[self.merges[:, 2]] != ranks).any() or (
            self.made_at[self.merges[:, :2]].T >= ranks
        ).any():
            raise ValueError(
                "every token must be made by one merge, of tokens that earlier merges made"
            )

        self.drops_spaces = (
            spec["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
            and spec["pre_tokenizer"]
            == {"type": "Sequence", "pretokenizers": _WORD_SPLITTERS}
            and all(
                token["content"].split() == [token["content"]]
                and not token["normalized"]
                for token in added
            )
        )
        no_merges_spec = spec | {
            "model": model | {"merges": []},
            "truncation": None,
            "padding": None,
        }
        self._speller = Tokenizer.from_str(json.dumps(no_merges_spec))

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a tokenizer file on the driver. Its contents are serialised with the tasks."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self) -> tuple:
        return Vocabulary, (self._definition,)

    def is_plain(self, words: pa.Array) -> pa.Array:
        """Return a mask of the words eligible for the :meth:`spell_plain` fast path."""
        mask = pc.and_(pc.match_substring_regex(words, _PLAIN_WORD), self.drops_spaces)
        for token in self.added:
            mask = pc.and_not(mask, pc.match_substring(words, token))
        return mask

    @staticmethod
    def spell_plain(words: pa.Array) -> WordSymbols:
        """Encode plain words like :meth:`spell`, but vectorised to avoid a tokenizer call per word."""
        lowered = pc.utf8_lower(words)
        lengths = pc.binary_length(lowered).to_numpy()
        offsets = lengths_to_offsets(lengths)
        symbols = np.frombuffer(lowered.buffers()[2] or b"", np.uint8)[: offsets[-1]]
        is_alpha = (symbols >= 0x80) | ((symbols >= ord("a")) & (symbols <= ord("z")))
        is_end = is_alpha != np.roll(is_alpha, -1)
        is_end[offsets[1:][lengths > 0] - 1] = True
        char_offsets = lengths_to_offsets(symbols & 0xC0 != 0x80)
        char_offsets[1:] -= char_offsets[offsets[:-1]].repeat(lengths)
        return WordSymbols(offsets, symbols, is_end, char_offsets[1:])

    def spell(self, words: pa.Array) -> WordSymbols:
        lengths = []
        token_ids = []
        pretoken_ids = []
        char_offsets = []
        for word in words.to_pylist():
            encoding = self._speller.encode(word, add_special_tokens=False)
            lengths.append(len(encoding))
            token_ids += encoding.ids
            pretoken_ids += encoding.word_ids
            char_offsets += [end for _, end in encoding.offsets]
        offsets = lengths_to_offsets(lengths)
        id_to_symbol = np.zeros(len(self.tokens), np.int32)
        id_to_symbol[self.alphabet] = np.arange(self.alphabet.shape[1])
        is_end = (np.diff(pretoken_ids, append=-1) != 0) | (
            np.diff(offsets_to_row_indices(offsets), append=-1) != 0
        )
        return WordSymbols(
            offsets, id_to_symbol[token_ids], is_end, np.array(char_offsets, np.int64)
        )


class WordCache:
    """Per-partition cache of ``compute`` results, keyed by word and cleared when it exceeds ``MEMO_BYTES``."""

    def __init__(
        self, vocabulary: Vocabulary, compute: Callable[[WordSymbols], pa.ListArray]
    ) -> None:
        self._vocabulary = vocabulary
        self._compute = compute
        self._words, self._results = self._work_out(pa.array([], pa.string()))

    def lookup(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._results.nbytes > MEMO_BYTES:
            self._words, self._results = self._words[:0], self._results[:0]
        indices = pc.index_in(words, self._words)
        new_words, new_results = self._work_out(words.filter(indices.is_null()))
        indices = pc.coalesce(
            indices, pc.add(pc.index_in(words, new_words), len(self._words))
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays([self._results, new_results])
        return self._results.take(indices)

    def _work_out(self, words: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        """Return the words reordered with plain words first, and their computed results in the same order."""
        is_plain = self._vocabulary.is_plain(words)
        plain_words = words.filter(is_plain)
        other_words = words.filter(pc.invert(is_plain))
        return pa.concat_arrays([plain_words, other_words]), self._compute(
            self._spell(plain_words, other_words)
        )

    def _spell(self, plain_words: pa.Array, other_words: pa.Array) -> WordSymbols:
        plain_symbols = self._vocabulary.spell_plain(plain_words)
        other_symbols = self._vocabulary.spell(other_words)
        other_symbols = other_symbols._replace(
            offsets=other_symbols.offsets[1:] + plain_symbols.offsets[-1]
        )
        return WordSymbols(*map(np.concatenate, zip(plain_symbols, other_symbols)))
