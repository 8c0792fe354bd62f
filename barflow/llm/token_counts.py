"""Exact token counts for every prefix of a text, computed by dynamic programming.

A token sequence is a valid byte-pair encoding (BPE) if and only if every adjacent pair re-encodes to itself.
The last token of a prefix is therefore the unique token ending there that can follow the last token of the
remaining prefix, and it adds one to that prefix's count. No merges are applied. The resulting table supports
truncation and token budget queries using plain column expressions.
"""

from __future__ import annotations

import functools
import math
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    element_at,
    get,
    least,
    lit,
    transform,
    when,
)

from barflow.llm.batches import (
    BLOCK_BYTES,
    map_texts,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_list_array,
    split_at_spaces,
    to_blobs,
    from_list_array,
)
from barflow.llm.vocabulary import WordSymbols, Vocabulary, WordCache
from barflow.models.shards import ship_module_to_executors

ship_module_to_executors(__name__)

PREFIX_TOKENS_COLUMN = "prefix_tokens"
_REMEMBERED_MOVES = 500_000
# Matches a character followed by combining marks or conjoining Hangul jamo.
_GRAPHEME_CLUSTER_PATTERN = regex.compile(r"(?s).[\p{M}ᅠ-ᇿ]+")
_CLUSTER_PREFILTER_PATTERN = r"[^\x00-\x{02FF}]"


def with_prefix_counts(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``prefix_tokens``, where entry k (zero-based) is the token count of the first k characters.

    A null or empty text yields ``[0]``, and there is no limit on text length. An entry is null only at an
    invalid truncation point: inside an added token, or between characters that normalisation composes or
    reorders. The vocabulary must drop whitespace. Does not shuffle.
    """
    if not vocabulary.drops_spaces:
        raise ValueError(
            "prefix counts need a vocabulary whose words do not depend on the white space around them"
        )
    return docs.withColumn(
        PREFIX_TOKENS_COLUMN,
        map_texts(
            text, lambda: PrefixCounter(vocabulary), "array<int>", 2 * BLOCK_BYTES
        ),
    )


def total_tokens(counts_col: str = PREFIX_TOKENS_COLUMN) -> Column:
    return element_at(counts_col, -1).cast("bigint")


def prefix_token_count(
    num_chars: Column | int, counts_col: str = PREFIX_TOKENS_COLUMN
) -> Column:
    """Return the token count of the text truncated to ``num_chars`` characters."""
    return get(
        counts_col, least(lit(num_chars), F.size(counts_col) - 1).cast("int")
    ).cast("bigint")


def max_prefix_length(
    budget: Column | int, counts_col: str = PREFIX_TOKENS_COLUMN
) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens, or null if the budget is negative.

    Counts can decrease as a word grows, so the search cannot stop at the first prefix that exceeds the budget.
    """
    max_length = array_max(
        transform(counts_col, lambda count, length: when(count <= budget, length))
    )
    return (
        when(total_tokens(counts_col) <= budget, F.size(counts_col) - 1)
        .otherwise(max_length)
        .cast("bigint")
    )


def truncate_to_token_budget(
    budget: Column | int, text: str = "text", counts_col: str = PREFIX_TOKENS_COLUMN
) -> Column:
    """Return the longest prefix of ``text`` with at most ``budget`` tokens."""
    return F.left(text, max_prefix_length(budget, counts_col).cast("int"))


class PrefixCounter:
    """Computes prefix token counts for each block of texts in a partition."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._prefixes = _PrefixCountSolver(vocabulary)
        self._memo = WordCache(vocabulary, self._steps)
        self._added = vocabulary.added

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = split_at_spaces(texts)
        # Each word gets a leading slot for the preceding space or start of text, then one slot per character.
        slot_offsets = lengths_to_offsets(pc.utf8_length(words.distinct).to_numpy() + 1)
        cached_offsets, cached_deltas = from_list_array(
            self._memo.lookup(words.distinct)
        )
        deltas = np.zeros(slot_offsets[-1], np.int32)
        deltas[
            np.arange(len(cached_deltas))
            + (slot_offsets - cached_offsets)[offsets_to_row_indices(cached_offsets)]
        ] = cached_deltas
        offsets, deltas = words.expand(to_list_array(slot_offsets, deltas))
        counts = np.cumsum(deltas, dtype=np.int32)
        counts -= np.repeat(counts[offsets[:-1]], np.diff(offsets))
        is_invalid = self._barred_cuts(words.distinct, slot_offsets)
        return to_list_array(
            offsets,
            pa.array(
                counts,
                mask=(
                    words.expand(to_list_array(slot_offsets, is_invalid))[1]
                    if is_invalid.any()
                    else None
                ),
            ),
        )

    def _steps(self, symbols: WordSymbols) -> pa.ListArray:
        """Return each word's token count delta per slot, up to the last slot that has symbols."""
        counts = self._prefixes.counts(symbols.letters, symbols.ends)
        deltas = counts - np.roll(np.where(symbols.ends, 0, counts), 1)
        word_indices = offsets_to_row_indices(symbols.offsets)
        lengths = np.zeros(len(symbols.offsets) - 1, np.int64)
        np.maximum.at(lengths, word_indices, symbols.reach + 1)
        slot_offsets = lengths_to_offsets(lengths)
        return to_list_array(
            slot_offsets,
            np.bincount(
                slot_offsets[word_indices] + symbols.reach, deltas, slot_offsets[-1]
            ).astype(np.int32),
        )

    def _barred_cuts(self, words: pa.Array, slot_offsets: np.ndarray) -> np.ndarray:
        needs_check = pc.match_substring_regex(words, _CLUSTER_PREFILTER_PATTERN)
        for token in self._added:
            needs_check = pc.or_(needs_check, pc.match_substring(words, token))
        is_invalid = np.zeros(slot_offsets[-1], bool)
        for offset, word in zip(
            slot_offsets[pc.indices_nonzero(needs_check).to_numpy()],
            words.filter(needs_check).to_pylist(),
        ):
            atomic_spans = [
                match
                for match in _GRAPHEME_CLUSTER_PATTERN.finditer(word)
                if not unicodedata.is_normalized("NFC", match[0])
            ]
            atomic_spans += [
                match
                for token in self._added
                for match in regex.finditer(regex.escape(token), word)
            ]
            for match in atomic_spans:
                is_invalid[offset + match.start() + 1 : offset + match.end()] = True
        return is_invalid


class _BoundedCache(dict):
    """A cache that computes values on a miss and evicts all entries when full."""

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        if len(self) > _REMEMBERED_MOVES:
            self.clear()
        return self.setdefault(key, self._compute(key))


class _PrefixCountSolver:
    """Dynamic programming solver. Processes pre-tokens in sorted order to reuse results for common prefixes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        validator = _TokenPairValidator(vocabulary)
        self._ids = len(vocabulary.tokens)
        self._may_follow = _BoundedCache(
            lambda pair: validator.may_follow(*divmod(pair, self._ids))
        )
        # Symbol strings of the tokens that can occur inside a pre-token, and of those that can end one.
        inner, final = (
            {token: chr(code) for code, token in enumerate(row)}
            for row in vocabulary.alphabet.tolist()
        )
        for left, right, token in vocabulary.merges.tolist():
            for token_texts in (inner, final):
                if right in token_texts:
                    token_texts[token] = inner[left] + token_texts[right]
        self._tokens = [
            {text: (token, len(text)) for token, text in token_texts.items()}
            for token_texts in (inner, final)
        ]
        self._beginnings = {
            text[:end]
            for tokens in self._tokens
            for text in tokens
            for end in range(1, len(text) + 1)
        }
        self._moves, self._states = _BoundedCache(self._move), _BoundedCache(
            self._state
        )

    def counts(self, symbols: np.ndarray, is_end: np.ndarray) -> np.ndarray:
        """Return, for each symbol, the token count of its pre-token if truncated after that symbol."""
        offsets = np.append(0, np.flatnonzero(is_end) + 1)
        order = pc.sort_indices(to_blobs(offsets, symbols.astype(np.uint16))).to_numpy()
        lengths = np.diff(offsets)[order]
        depths = np.arange(len(symbols)) - np.repeat(
            lengths_to_offsets(lengths)[:-1], lengths
        )
        source_indices = np.repeat(offsets[order], lengths) + depths
        # A symbol is new unless it lies within the prefix shared with the previous pre-token.
        sorted_symbols = symbols[source_indices]
        indices = np.arange(len(symbols))
        prev_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
        differs = (depths >= prev_lengths) | (
            sorted_symbols != sorted_symbols[indices - prev_lengths]
        )
        is_new = (
            np.maximum.accumulate(np.where(differs, indices, -1)) >= indices - depths
        )
        counts = np.zeros(len(symbols), np.int32)
        counts[is_new] = self._solve(
            sorted_symbols[is_new].tolist(), (depths[is_new] + 1).tolist()
        )
        # Forward-fill the remaining counts from the last new symbol at the same depth.
        by_depth = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        counts[source_indices[by_depth]] = counts[
            by_depth[np.maximum.accumulate(np.where(is_new[by_depth], indices, 0))]
        ]
        return counts

    def _solve(self, symbols: list[int], lengths: list[int]) -> list[int]:
        """Append each symbol to the current prefix of ``length - 1`` symbols and return the token counts."""
        transitions = self._moves
        may_follow = self._may_follow
        vocab_size = self._ids
        final_counts = []
        size = max(lengths, default=0) + 1
        # Indexed by prefix length: the suffix, the last token times ``vocab_size``, and the count if the pre-token continues.
        suffixes = [""] * size
        last_token_keys = [-vocab_size] * size
        inner_counts = [0] * size
        for symbol, length in zip(map(chr, symbols), lengths):
            suffixes[length], inner, final = transitions[suffixes[length - 1] + symbol]
            for token, width in inner:
                if may_follow[last_token_keys[length - width] + token]:
                    last_token_keys[length], inner_counts[length] = (
                        token * vocab_size,
                        inner_counts[length - width] + 1,
                    )
                    break
            for token, width in final:
                if may_follow[last_token_keys[length - width] + token]:
                    final_counts.append(inner_counts[length - width] + 1)
                    break
        return final_counts

    def _move(self, suffix: str) -> tuple[str, list, list]:
        """Return the state for the longest suffix that starts a token. Earlier symbols cannot affect later matches."""
        while suffix not in self._beginnings:
            suffix = suffix[1:]
        return self._states[suffix]

    def _state(self, suffix: str) -> tuple[str, list, list]:
        """Return ``suffix`` and the inner and final tokens it ends with, longest first."""
        candidates = [suffix[start:] for start in range(len(suffix))]
        return suffix, *[
            [tokens[candidate] for candidate in candidates if candidate in tokens]
            for tokens in self._tokens
        ]


class _TokenPairValidator:
    """Checks whether two tokens can be adjacent in a valid encoding."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._parts = [(left, right) for left, right, _ in vocabulary.merges.tolist()]
        self._rank = {pair: rank for rank, pair in enumerate(self._parts)}
        self._made_at = vocabulary.made_at.tolist()
        self._occurs = functools.cache(self._encodes_to_itself)

    def may_follow(self, left: int, right: int) -> bool:
        """Return whether ``right`` can follow ``left``, which is -1 at the start of a pre-token."""
        return self._occurs(right) and (
            left < 0 or self._stay_apart(left, right, math.inf)
        )

    def _encodes_to_itself(self, token: int) -> bool:
        rank = self._made_at[token]
        return rank < 0 or (
            all(map(self._occurs, self._parts[rank]))
            and self._stay_apart(*self._parts[rank], rank)
        )

    def _stay_apart(self, left: int, right: int, rank_limit: float) -> bool:
        """Check that no merge across the token boundary takes priority, undoing adjacent merges in reverse order."""
        while self._rank.get((left, right), math.inf) >= rank_limit:
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            if left_rank > right_rank:
                rank_limit = left_rank
                left = self._parts[left_rank][1]
            elif right_rank >= 0:
                # Ties are broken left to right, so the pair spanning the boundary merges first.
                rank_limit = right_rank + 1
                right = self._parts[right_rank][0]
            else:
                return True
        return False
