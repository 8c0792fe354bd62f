"""Sparse text features built from 64-bit hashes of words and word prefixes.

Prefixes of several lengths let words with the same stem share a weight, in any language and without a stemmer.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from barflow.llm.batches import (
    DictionaryEncodedWords,
    from_blobs,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_list_array,
    mix64,
    split_words,
    hash_strings,
)
from barflow.llm.ordinal import SparseRows
from barflow.models.shards import ship_module_to_executors

ship_module_to_executors(__name__)

# Prefix lengths in bytes. The longest prefix fits in a 64-bit integer.
_STEM_BYTES = np.arange(3, 9)
_PUNCTUATION = r"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~«»‘’“”„…¡¿"""
# Lower bound for length normalisation, so that a single word cannot dominate a short text.
_MIN_WORDS = 100
# Windows overlap by 50%, so any passage of up to half this many words is fully contained in a window.
WINDOW_WORDS = 200


class WordFeatures(NamedTuple):
    """The ``words`` of a batch of texts, with ``offsets`` into ``hashes`` for each distinct word."""

    words: DictionaryEncodedWords
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordFeatures:
        """Hash the words in ``texts`` and their prefixes, ignoring case and surrounding punctuation."""
        words = split_words(texts)
        normalised = pc.utf8_lower(pc.utf8_trim(words.distinct, _PUNCTUATION))
        byte_offsets, raw_bytes = from_blobs(normalised.cast(pa.binary()), np.uint8)
        prefixes = sliding_window_view(np.pad(raw_bytes, (0, 8)), 8)[
            byte_offsets[:-1]
        ].view("<u8")
        prefix_hashes = mix64(prefixes << (64 - 8 * _STEM_BYTES).astype(np.uint64))
        long_enough = np.diff(byte_offsets)[:, None] >= [0, *_STEM_BYTES]
        hashes = np.column_stack([hash_strings(normalised), prefix_hashes])[long_enough]
        return cls(
            words, lengths_to_offsets(long_enough.sum(axis=1)), hashes.view(np.int64)
        )

    def rows(self, feature_hashes: np.ndarray) -> SparseRows:
        """Return one row per text, holding the square roots of the length-normalised counts of ``feature_hashes``."""
        return self._stretches(
            feature_hashes, self.words.offsets[:-1], self.words.offsets[1:]
        )

    def passages(self, feature_hashes: np.ndarray) -> tuple[np.ndarray, SparseRows]:
        """Return per-text offsets and rows as in :meth:`rows`: one for the full text, then one per window if long.

        The windows cover every word. The last is aligned to the end of the text so that all have the same length.
        """
        text_starts = self.words.offsets[:-1]
        lengths = np.diff(self.words.offsets)
        stride = WINDOW_WORDS // 2
        offsets = lengths_to_offsets(
            np.where(lengths > WINDOW_WORDS, -(-lengths // stride), 1)
        )
        text_indices = offsets_to_row_indices(offsets)
        window_indices = np.arange(len(text_indices)) - offsets[text_indices] - 1
        sizes = np.where(window_indices < 0, lengths[text_indices], WINDOW_WORDS)
        starts = text_starts[text_indices] + np.clip(
            window_indices * stride, 0, lengths[text_indices] - sizes
        )
        return offsets, self._stretches(feature_hashes, starts, starts + sizes)

    def _stretches(
        self, feature_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> SparseRows:
        """Build one sparse feature row for each ``[start, end)`` span of words in the batch."""
        columns = pc.index_in(self.hashes, pa.array(feature_hashes))
        match_offsets = lengths_to_offsets(
            columns.is_valid().to_numpy(zero_copy_only=False)
        )[self.offsets]
        match_positions = np.flatnonzero((np.diff(match_offsets) > 0)[self.words.codes])
        lo, hi = np.searchsorted(match_positions, [starts, ends])
        offsets = lengths_to_offsets(hi - lo)
        word_indices = match_positions[
            np.arange(offsets[-1]) + np.repeat(lo - offsets[:-1], hi - lo)
        ]
        matched_words = DictionaryEncodedWords(
            offsets, self.words.codes[word_indices], self.words.distinct
        )
        offsets, columns = matched_words.expand(
            to_list_array(match_offsets, columns.drop_null())
        )
        packed_indices, counts = np.unique(
            offsets_to_row_indices(offsets) << 32 | columns, return_counts=True
        )
        length_norms = np.maximum(ends - starts, _MIN_WORDS) / _MIN_WORDS
        values = np.sqrt(counts / length_norms[packed_indices >> 32])
        return SparseRows(
            len(length_norms),
            len(feature_hashes),
            packed_indices >> 32,
            packed_indices & 0xFFFFFFFF,
            values,
        )
