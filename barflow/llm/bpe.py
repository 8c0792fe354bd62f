"""Byte-pair encoding (BPE) backed by a pair occurrence index, and the corresponding decoder.

Each task concatenates the distinct words in its partition and indexes every mergeable adjacent pair by merge
rank. Active ranks are applied once each, in ascending order, to all their positions at once, and only the pairs
adjacent to merged positions are reindexed. No shuffle is required.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from barflow.llm.batches import (
    BLOCK_BYTES,
    map_texts,
    lengths_to_offsets,
    to_list_array,
    find_run_starts,
    slices,
    split_at_spaces,
)
from barflow.llm.columns import with_struct_fields
from barflow.llm.vocabulary import (
    WordSymbols,
    Vocabulary,
    WordCache,
    build_byte_to_unicode_table,
)
from barflow.models.shards import ship_module_to_executors

ship_module_to_executors(__name__)

# Each rank costs a few array operations per block, so use larger blocks to amortise the overhead.
_INDEXED_BYTES = 4 * BLOCK_BYTES
_NONE = -1


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids``, matching the ``tokenizers`` library without special tokens, truncation or padding.

    Added tokens that appear in the text are encoded as those tokens. Null or empty text produces an empty list,
    and there is no length limit. When pairs of the same rank overlap, the leftmost is merged first.
    """
    token_ids = map_texts(
        text_col, lambda: Encoder(vocabulary), "array<int>", _INDEXED_BYTES
    )
    return docs.withColumn("token_ids", token_ids)


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode the token ids in ``ids_col`` into a ``decoded`` column, preserving special tokens.

    If the vocabulary has no decoder, tokens are joined with spaces. Null and unknown ids are skipped, and a null
    list decodes to an empty string.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(vocabulary)
        for id_lists in batches:
            for block_slice in slices(
                pc.list_value_length(id_lists).fill_null(0).to_numpy(), BLOCK_BYTES
            ):
                yield decoder(id_lists[block_slice])

    return docs.withColumn("decoded", arrow_udf(decode_batches, "string")(ids_col))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF to avoid a second transfer to the Python worker."""

    def create_block_fn():
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            token_ids = encoder(texts)
            return pa.StructArray.from_arrays(
                [token_ids, decoder(token_ids)], ["token_ids", "decoded"]
            )

        return encode_and_decode

    return with_struct_fields(
        docs,
        map_texts(
            text_col,
            create_block_fn,
            "token_ids array<int>, decoded string",
            _INDEXED_BYTES,
        ),
    )


class Encoder:
    """Encodes a partition's texts into lists of token ids, one block at a time."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        keys = self._pair_keys(vocabulary.merges[:, 0], vocabulary.merges[:, 1])
        self._ranks = np.append(np.argsort(keys), _NONE).astype(np.int32)
        self._keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        self._memo = WordCache(vocabulary, self._merge)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if not self._vocabulary.drops_spaces:
            # This vocabulary keeps whitespace in its tokens, so index whole texts, in smaller blocks.
            chunks = slices(pc.binary_length(texts).to_numpy(), BLOCK_BYTES // 2)
            return pa.concat_arrays(
                [self._merge(self._vocabulary.spell(texts[chunk])) for chunk in chunks]
            )
        words = split_at_spaces(texts)
        return to_list_array(*words.expand(self._memo.lookup(words.distinct)))

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or -1 if it has no merge rule."""
        keys = self._pair_keys(left, right)
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NONE)

    @staticmethod
    def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _merge(self, word_symbols: WordSymbols) -> pa.ListArray:
        symbols = self._vocabulary.alphabet[
            word_symbols.ends.astype(np.int8), word_symbols.letters
        ]
        index = _PairIndex(self, symbols, word_symbols.ends)
        for rank, positions in index.ascending():
            index.merge(positions, *self._vocabulary.merges[rank].tolist())
        is_valid = symbols != _NONE
        return to_list_array(
            lengths_to_offsets(is_valid)[word_symbols.offsets], symbols[is_valid]
        )


class _PairIndex:
    """A doubly linked list of symbols, updated in place, with mergeable pair positions indexed by rank.

    Uses lazy deletion: a position invalidated by a merge stays in the index and is skipped when its rank is processed.
    """

    def __init__(
        self, encoder: Encoder, symbols: np.ndarray, is_word_end: np.ndarray
    ) -> None:
        self._rank_of = encoder.rank_of
        self._symbols = symbols
        positions = np.arange(len(symbols), dtype=np.int32)
        self._next = np.where(is_word_end, _NONE, positions + 1)
        self._previous = np.where(np.roll(is_word_end, 1), _NONE, positions - 1)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._enter(positions[~is_word_end])

    def ascending(self) -> Iterator[tuple[int, np.ndarray]]:
        while self._active:
            rank = heapq.heappop(self._active)
            yield rank, np.concatenate(self._positions.pop(rank))

    def merge(
        self, positions: np.ndarray, left_id: int, right_id: int, merged_id: int
    ) -> None:
        symbols = self._symbols
        positions = positions[
            (symbols[positions] == left_id)
            & (symbols[self._next[positions]] == right_id)
        ]
        if not len(positions):
            return
        if left_id == right_id:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = self._next[positions]
        symbols[positions], symbols[right_positions] = merged_id, _NONE
        self._next[positions] = self._next[right_positions]
        with_successor = positions[self._next[positions] != _NONE]
        self._previous[self._next[with_successor]] = with_successor
        previous = self._previous[positions]
        # Skip predecessors merged in this step, since they are already in with_successor.
        self._enter(
            np.concatenate(
                [
                    with_successor,
                    previous[(previous != _NONE) & (symbols[previous] != merged_id)],
                ]
            )
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs by keeping every other position in each run of equal symbols, leftmost first."""
        indices = np.arange(len(positions))
        overlaps_previous = np.concatenate(
            [[False], self._next[positions[:-1]] == positions[1:]]
        )
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices)))
            % 2
            == 0
        ]

    def _enter(self, positions: np.ndarray) -> None:
        ranks = self._rank_of(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        order = np.argsort(ranks)[np.count_nonzero(ranks == _NONE) :]
        positions, ranks = positions[order], ranks[order]
        starts = find_run_starts(ranks).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:end])


class Decoder:
    """Decodes lists of token ids into strings."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._byte_level = vocabulary.decoder == "ByteLevel"
        char_to_byte = {
            character: byte
            for byte, character in enumerate(build_byte_to_unicode_table())
        }

        def token_to_bytes(token: str) -> bytes:
            is_byte_encoded = self._byte_level and all(
                character in char_to_byte for character in token
            )
            return (
                bytes(map(char_to_byte.get, token))
                if is_byte_encoded
                else token.encode()
            )

        self._contents = pa.array(
            [token and token_to_bytes(token) for token in [*vocabulary.tokens, None]],
            pa.binary(),
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(_NONE).to_numpy()
        unknown_index = len(self._contents) - 1
        token_bytes = self._contents.take(
            np.where((ids < 0) | (ids > unknown_index), unknown_index, ids)
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if token_bytes.null_count:
            offsets = lengths_to_offsets(
                token_bytes.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            to_list_array(offsets, token_bytes.drop_null()),
            b"" if self._byte_level else b" ",
        )
        if self._byte_level:
            return pa.array(
                [raw.decode(errors="replace") for raw in joined.to_pylist()],
                pa.string(),
            )
        return joined.cast(pa.string())
