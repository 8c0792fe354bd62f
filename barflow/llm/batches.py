"""Vectorised text processing within a Spark task, in blocks of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from barflow.llm.text import or_empty
from barflow.models.shards import ship_module_to_executors

ship_module_to_executors(__name__)

BLOCK_BYTES = 2 << 20
_SPACE, _TAB, _CARRIAGE_RETURN = 0x20, 0x09, 0x0D

BlockFunction = Callable[[pa.Array], pa.Array]


def map_texts(
    text: Column | str,
    start: Callable[[], BlockFunction],
    kind: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply a block function to ``text`` in an Arrow UDF, returning a column of data type ``kind``.

    Each task calls the factory ``start`` once to create its block function. In that function's input, nulls are
    replaced with empty strings and invalid UTF-8 bytes with U+FFFD.
    """

    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_fn = start()
        for texts in batches:
            for block_slice in slices(pc.binary_length(texts).to_numpy(), block_bytes):
                yield block_fn(texts[block_slice].cast(pa.string()))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with borrowed_memory():
            yield from process_blocks(batches)

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for a filter on its result.
    return arrow_udf(compute, kind).asNondeterministic()(
        make_valid_utf8(or_empty(text))
    )


@contextmanager
def borrowed_memory() -> Iterator[None]:
    """Use the system memory pool so Arrow and NumPy share freed memory, and release unused memory on exit.

    Arrow's default allocator retains freed memory. Spark reuses Python workers, so each worker would otherwise
    hold the peak allocations of both libraries through all later stages and jobs.
    """
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    original_pool.release_unused()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        # Order matters: release_unused() acts on the current default pool, whichever pool it is called on.
        system_pool.release_unused()
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()


def slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices whose total size exceeds ``limit`` by at most one item."""
    boundaries = (np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1).tolist()
    return [
        slice(start, end)
        for start, end in zip([0, *boundaries], [*boundaries, len(sizes)])
    ]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    lists: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of a list array. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), pc.list_flatten(lists).to_numpy(
        zero_copy_only=False
    )


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate(
            [[len(sorted_values) > 0], sorted_values[1:] != sorted_values[:-1]]
        )
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


class DictionaryEncodedWords(NamedTuple):
    """Texts stored as indices into a dictionary of distinct words, so each word is processed once per block."""

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def where(self, dictionary_mask: np.ndarray) -> DictionaryEncodedWords:
        """Keep only occurrences of the distinct words selected by ``dictionary_mask``."""
        mask = dictionary_mask[self.codes]
        return DictionaryEncodedWords(
            lengths_to_offsets(mask)[self.offsets], self.codes[mask], self.distinct
        )

    def expand(self, values_by_word: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word with its list in ``values_by_word`` and return per-text offsets and flattened values."""
        offsets, values = from_list_array(values_by_word.take(self.codes))
        return offsets[self.offsets], values


def split_at_spaces(texts: pa.Array) -> DictionaryEncodedWords:
    """Split on each ASCII whitespace character. Consecutive delimiters produce empty words."""
    offsets, raw = from_blobs(texts.cast(pa.binary()), np.uint8)
    normalised = np.where(
        (raw >= _TAB) & (raw <= _CARRIAGE_RETURN), np.uint8(_SPACE), raw
    )
    word_lists = pc.split_pattern(to_blobs(offsets, normalised).view(pa.string()), " ")
    encoded = word_lists.flatten().dictionary_encode()
    return DictionaryEncodedWords(
        word_lists.offsets.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary
    )


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split on ASCII whitespace and drop empty words."""
    words = split_at_spaces(texts)
    return words.where(pc.binary_length(words.distinct).to_numpy() > 0)


def to_blobs(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack a ragged array into one binary value per row, so Spark transfers it without per-element overhead."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of :func:`to_blobs` into offsets and values."""
    values = np.frombuffer(b"".join(blobs.to_numpy(zero_copy_only=False)), dtype)
    return (
        lengths_to_offsets(pc.binary_length(blobs).to_numpy()) // values.itemsize,
        values,
    )
