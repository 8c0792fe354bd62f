"""Sets of word shingles, as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barflow.llm.batches import (
    offsets_to_row_indices,
    find_run_starts,
    mix64,
    split_words,
    hash_strings,
)
from barflow.models.shards import ship_module_to_executors

ship_module_to_executors(__name__)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, after ASCII lower-casing.

    A text shorter than ``width`` words yields one shingle of all its words. A text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text still fills one complete shingle.
    starts = words.offsets + (width - 1) * np.arange(len(words.offsets))
    padded = np.zeros(starts[-1] + width, np.uint64)
    positions = np.arange(len(words.codes)) + (width - 1) * offsets_to_row_indices(
        words.offsets
    )
    padded[positions] = hash_strings(words.distinct)[words.codes]
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes = mix64(hashes + padded[shift : shift + len(hashes)])
    lengths = np.diff(words.offsets)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    )
    return [shingles[find_run_starts(shingles)] for shingles in sorted_hashes]
