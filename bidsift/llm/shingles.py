"""Convert texts to sets of word shingles, each represented by a 64-bit hash."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from bidsift.llm.arrays import RaggedArray, mix64, positions_within_rows
from bidsift.llm.words import WordOffsets


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct hashes of each text's ``width``-word shingles, in ascending order.

    A text with fewer than ``width`` words becomes a single shingle, and a text with no words has no shingles.
    """
    word_hashes = WordOffsets.of(texts).hashes()
    n_shingles = np.maximum(word_hashes.lengths - width + 1, word_hashes.lengths > 0)
    starts = np.repeat(word_hashes.bounds[:-1], n_shingles) + positions_within_rows(
        n_shingles
    )
    n_words = np.repeat(word_hashes.lengths, n_shingles)
    hashes = word_hashes.values[starts]
    for offset in range(1, width):
        hashes = mix64(hashes) + word_hashes.values.take(
            starts + offset, mode="clip"
        ) * (offset < n_words)

    shingles = RaggedArray.of_lengths(hashes, n_shingles)
    for row in shingles:
        row.sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[shingles.bounds] = True
    return shingles.where(is_first_occurrence[:-1])
