"""Word splitting on ASCII whitespace: space and the control characters from tab to carriage return."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bidsift.llm.arrays import RaggedArray, hash_spans


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes. These never occur inside a multi-byte UTF-8 character."""
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


@dataclass(frozen=True)
class WordOffsets:
    """Byte offsets of the words in a batch of texts. Text ``i`` has word indices ``bounds[i]:bounds[i + 1]``."""

    texts: RaggedArray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordOffsets:
        """ASCII-lowercase the texts and compute their word offsets. The input must not contain nulls."""
        lowered = RaggedArray.of(pc.ascii_lower(texts))
        in_word = ~is_space(lowered.values)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[lowered.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
        return cls(
            lowered,
            starts,
            inclusive_ends + 1 - starts,
            np.searchsorted(starts, lowered.bounds),
        )

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word, grouped by text."""
        return RaggedArray(
            hash_spans(self.texts.values, self.starts, self.lengths), self.bounds
        )
