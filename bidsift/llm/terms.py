"""Extract and count terms: maximal runs of an alphabet's characters, with ASCII letters lowercased."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bidsift.llm.arrays import RaggedArray


def _build_alphabet_mask(ascii_characters: str) -> np.ndarray:
    """Return a mask of the byte values allowed in terms. Non-ASCII bytes are always allowed."""
    return np.array(
        [byte > 0x7F or chr(byte) in ascii_characters for byte in range(256)]
    )


LETTERS = _build_alphabet_mask(string.ascii_letters)
LETTERS_AND_DIGITS = _build_alphabet_mask(string.ascii_letters + string.digits)


@dataclass(frozen=True)
class TermCounts:
    """Sparse term frequencies: ``vocabulary[terms[i]]`` occurs ``counts[i]`` times in text ``texts[i]``.

    Entries are ordered by text. ``lengths`` holds the total number of terms in each text, including repeats.
    """

    vocabulary: pa.Array
    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: np.ndarray, vocabulary: pa.Array | None = None
    ) -> TermCounts:
        """Count the terms in each text, restricted to ``vocabulary`` if given. ``texts`` must not contain nulls."""
        terms, lengths = _split(texts, alphabet)
        row_indices = np.repeat(np.arange(len(lengths)), lengths)
        if vocabulary is None:
            encoded = terms.dictionary_encode()
            vocabulary = encoded.dictionary
            term_ids = encoded.indices.to_numpy()
        else:
            term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
        vocab_size = max(1, len(vocabulary))
        packed_keys, counts = np.unique(
            (row_indices * vocab_size + term_ids)[term_ids >= 0], return_counts=True
        )
        return cls(vocabulary, *np.divmod(packed_keys, vocab_size), counts, lengths)


def _split(texts: pa.Array, alphabet: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all terms in order, and the number of terms in each text."""
    lowercased = RaggedArray.of(pc.ascii_lower(texts))
    is_term_byte = alphabet.take(lowercased.values)
    follows_boundary = np.append(True, ~is_term_byte)
    follows_boundary[lowercased.bounds] = True
    is_start = is_term_byte & follows_boundary[:-1]
    terms = RaggedArray(
        lowercased.values[is_term_byte],
        np.flatnonzero(np.append(is_start[is_term_byte], True)),
    )
    return terms.to_binary().view(pa.string()), np.diff(
        np.searchsorted(np.flatnonzero(is_start), lowercased.bounds)
    )
