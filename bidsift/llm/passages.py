"""Represent texts as bags of passages, with vocabulary-free features for any whitespace-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from bidsift.llm.arrays import RaggedArray, mix64, positions_within_rows, running_total
from bidsift.llm.words import WordOffsets

PASSAGE_WORDS = 48
# ASCII character classes whose frequencies are measured. Other control characters and non-ASCII bytes add two more.
_CHARACTER_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
_N_KINDS = len(_CHARACTER_KINDS) + 2
_N_LENGTHS = 12
_N_WORD_BUCKETS = 32
N_FEATURES = _N_KINDS + _N_LENGTHS + _N_WORD_BUCKETS + 3


def passage_features(texts: pa.Array) -> RaggedArray:
    """Return a vector of ``N_FEATURES`` for each passage of each text. A text with no words has one passage.

    The features are the relative frequencies of character classes, word lengths and word hash buckets, the passage
    length relative to ``PASSAGE_WORDS``, the fraction of its words repeated within the passage, and the fraction of
    its word trigrams repeated within the text.
    """
    words = WordOffsets.of(texts)
    hashes = words.hashes()
    n_passages = np.maximum(1, -(-hashes.lengths // PASSAGE_WORDS))
    bounds = running_total(n_passages)
    text_ids = hashes.owners()
    positions = positions_within_rows(hashes.lengths)
    passage_ids = (
        bounds[text_ids] + positions * n_passages[text_ids] // hashes.lengths[text_ids]
    )
    n_words = np.bincount(passage_ids, minlength=bounds[-1])

    text_bytes = RaggedArray.of(texts)
    byte_offsets = np.append(words.starts, 0)[running_total(n_words)]
    byte_offsets[bounds] = text_bytes.bounds
    word_keys = mix64(hashes.values) + passage_ids.view(np.uint64)
    trigrams = mix64(
        mix64(mix64(np.roll(hashes.values, 2)) + np.roll(hashes.values, 1))
        + hashes.values
    )
    trigram_keys = np.where(
        positions >= 2, trigrams, mix64(positions.view(np.uint64))
    ) + text_ids.view(np.uint64)
    features = [
        _kind_frequencies(
            _build_byte_kind_table().take(text_bytes.values),
            _N_KINDS,
            np.diff(byte_offsets),
        ),
        _kind_frequencies(
            np.minimum(words.lengths // 2, _N_LENGTHS - 1), _N_LENGTHS, n_words
        ),
        _kind_frequencies(
            (hashes.values % _N_WORD_BUCKETS).view(np.int64), _N_WORD_BUCKETS, n_words
        ),
        n_words[:, None] / PASSAGE_WORDS,
        *(
            _kind_frequencies(_is_repeated(keys), 2, n_words)[:, 1:]
            for keys in (word_keys, trigram_keys)
        ),
    ]
    return RaggedArray(np.sqrt(np.hstack(features), dtype=np.float32), bounds)


def _build_byte_kind_table() -> np.ndarray:
    kinds = (np.arange(256) > 127).astype(np.uint8)
    for kind, characters in enumerate(_CHARACTER_KINDS, 2):
        kinds[list(characters.encode())] = kind
    return kinds


def _kind_frequencies(
    kinds: np.ndarray, n_kinds: int, group_sizes: np.ndarray
) -> np.ndarray:
    """Return the relative frequency of each kind within consecutive groups of the given sizes."""
    bins = np.repeat(np.arange(len(group_sizes)) * n_kinds, group_sizes)
    bins += kinds
    return (
        np.bincount(bins, minlength=len(group_sizes) * n_kinds).reshape(-1, n_kinds)
        / np.maximum(group_sizes, 1)[:, None]
    )


def _is_repeated(keys: np.ndarray) -> np.ndarray:
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1
