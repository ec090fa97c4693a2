"""Test the array helpers against plain Python equivalents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from bidsift.llm.arrays import RaggedArray
from bidsift.llm.batches import slice_batches
from bidsift.llm.shingles import shingle_sets
from bidsift.llm.word_cache import WordCache
from bidsift.llm.words import WordOffsets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_prose,
    generate_tokenizer_edge_cases,
    split_words,
)

TEXTS = [
    *filter(None, EDGE_CASE_TEXTS),
    "",
    *generate_tokenizer_edge_cases(random.Random(0), 300),
    "abcdefgh12345678 12345678abcdefgh a a\x00",
    "",
]


def test_word_hashes_are_equal_iff_words_are_equal():
    hashes = WordOffsets.of(pa.array(TEXTS)).hashes()
    assert hashes.lengths.tolist() == [len(split_words(text)) for text in TEXTS]
    words = [word for text in TEXTS for word in split_words(text)]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


def test_shingle_sets_are_independent_of_batching():
    batched = shingle_sets(pa.array(TEXTS), 3)
    assert [row.tolist() for row in batched] == [
        shingle_sets(pa.array([text]), 3)[0].tolist() for text in TEXTS
    ]


def test_slice_batches_preserves_rows_and_isolates_oversized_row():
    texts = ["ab", "", "c" * 50, "de", "fg", "hi"]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], "text", 4)
    ]
    assert slices == [["ab", ""], ["c" * 50], ["de", "fg"], ["hi"]]


def test_word_cache_computes_each_word_once_and_is_correct_after_eviction():
    computed_words = []

    def to_code_points(words):
        computed_words.extend(words)
        return RaggedArray.of_lists([list(map(ord, word)) for word in words], "i4")

    batches = [generate_prose(random.Random(seed), 400).split() for seed in range(6)]
    for capacity in (1_000, 1 << 20):
        computed_words.clear()
        cache = WordCache(to_code_points, "i4", capacity)
        for words in batches:
            assert [
                "".join(map(chr, row))
                for row in cache.results(RaggedArray.of(pa.array(words)))
            ] == words
    assert sorted(computed_words) == np.unique(sum(batches, [])).tolist()
