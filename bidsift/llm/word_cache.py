"""Shared tokenizer utilities: broadcasting a vocabulary to executors and caching per-word encodings."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from bidsift.llm.arrays import RaggedArray
from bidsift.llm.words import is_space

Built = TypeVar("Built")

# Larger slices contain more duplicate words, which reduces the number of lookups.
TOKENIZER_SLICE_BYTES = 4 << 20
CACHE_BYTES = 64 << 20


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file. Relative paths are resolved against ``TOKENIZER_DIR``, if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def cache_per_worker(
    spark: SparkSession, payload: bytes, factory: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily evaluates ``factory(payload)`` once per Python worker.

    The payload is broadcast, so executors need no local copy of the file. The instance is cached in the
    broadcast value, which workers retain for as long as their tasks use it.
    """
    broadcast = spark.sparkContext.broadcast({"payload": payload})

    def get_or_create() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["payload"])
        return broadcast.value["built"]

    return get_or_create


def set_tokenizer_threads(n_threads: int) -> None:
    """Set the thread count for the tokenizers library, which sizes its pool on first use in each process."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(n_threads > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(n_threads)


def word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are whitespace, or a comma or period directly after a lowercase ASCII letter."""
    mask = is_space(data)
    mask[1:] |= (
        (data[:-1] >= ord("a"))
        & (data[:-1] <= ord("z"))
        & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
    )
    return mask


def cut_into_words(
    texts: RaggedArray, cuts: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return the words, with leading whitespace preserved, and the index of each text's first word.

    ``cuts`` marks byte positions that the tokenizer never looks back across. A cut is skipped if it could split a
    run of Unicode whitespace or SentencePiece markers, whose UTF-8 lead bytes are C2, E1, E2 or E3.
    """
    starts = np.flatnonzero(cuts)
    prev1, prev2, prev3 = (
        texts.values.take(starts - offset, mode="clip") for offset in (1, 2, 3)
    )
    is_unsafe = is_space(prev1) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    is_boundary = np.append(cuts, True)
    is_boundary[starts[is_unsafe]] = False
    is_boundary[texts.bounds] = True
    bounds = np.flatnonzero(is_boundary)
    return RaggedArray(texts.values, bounds), np.searchsorted(bounds, texts.bounds)


class WordCache:
    """Cache for the numeric results of an expensive per-word function.

    When over capacity, the newer half is evicted, since the words seen first tend to be the most frequent.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], RaggedArray],
        dtype: str,
        capacity: int = CACHE_BYTES,
    ) -> None:
        self._compute = compute
        self._dtype = dtype
        self._capacity = capacity
        self._words = self._results = pa.array([], pa.binary())

    def results(self, words: RaggedArray) -> RaggedArray:
        """Return the results for each word. Cache misses are computed in sorted order, in batches of 4096."""
        while self._words.nbytes + self._results.nbytes > self._capacity and len(
            self._words
        ):
            self._words, self._results = (
                cached[: len(cached) // 2] for cached in (self._words, self._results)
            )
        encoded = words.to_binary().dictionary_encode()
        dictionary_indices = pc.index_in(self._words, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[dictionary_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dictionary_indices.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(encoded.dictionary.take(misses)).to_numpy()]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        batches = (
            new_words[start : start + 4096].cast(pa.string())
            for start in range(0, len(new_words), 4096)
        )
        computed = (
            self._compute(batch.to_numpy(zero_copy_only=False).tolist()).to_binary()
            for batch in batches
        )
        self._results = pa.concat_arrays([self._results, *computed])
        self._words = pa.concat_arrays([self._words, new_words])
        return RaggedArray.of(
            self._results.take(cache_indices).take(encoded.indices), self._dtype
        )
