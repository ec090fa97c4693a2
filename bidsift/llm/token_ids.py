"""Encode corpora as token ids with the tokenizers library, tokenizing each distinct word only once per worker."""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from bidsift.llm.arrays import RaggedArray
from bidsift.llm.batches import map_texts, slice_batches
from bidsift.llm.word_cache import (
    TOKENIZER_SLICE_BYTES,
    WordCache,
    cut_into_words,
    cache_per_worker,
    read_vocabulary,
    set_tokenizer_threads,
    word_boundary_mask,
)
from bidsift.session import Batches

# Used to check that word-by-word encoding gives the same ids as encoding the full text.
_PROBE_TEXT = "Don't pack  12,345 Naïve words.\n\nTry,\tagain... or e.g. stop! "
_PLAIN_WORD = re.compile(" [a-z]+")


def with_token_ids(
    texts: DataFrame, tokenizer_file: str, end_id: int, word_by_word: bool
) -> tuple[DataFrame, str]:
    """Replace ``text`` with ``n_tokens`` and binary ``ids``. Also return the narrowest dtype that fits the ids."""
    tokenizer_json = read_vocabulary(tokenizer_file)
    spark = texts.sparkSession
    build_encoder = partial(Encoder, end_id=end_id, word_by_word=word_by_word)
    schema = f"{texts.drop('text').schema.toDDL()}, n_tokens long, ids binary"
    return (
        map_texts(
            texts,
            partial(
                _encode_batches, cache_per_worker(spark, tokenizer_json, build_encoder)
            ),
            schema,
        ),
        build_encoder(tokenizer_json).dtype,
    )


class Encoder:
    """Encodes each text as token ids followed by ``end_id``.

    Raises ``ValueError`` if ``word_by_word`` is set and the tokenizer cannot encode words independently.
    """

    def __init__(self, tokenizer_json: bytes, end_id: int, word_by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._word_by_word = word_by_word
        self._has_bare_words = word_by_word and _has_bare_words(self._tokenizer)
        self.dtype = (
            "<u2"
            if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )
        self._cache = WordCache(self._ids, self.dtype)
        probe = _PROBE_TEXT + " ".join(_added_tokens(self._tokenizer))
        expected_ids = [
            *self._tokenizer.encode(probe, add_special_tokens=False).ids,
            end_id,
        ]
        if self.encode(RaggedArray.of(pa.array([probe])))[0].tolist() != expected_ids:
            raise ValueError("this tokenizer cannot be applied word by word")

    def encode(self, texts: RaggedArray) -> RaggedArray:
        if self._has_bare_words:
            texts = RaggedArray(_normalize_word_starts(texts.values), texts.bounds)
        words, word_offsets = cut_into_words(
            texts, word_boundary_mask(texts.values) & self._word_by_word
        )
        return self._cache.results(words).joined(word_offsets).ending_in(self._end_id)

    def _ids(self, words: list[str]) -> RaggedArray:
        """Encode words, skipping normalization and pre-tokenization for those that need neither.

        These steps cost twice as much as the model itself.
        """
        fast_path_mask = [
            self._has_bare_words and _PLAIN_WORD.fullmatch(word) for word in words
        ]
        slow_path_words = [
            word
            for word, use_fast_path in zip(words, fast_path_mask)
            if not use_fast_path
        ]
        encodings = iter(
            self._tokenizer.encode_batch_fast(slow_path_words, add_special_tokens=False)
        )
        tokenize = self._tokenizer.model.tokenize
        ids = [
            (
                [token.id for token in tokenize(word[1:])]
                if use_fast_path
                else next(encodings).ids
            )
            for word, use_fast_path in zip(words, fast_path_mask)
        ]
        return RaggedArray.of_lists(ids, self.dtype)


def _added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _has_bare_words(tokenizer: Tokenizer) -> bool:
    """Return whether words of ASCII letters reach the model unsplit, lowercased and without leading whitespace."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    if None in (normalizer, pre_tokenizer) or any(
        re.search(r"^[A-Za-z]|\s", token) for token in _added_tokens(tokenizer)
    ):
        return False
    pre_tokens = pre_tokenizer.pre_tokenize_str(
        normalizer.normalize_str(f"a\n{string.ascii_letters} Z")
    )
    return [pre_token for pre_token, _ in pre_tokens] == [
        "a",
        string.ascii_letters.lower(),
        "z",
    ]


def _normalize_word_starts(data: np.ndarray) -> np.ndarray:
    """Replace newlines with spaces and lowercase the ASCII letter after each space, leaving fewer distinct words."""
    data = np.where(data == ord("\n"), np.uint8(ord(" ")), data)
    data[1:][
        (data[:-1] == ord(" ")) & (data[1:] >= ord("A")) & (data[1:] <= ord("Z"))
    ] += ord("a") - ord("A")
    return data


def _encode_batches(encoder: Callable[[], Encoder], batches: Batches) -> Batches:
    set_tokenizer_threads(1)
    for batch in slice_batches(batches, "text", TOKENIZER_SLICE_BYTES):
        ids = encoder().encode(RaggedArray.of(batch["text"]))
        passthrough_columns = {
            name: batch[name] for name in batch.column_names if name != "text"
        }
        yield pa.record_batch(
            {**passthrough_columns, "n_tokens": ids.lengths, "ids": ids.to_binary()}
        )
