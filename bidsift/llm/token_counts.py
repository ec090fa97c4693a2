"""Compute exact byte-level BPE token counts for every prefix of a text using dynamic programming.

Dropping the last token of an encoding gives the encoding of the remaining text. A token sequence is a valid encoding
if and only if every adjacent pair is compatible, i.e. encodes to the same two tokens in isolation (Berglund and van
der Merwe, 2023). So exactly one token can end a given prefix: the one compatible with the last token of the prefix
preceding it. The token count is that shorter prefix's count plus one.

Counts are not monotonic, because an extra character can complete a longer token. Once all counts are stored,
truncation and token budget queries are simple lookups.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    get,
    least,
    lit,
    size,
    transform,
    when,
)
from tokenizers.pre_tokenizers import ByteLevel

from bidsift.llm.arrays import RaggedArray, chunk_row_ranges
from bidsift.llm.batches import SLICE_BYTES, map_texts, slice_batches
from bidsift.llm.corpus import select_texts
from bidsift.llm.word_cache import (
    TOKENIZER_SLICE_BYTES,
    WordCache,
    cut_into_words,
    cache_per_worker,
    read_vocabulary,
)
from bidsift.llm.words import is_space
from bidsift.session import Batches

_PAIR_CACHE_SIZE = 1 << 19
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, budget: int = 512, keep_prefixes: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (``n_tokens > budget``) for each input row.

    ``fitting_chars`` is the length of the longest prefix that fits the budget when encoded on its own. With
    ``keep_prefixes``, ``prefix_tokens`` holds the token count after each code point, for later use by
    ``tokens_in_prefix`` and ``longest_prefix_within``.

    No special tokens are added, but a special token's string in a text counts as that token. Null or empty text has
    no tokens. Rows are independent and there is no shuffle, so ids may be null or duplicated. A very long text is
    loaded in full by a single task, and empty input gives an empty result.
    """
    tokenizer_json = read_vocabulary(tokenizer_file)
    _validate_tokenizer(json.loads(tokenizer_json))
    counter = cache_per_worker(docs.sparkSession, tokenizer_json, PrefixCounter)
    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"
    schema += ", prefix_tokens array<int>" * keep_prefixes
    return map_texts(
        select_texts(docs),
        partial(_count_batch_tokens, counter, budget, keep_prefixes),
        schema,
    )


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Look up the token count of the first ``n_chars`` code points (or all, if fewer) in ``prefix_tokens``."""
    return coalesce(
        get("prefix_tokens", least(lit(n_chars), size("prefix_tokens")) - 1), lit(0)
    )


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix within ``budget`` tokens, using ``prefix_tokens``."""
    valid_lengths = transform(
        "prefix_tokens", lambda n_tokens, index: when(n_tokens <= budget, index + 1)
    )
    return coalesce(array_max(valid_lengths), lit(0))


class MergeTable:
    """Dynamic programming table for a single pre-token, represented with one character per byte."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ids = {
            token: vocabulary[token]
            for token in (*ByteLevel.alphabet(), *map("".join, merges))
        }
        self._parts = [(vocabulary[left], vocabulary[right]) for left, right in merges]
        self._ranks = {pair: rank for rank, pair in enumerate(self._parts)}
        self._made_by = {
            vocabulary[left + right]: rank for rank, (left, right) in enumerate(merges)
        }
        self._apart: dict[int, bool] = {}
        self._previous = ""
        self._last_tokens = [-1]
        self._counts = [0]

    def counts(self, pre_token: str) -> list[int]:
        """Return the token count after each byte, reusing entries for the prefix shared with the previous pre-token."""
        if len(pre_token) == 1:
            return [1]
        ids = self._ids
        pair_cache = self._apart
        last_tokens = self._last_tokens
        counts = self._counts
        n_reused = 1
        for char, previous_char in zip(pre_token, self._previous):
            if char != previous_char:
                break
            n_reused += 1
        del last_tokens[n_reused:], counts[n_reused:]
        self._previous = pre_token
        for stop in range(n_reused, len(pre_token) + 1):
            for start in range(stop - 1, -1, -1):
                token = ids.get(pre_token[start:stop])
                if token is not None:
                    is_compatible = pair_cache.get(last_tokens[start] << 32 | token)
                    if (
                        is_compatible
                        or is_compatible is None
                        and self._decide(last_tokens[start], token)
                    ):
                        break
            else:
                raise ValueError(
                    "the tokenizer's merges are not in the order in which BPE learns them"
                )
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts[1:]

    def _decide(self, left: int, right: int) -> bool:
        if len(self._apart) >= _PAIR_CACHE_SIZE:
            self._apart.clear()
        is_compatible = self._apart[left << 32 | right] = left < 0 or self._stay_apart(
            left, right
        )
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo both tokens' merges, latest first, and check that no merge across the boundary would apply earlier."""
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank = self._made_by.get(left, -1)
            right_rank = self._made_by.get(right, -1)
            if left_rank > right_rank:
                rank_limit = left_rank
                left = self._parts[left_rank][1]
            elif right_rank >= 0:
                rank_limit = right_rank + 1
                right = self._parts[right_rank][0]
            else:
                return True
        return False


class PrefixCounter:
    """Counts tokens for every prefix of a text, caching the result for each distinct word."""

    def __init__(self, tokenizer_json: bytes) -> None:
        config = json.loads(tokenizer_json)
        self._table = MergeTable(config["model"])
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._cache = WordCache(self._word_steps, "i2")

    def steps(self, texts: RaggedArray) -> RaggedArray:
        """Return the change in token count at each code point of each text."""
        words, word_offsets = cut_into_words(texts, is_space(texts.values))
        return self._cache.results(words).joined(word_offsets)

    def _word_steps(self, words: list[str]) -> RaggedArray:
        data = RaggedArray.of(pa.array(words, pa.string())).values
        is_char_end = np.append(data[1:] & 0xC0 != 0x80, True)
        counts = RaggedArray.of_lists(list(map(self._word_counts, words)), "i4").where(
            is_char_end
        )
        deltas = np.diff(counts.values, prepend=0)
        deltas[counts.bounds[:-1]] = counts.values[counts.bounds[:-1]]
        return RaggedArray(deltas.astype("i2"), counts.bounds)

    def _word_counts(self, word: str) -> list[int]:
        """Return the token count after each byte. A special token is treated as plain text until its last byte."""
        *parts, tail = self._specials.split(word)
        counts, base_count = [], 0
        for text, special_token in zip(parts[::2], parts[1::2]):
            plain_counts = [
                base_count,
                *self._plain_counts(text + special_token, base_count),
            ]
            base_count = plain_counts[len(text.encode())] + 1
            counts += [*plain_counts[1:-1], base_count]
        return counts + self._plain_counts(tail, base_count)

    def _plain_counts(self, text: str, base_count: int) -> list[int]:
        counts: list[int] = []
        previous_start, previous_base_count = 0, base_count
        for pre_token, (start, stop) in self._split(text):
            prefix_counts = self._table.counts(pre_token)
            if base_count:
                prefix_counts = [base_count + count for count in prefix_counts]
            # Only whitespace runs and contractions are pre-tokenized differently when the text is truncated in them.
            if text[start] == "'" or start and text[start].isspace():
                for end in range(start + 1, min(start + 2, stop) + 1):
                    recount = sum(
                        self._table.counts(part)[-1]
                        for part, _ in self._split(text[previous_start:end])
                    )
                    prefix_counts[len(text[start:end].encode()) - 1] = (
                        previous_base_count + recount
                    )
                total = base_count + self._table.counts(pre_token)[-1]
            else:
                total = prefix_counts[-1]
            counts += prefix_counts
            previous_start, previous_base_count, base_count = start, base_count, total
        return counts


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [model.get(name) for name in _UNSUPPORTED_MODEL_OPTIONS]
    for token in config["added_tokens"]:
        unsupported += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            re.search(r"\s", token["content"]),
        ]
    unsupported += [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("prefix counts need a plain byte-level BPE tokenizer")


def _count_batch_tokens(
    counter: Callable[[], PrefixCounter],
    budget: int,
    keep_prefixes: bool,
    batches: Batches,
) -> Batches:
    for batch in slice_batches(batches, "text", TOKENIZER_SLICE_BYTES):
        texts = RaggedArray.of(batch["text"])
        deltas = counter().steps(texts)
        for start, stop in chunk_row_ranges(deltas.bounds, SLICE_BYTES):
            prefix_counts = [
                np.cumsum(deltas[row], dtype=np.int32) for row in range(start, stop)
            ]
            n_tokens = np.array(
                [counts[-1] if len(counts) else 0 for counts in prefix_counts], np.int64
            )
            columns = {
                "doc_id": batch["doc_id"][start:stop],
                "n_bytes": texts.lengths[start:stop],
                "n_tokens": n_tokens,
                "over_limit": n_tokens > budget,
                "fitting_chars": [
                    np.flatnonzero(counts <= budget).max(initial=-1) + 1
                    for counts in prefix_counts
                ],
            }
            if keep_prefixes:
                columns["prefix_tokens"] = pa.array(prefix_counts, pa.list_(pa.int32()))
            yield pa.record_batch(columns)
