"""Tests for prefix token counts, checked by encoding every prefix with the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bidsift.llm.arrays import RaggedArray
from bidsift.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from bidsift.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix_within,
    tokens_in_prefix,
)
from bidsift.llm.word_cache import read_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    generate_tokenizer_edge_cases,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_buffer(read_vocabulary(COUNTING_TOKENIZER))


def prefix_counts(tokenizer, text):
    return list(
        map(
            len,
            tokenizer.encode_batch_fast([text[: end + 1] for end in range(len(text))]),
        )
    )


def test_prefix_counts_match_reference_tokenizer(tokenizer):
    rng = random.Random(1)
    concatenated_tokens = [
        tokenizer.decode(rng.choices(range(50_256), k=4)).replace(" ", "")
        for _ in range(1_500)
    ]
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        *generate_tokenizer_edge_cases(rng, 3_000),
        *concatenated_tokens,
        generate_prose(rng, 100),
    ]
    deltas_per_text = PrefixCounter(read_vocabulary(COUNTING_TOKENIZER)).steps(
        RaggedArray.of(pa.array(texts))
    )
    for text, deltas in zip(texts, deltas_per_text):
        assert np.cumsum(deltas).tolist() == prefix_counts(tokenizer, text), repr(text)


def test_counts_match_reference_tokenizer_for_every_vocabulary_token(tokenizer):
    texts = tokenizer.decode_batch([[token_id] for token_id in range(50_256)])
    deltas_per_text = PrefixCounter(read_vocabulary(COUNTING_TOKENIZER)).steps(
        RaggedArray.of(pa.array(texts))
    )
    assert [deltas.sum() for deltas in deltas_per_text] == list(
        map(len, tokenizer.encode_batch_fast(texts))
    )


def test_counts_tokens_in_edge_case_rows_and_long_texts(spark, tokenizer):
    rng = random.Random(2)
    rows = with_edge_case_rows(
        [
            generate_prose(rng, 200_000),
            generate_prose(rng, 5_000).replace(" ", ""),
            " a" * 512,
            " a" * 513,
        ]
    )
    totals = [len(tokenizer.encode(text or "")) for _, text in rows]
    expected = [
        (doc_id, len((text or "").encode()), total, total > 512)
        for (doc_id, text), total in zip(rows, totals)
    ]
    assert (
        count_tokens(make_documents(spark, rows), COUNTING_TOKENIZER)
        .drop("fitting_chars")
        .collect()
        == expected
    )
    assert count_tokens(make_documents(spark, []), COUNTING_TOKENIZER).collect() == []


def test_persisted_counts_support_token_budget_queries_without_tokenizer(
    spark, tokenizer, tmp_path
):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "an internationalization of responsibilities"
    ]
    docs = make_documents(spark, list(enumerate(texts)))
    count_tokens(docs, COUNTING_TOKENIZER, budget=2, keep_prefixes=True).write.parquet(
        str(tmp_path / "counts")
    )
    query_cols = [
        "fitting_chars",
        longest_prefix_within(2),
        longest_prefix_within(5),
        tokens_in_prefix(9),
    ]
    for doc_id, *actual in (
        spark.read.parquet(str(tmp_path / "counts"))
        .select("doc_id", *query_cols)
        .collect()
    ):
        counts = [0, *prefix_counts(tokenizer, texts[doc_id])]
        max_prefix_lengths = [
            max(length for length, count in enumerate(counts) if count <= budget)
            for budget in (2, 2, 5)
        ]
        assert actual == [*max_prefix_lengths, counts[:10][-1]]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_documents(spark, []), PACKING_TOKENIZER)
