"""Test block-based exact deduplication against a brute-force grouping of full texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from bidsift.llm.block_naming import exact_duplicates
from tests.compare import to_multiset
from tests.llm.corpora import (
    make_documents,
    id_sort_key,
    generate_prose,
    with_edge_case_rows,
)


def brute_force_blocks(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), id_sort_key(row[0]))
    ):
        groups[b"".join((text or "").encode().split())].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0, sha256(content).hexdigest())
        for content, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


def test_matches_brute_force_on_edge_cases_skew_and_nearly_identical_long_texts(spark):
    long_text = generate_prose(random.Random(1), 3_000)
    texts = [
        "ab",
        "a b",
        "ab ",
        long_text,
        long_text.replace(" ", "\n"),
        f"{long_text}!",
        f"{long_text[:9_000]}!{long_text[9_001:]}",
    ]
    rows = with_edge_case_rows([*texts, *["the same again"] * 300])
    assert to_multiset(
        exact_duplicates(make_documents(spark, rows)).drop("identity", "doc_key")
    ) == brute_force_blocks(rows)


def test_identities_are_independent_of_hashing_and_partitioning(shuffling):
    rng = random.Random(2)
    rows = [
        (doc_id, "".join(rng.choices("aaab ", k=rng.randrange(12))))
        for doc_id in range(1_500)
    ]
    docs = make_documents(shuffling, rows)
    actual, repartitioned = (
        exact_duplicates(df, block_bytes=3, lanes=1)
        for df in (docs, docs.repartition(7))
    )
    assert to_multiset(actual.drop("identity", "doc_key")) == brute_force_blocks(rows)
    assert to_multiset(actual) == to_multiset(repartitioned)


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicates(make_documents(spark, [])).collect() == []


def test_rejects_zero_block_bytes(spark):
    with pytest.raises(ValueError, match="block_bytes"):
        exact_duplicates(make_documents(spark, []), block_bytes=0)
