"""Tests for closed syncmer selection and positional matching."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from bidsift.llm.arrays import RaggedArray, mix64
from bidsift.llm.syncmers import Syncmers, fingerprint_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_edge_case_rows,
)


def anchors(*texts, syncmers=Syncmers()):
    return list(syncmers.anchors(RaggedArray.of(pa.array(texts))))


@pytest.mark.parametrize(("k", "s"), [(32, 8), (7, 3), (2, 1)])
def test_anchors_are_kmers_with_minimal_smer_at_either_end(k, s):
    def hash_smer(smer):
        return int(mix64(np.frombuffer(smer.rjust(8, b"\0"), "<u8"))[0]) >> 32

    texts = [generate_prose(random.Random(1), 200), *filter(None, EDGE_CASE_TEXTS)]
    for text, actual in zip(
        map(str.encode, texts), anchors(*texts, syncmers=Syncmers(k, s))
    ):
        hashes = [
            hash_smer(text[start : start + s]) for start in range(len(text) - s + 1)
        ]
        windows = {
            start: hashes[start : start + k - s + 1]
            for start in range(len(text) - k + 1)
        }
        expected_offsets = [
            start
            for start, window in windows.items()
            if min(window) in (window[0], window[-1])
        ]
        assert (actual % 2**32).tolist() == (expected_offsets or [0])


def test_shared_passage_of_minimum_length_matches_at_correct_offset():
    rng, syncmers = random.Random(2), Syncmers()
    for _ in range(200):
        passage = "".join(rng.choices("abcdefgh", k=2 * syncmers.k - syncmers.s - 1))
        left_prefix = "X" * rng.randrange(50)
        right_prefix = "Y" * rng.randrange(50)
        similarity, spans = syncmers.match(
            *anchors(f"{left_prefix}{passage}!", f"{right_prefix}{passage}?")
        )
        assert similarity > 0
        assert {right_start - left_start for left_start, right_start, _ in spans} == {
            len(right_prefix) - len(left_prefix)
        }


def test_swapped_halves_yield_two_spans_and_similarity_reflects_overlap():
    first, second, third = (
        generate_prose(random.Random(seed), 2_000) for seed in range(3)
    )
    original, swapped, half_shared, unrelated = anchors(
        first + second, second + first, first + third, third
    )
    similarity, spans = Syncmers().match(original, swapped)
    assert similarity > 0.99
    assert len(spans) == 2
    for left_start, right_start, length in spans:
        assert (first + second).encode()[left_start:][:length] == (
            second + first
        ).encode()[right_start:][:length]
    assert Syncmers().match(original, half_shared)[0] == pytest.approx(1 / 3, abs=0.03)
    assert Syncmers().match(original, unrelated)[0] == 0


def test_edge_case_fingerprints_are_equal_iff_texts_are_equal(spark):
    rows = with_edge_case_rows(
        [generate_prose(random.Random(size), size) for size in (10, 100, 300_000)]
    )
    docs = make_documents(spark, rows).withColumns(
        {"own": col("text"), "nothing": lit(None)}
    )
    actual = fingerprint_documents(
        docs, {"same": "text", "empty": "nothing"}, keep=["doc_id", "own"]
    ).collect()
    assert [(row.doc_id, row.own) for row in actual] == rows
    pairs = {(row.own or "", row.fingerprint) for row in actual}
    assert len(pairs) == len(dict(pairs)) == len({row.fingerprint for row in actual})
    for row in actual:
        assert (row.near_same, row.near_empty, row.empty_fingerprint) == (
            1,
            not row.own,
            "",
        )
        assert (
            Syncmers().match_fingerprints(row.fingerprint, row.same_fingerprint)[0] == 1
        )


def test_empty_input_yields_no_fingerprints(spark):
    assert fingerprint_documents(make_documents(spark, [])).collect() == []
