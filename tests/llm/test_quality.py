"""Test the attention model's gradients and its accuracy on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from bidsift.llm.arrays import RaggedArray
from bidsift.llm.attention import GatedAttention
from bidsift.llm.passages import PASSAGE_WORDS, passage_features
from bidsift.llm.quality import fit_quality_model, score_quality
from bidsift.llm.queries import predict_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_edge_case_rows,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = RaggedArray.of_lengths(rng.normal(size=(9, 5)), [1, 3, 5])
    labels = np.array([1, 0, 0.5])
    model = GatedAttention.untrained(np.zeros(5), np.ones(5))
    model.weights["output"] += rng.normal(size=model.weights["output"].shape)

    def compute_perturbed_loss(name, step):
        scores = GatedAttention(
            model.centre,
            model.spread,
            {**model.weights, name: model.weights[name] + step},
        )
        scores = scores.forward(bags).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in model.gradients(bags, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (
            compute_perturbed_loss(name, step) - compute_perturbed_loss(name, -step)
        ) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_passage_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_prose(random.Random(0), 500),
        "",
    ]
    for text, features in zip(texts, passage_features(pa.array(texts))):
        assert np.array_equal(features, passage_features(pa.array([text]))[0])


def test_attention_locates_corrupted_passage_from_document_labels(spark):
    rng = random.Random(1)
    rows = []
    corrupted_index = {}
    for doc_id in range(600):
        passages = [
            generate_prose(rng, PASSAGE_WORDS) for _ in range(rng.randint(2, 25))
        ]
        if doc_id % 3 == 0:
            corrupted_index[doc_id] = rng.randrange(len(passages))
            passages[corrupted_index[doc_id]] = passages[
                corrupted_index[doc_id]
            ].replace(" ", "$$ ")
        rows.append((doc_id, " ".join(passages)))
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id not in corrupted_index)) for doc_id in range(400)],
        LABELS_SCHEMA,
    )
    model = fit_quality_model(
        make_documents(spark, rows), labels, max_documents=350, max_passages=4_000
    )
    held_out_rows = score_quality(make_documents(spark, rows[400:]), model).collect()
    assert {
        row.doc_id: row.key_passage for row in held_out_rows if row.score < 0.5
    } == {
        doc_id: passage for doc_id, passage in corrupted_index.items() if doc_id >= 400
    }


def test_edge_case_scores_depend_only_on_text_and_held_out_labels_do_not_leak(spark):
    rng = random.Random(2)
    rows = with_edge_case_rows(
        [generate_prose(rng, size) for size in (*range(1, 60), 250_000)]
    )
    docs = make_documents(spark, rows)
    labels = [
        *((doc_id, rng.randrange(2)) for doc_id, _ in rows),
        (0, None),
        (999_999, 1),
    ]
    predictions = predict_quality(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    ).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    scores = {(text or "", row.score) for (_, text), row in zip(rows, predictions)}
    assert len(scores) == len(dict(scores))

    held_out_ids = {row.doc_id for row in predictions if row.held_out}
    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out_ids else label)
        for doc_id, label in labels
        if label is not None
    ]
    assert held_out_ids
    assert (
        predict_quality(
            docs, spark.createDataFrame(flipped_labels[::-1], LABELS_SCHEMA)
        ).collect()
        == predictions
    )


def test_scores_default_to_half_without_labels_and_empty_input_returns_no_rows(spark):
    empty_labels = spark.createDataFrame([], LABELS_SCHEMA)
    predictions = predict_quality(
        make_documents(spark, [(1, "a"), (2, None)]), empty_labels
    )
    assert [row.score for row in predictions.collect()] == [0.5, 0.5]
    assert predict_quality(make_documents(spark, []), empty_labels).collect() == []


def test_features_and_scores_match_unvectorized_reference():
    rng = random.Random(5)
    texts = [
        " ".join(rng.choices(["A1", "bb!", "éé", "x" * 30, "to", "be"], k=size))
        for size in (1, 47, 49, 200)
    ]
    bags = passage_features(pa.array(texts))
    model = GatedAttention.untrained(
        np.zeros(bags.values.shape[1]), np.ones(bags.values.shape[1])
    )
    weights = model.weights
    byte_ranges = (b"\x80\xff", b"az", b"AZ", b"09")
    weights["output"] += np.linspace(-1, 1, len(weights["output"]))

    for text, features, score in zip(texts, bags, model.forward(bags).scores):
        words = text.split()
        trigrams = [
            tuple(words[i - 2 : i + 1]) if i >= 2 else i for i in range(len(words))
        ]
        pooled = total_attention = 0
        for passage_index, row in enumerate(features):
            word_indices = [
                i
                for i in range(len(words))
                if i * len(features) // len(words) == passage_index
            ]
            passage = [words[i] for i in word_indices]
            passage_bytes = " ".join(passage).encode() + b" " * (
                word_indices[-1] < len(words) - 1
            )
            expected = [
                *(
                    sum(low <= byte <= high for byte in passage_bytes)
                    / len(passage_bytes)
                    for low, high in byte_ranges
                ),
                len(word_indices) / 48,
                sum(passage.count(word) > 1 for word in passage) / len(word_indices),
                sum(trigrams.count(trigrams[i]) > 1 for i in word_indices)
                / len(word_indices),
            ]
            assert row[[1, 2, 3, 4, -3, -2, -1]] ** 2 == pytest.approx(
                expected, abs=1e-6
            )
            encoded = np.maximum(row @ weights["encoder"], 0)
            gated = np.tanh(encoded @ weights["content"]) / (
                1 + np.exp(-encoded @ weights["gate"])
            )
            attention = np.exp(gated @ weights["attention"])
            pooled = pooled + attention * encoded
            total_attention = total_attention + attention
        assert score == pytest.approx(
            1 / (1 + np.exp(-pooled @ weights["output"] / total_attention))
        )
