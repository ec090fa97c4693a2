"""Test the HMM recursions against exhaustive path enumeration, and document scores against reference counts."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from bidsift.llm.arrays import RaggedArray
from bidsift.llm.hmm import HiddenMarkov
from bidsift.llm.language_model import MIN_SHARE, Vocabulary, score_documents, train
from tests.llm.corpora import (
    make_documents,
    id_sort_key,
    generate_prose,
    with_edge_case_rows,
    split_words,
)

SEQUENCES = [[0], [1, 2, 3, 0, 1], [3, 3], [2, 0, 1], [1, 1]]


@pytest.fixture
def model():
    return HiddenMarkov(
        np.random.default_rng(0).gamma(0.5, 20, (1 + 3 + 4, 3))
    ).normalised(np.full(4, 0.25))


def paths(model, symbols):
    for states in product(range(model.n_states), repeat=len(symbols)):
        transition_prob = math.prod(
            model.transitions[pair] for pair in zip(states, states[1:])
        )
        yield states, model.start[states[0]] * transition_prob * model.emissions[
            symbols, states
        ].prod()


def test_forward_algorithm_sums_over_all_paths(model):
    expected = [
        math.log10(sum(prob for _, prob in paths(model, symbols)))
        for symbols in SEQUENCES
    ]
    assert model.log10_likelihoods(
        RaggedArray.of_lists(SEQUENCES, "u2")
    ) == pytest.approx(expected)
    all_trigrams = RaggedArray.of_lists(list(product(range(4), repeat=3)), "u2")
    assert (10 ** model.log10_likelihoods(all_trigrams)).sum() == pytest.approx(1)


@pytest.mark.parametrize("stretch", [1, 2, 512])
def test_expected_counts_match_path_enumeration(model, stretch):
    expected = HiddenMarkov.zeros(3, 4)
    actual = HiddenMarkov.zeros(3, 4)
    for symbols in SEQUENCES:
        likelihood = sum(prob for _, prob in paths(model, symbols))
        for states, prob in paths(model, symbols):
            expected.start[states[0]] += prob / likelihood
            for transition in zip(states, states[1:]):
                expected.transitions[transition] += prob / likelihood
            np.add.at(expected.emissions, (symbols, states), prob / likelihood)
    model.add_expected_counts(RaggedArray.of_lists(SEQUENCES, "u2"), actual, stretch)
    assert actual.table == pytest.approx(expected.table)


def test_chunking_long_sequences_preserves_expected_counts(model):
    rng = np.random.default_rng(1)
    sequences = RaggedArray.of_lists(
        [rng.integers(4, size=length) for length in (2_000, 3, 512, 513, 1_024)], "u4"
    )
    unchunked = HiddenMarkov.zeros(3, 4)
    chunked = HiddenMarkov.zeros(3, 4)
    model.add_expected_counts(sequences, unchunked, stretch=2_000)
    model.add_expected_counts(sequences, chunked)
    assert chunked.table == pytest.approx(unchunked.table, rel=1e-9)
    assert (chunked.start.sum(), chunked.transitions.sum()) == pytest.approx(
        (5, len(sequences.values) - 5)
    )


def test_training_improves_likelihood_and_is_partition_invariant(spark):
    rng = random.Random(1)
    symbol_lists = [
        [
            rng.choice([1, 2] if step // 6 % 2 else [3, 4])
            for step in range(rng.randint(1, 60))
        ]
        for _ in range(300)
    ]
    sequences = RaggedArray.of_lists(symbol_lists, "<u4")
    encoded = spark.createDataFrame(pa.table({"symbols": sequences.to_binary()}))
    untrained, single_partition, multi_partition = (
        train(encoded.repartition(n_partitions), np.full(5, 0.2), 4, n_iterations)
        for n_partitions, n_iterations in [(1, 0), (1, 4), (5, 4)]
    )
    assert multi_partition.table == pytest.approx(single_partition.table, abs=1e-5)
    assert (
        single_partition.log10_likelihoods(sequences).sum()
        > 0.95 * untrained.log10_likelihoods(sequences).sum()
    )


@pytest.mark.parametrize("min_share", [1, 0.005, 1e-9])
def test_edge_case_counts_and_base_scores_are_independent_of_broadcast_threshold(
    spark, min_share
):
    rng = random.Random(2)
    rows = with_edge_case_rows(
        [generate_prose(rng, size) for size in (5, 50, 50, 200, 200, 30_000)]
    )
    tokens = [[*split_words(text), None] for _, text in rows]
    is_held_out = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows]
    counts = Counter(
        token
        for doc_tokens, held_out in zip(tokens, is_held_out)
        if not held_out
        for token in doc_tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        )
        + (
            sum(
                math.log10((counts[token] + 0.5) / smoothed_total)
                for token in doc_tokens
            ),
        )
        for (doc_id, _), doc_tokens, held_out in zip(rows, tokens, is_held_out)
    ]
    docs = make_documents(spark, rows)
    actual = score_documents(
        docs, col("doc_id") % 3 == 0, n_iterations=1, min_share=min_share
    ).collect()
    for row, expected_row in zip(
        *(
            sorted(result, key=lambda row: (id_sort_key(row[0]), row[2]))
            for result in (actual, expected)
        )
    ):
        assert row[:6] == pytest.approx(expected_row)
        assert -math.inf < row.score < 0
    assert len(actual) == len(expected)


def test_vocabulary_exceeding_uint16_assigns_unique_symbols(spark):
    text = " ".join(map(str, range(70_000)))
    docs = make_documents(spark, [(1, text), (2, text)]).select(
        "doc_id", "text", lit(False).alias("held_out")
    )
    vocabulary = Vocabulary.count(docs, MIN_SHARE)
    encoded = vocabulary.encode(docs).first()
    assert (len(set(np.frombuffer(encoded.symbols, "<u4"))), encoded.rare_words) == (
        70_001,
        [],
    )


def test_hmm_learns_languages_and_beats_unigram_baseline_on_held_out_texts(spark):
    rng = random.Random(3)
    languages = (["ba", "de", "ki"], ["ox", "um", "yr"])
    rows = [
        (doc_id, generate_prose(rng, 80, languages[doc_id % 2]))
        for doc_id in range(300)
    ]
    mixed_text = " ".join(
        generate_prose(rng, 1, rng.choice(languages)) for _ in range(80)
    )
    scored = (
        score_documents(
            make_documents(spark, [*rows, (-1, mixed_text)]), col("doc_id") < 40
        )
        .where("held_out")
        .collect()
    )
    gains = {row.doc_id: (row.score - row.base_score) / row.n_tokens for row in scored}
    assert gains.pop(-1) < 0
    assert min(gains.values()) > 0.7 * math.log10(2)


def test_empty_input_returns_no_rows_and_empty_training_set_scores_zero(spark):
    assert (
        score_documents(make_documents(spark, []), lit(False), n_iterations=1).collect()
        == []
    )
    held_out_row = score_documents(
        make_documents(spark, [(1, "a b")]), lit(True), n_iterations=1
    ).first()
    assert tuple(held_out_row) == pytest.approx((1, True, 3, 0, 0, 0, 0))
