"""Test source divergence against brute-force sums over the dense matrix."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from bidsift.llm import divergence
from bidsift.llm.divergence import SourceDivergence, difference
from bidsift.llm.quadtree import QuadForest
from bidsift.llm.queries import source_differences
from tests.compare import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_prose,
    run_specification,
    extract_terms,
    with_clashing_columns,
)

TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def make_corpus(spark, rows):
    columns = [pa.array([row[i] for row in rows], pa.string()) for i in range(3)]
    return with_clashing_columns(
        spark.createDataFrame(pa.table(columns, ["lang", "source", "text"]))
    )


def brute_force_divergence(rows, min_documents) -> tuple[Counter, Counter]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        term_counts[lang or ""][source or ""].update(extract_terms(text, TERM_PATTERN))
        doc_freqs[lang or ""].update(set(extract_terms(text, TERM_PATTERN)))

    def smoothed_probabilities(counts, vocab):
        total = sum(counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}

    def rank_by_score(scores):
        return [
            (*entry, rank)
            for rank, entry in enumerate(
                sorted(scores, key=lambda v: (-v[1], v[0].encode())), 1
            )
        ]

    pairs, terms = Counter(), Counter()
    for lang, sources in term_counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        q = smoothed_probabilities(sum(sources.values(), Counter()), vocab)
        p_by_source = {
            name: smoothed_probabilities(sources[name], vocab) for name in sources
        }
        for source, p in p_by_source.items():
            divergences = [
                (name, sum(difference(p[t], r[t]) for t in vocab))
                for name, r in p_by_source.items()
                if name != source
            ]
            overrepresented = [
                (t, difference(p[t], q[t]))
                for t in vocab
                if sources[source][t] and p[t] > q[t]
            ]
            pairs.update((lang, source, *entry) for entry in rank_by_score(divergences))
            terms.update(
                (lang, source, *entry) for entry in rank_by_score(overrepresented)[:10]
            )
    return pairs, terms


def test_pairs_and_terms_match_brute_force_regardless_of_tile_size(either_plan):
    rng = random.Random(2)
    sources = [
        None,
        "",
        "é",
        "Z",
        "🙂",
        "￮",
        *(f"s{i}" for i in range(6)),
        *["hot"] * 8,
    ]
    rows = [
        (
            rng.choice(["en", "de", None, ""]),
            rng.choice(sources),
            generate_prose(rng, 40, rng.sample(SYLLABLES, 5)),
        )
        for _ in range(400)
    ]
    rows += [("en", "odd", text) for text in EDGE_CASE_TEXTS] * 3 + [
        ("en", "long", generate_prose(rng, 200_000))
    ]
    rows += [("en", "mute", None), ("en", "mute too", "12")]
    rows += [("rare", "a", "x"), ("rare", "b", "y"), ("alone", "a", "x")]
    expected_pairs, expected_terms = brute_force_divergence(rows, min_documents=3)
    audit = SourceDivergence(
        make_corpus(either_plan, rows).repartition(4), min_documents=3
    )
    assert to_multiset(audit.terms()) == expected_terms
    assert to_multiset(audit.pairs()) == expected_pairs
    assert to_multiset(audit.pairs(tile_sources=3, tile_terms=100)) == expected_pairs
    assert ("rare", "a", "b", 0, 1) in expected_pairs


def test_contrast_values_sum_to_pairwise_divergence(spark):
    rows = [
        ("en", "a", "x x x y w"),
        ("en", None, "y z z"),
        ("de", "a", "x"),
        (None, "a", "u v"),
        (None, "", None),
    ]
    audit = SourceDivergence(make_corpus(spark, rows), min_documents=1)
    contrast_rows = sorted(
        audit.contrast("a", "").collect(), key=lambda row: (row.lang, row.rank)
    )
    assert [(row.lang, row.item) for row in contrast_rows] == [
        ("", "u"),
        ("", "v"),
        *(("en", term) for term in "zxwy"),
    ]
    assert [row.p > row.q for row in contrast_rows[2:]] == [False, True, True, False]
    assert (
        "en",
        "a",
        "",
        sum(row.value for row in contrast_rows),
        1,
    ) in brute_force_divergence(rows, min_documents=1)[0]


def test_empty_input_returns_no_rows(spark):
    audit = SourceDivergence(make_corpus(spark, []))
    assert audit.pairs().collect() == audit.terms().collect() == []


def test_smoothed_probability_is_exact_beyond_64_bits(spark):
    count = 3 * 10**13 + 1
    total = 9 * 10**13 + 7
    n_terms = 10**9
    df = spark.createDataFrame(
        [(count, total, n_terms)], "n long, total long, n_terms long"
    )
    assert df.select(divergence._smoothed_probability(df.n, "total")).first()[
        0
    ] == 1 + 10**9 * (count + 2) // (total + 2 * n_terms)


def build_forest(matrix, background, depth):
    rows, columns = np.nonzero(matrix)
    return QuadForest.build(
        rows, columns, matrix[rows, columns], background, matrix.shape[1], depth
    )


@pytest.mark.parametrize(
    ("n_rows", "n_columns", "density"),
    [(1, 5, 1), (2, 0, 1), (7, 999, 0.01), (20, 6000, 0.3)],
)
def test_quadtree_pair_sums_match_dense_sums(n_rows, n_columns, density):
    rng = np.random.default_rng(n_rows)
    matrix = rng.integers(1, 10**9, (n_rows, n_columns)) * (
        rng.random((n_rows, n_columns)) < density
    )
    background = rng.integers(1, 10**6, n_rows)
    depth = (n_rows - 1).bit_length()
    filled = np.where(matrix > 0, matrix, background[:, None])
    dense_sums = difference(filled[:, None], filled).sum(axis=2)
    forest = build_forest(matrix, background, depth)
    assert (forest.pair_sums(forest, difference) == np.triu(dense_sums, 1)).all()
    assert (
        forest.pair_sums(build_forest(matrix[:3], background[:3], depth), difference)
        == dense_sums[:, :3]
    ).all()


def test_empty_quadrants_are_summed_without_visiting_their_cells():
    matrix = np.zeros((32, 100_000), np.int64)
    call_sizes = []
    matrix[:, :20] = matrix[5, 70_000] = 9

    def difference_spy(p, q):
        call_sizes.append(np.broadcast(p, q).size)
        return difference(p, q)

    forest = build_forest(matrix, np.arange(1, 33), 5)
    forest.pair_sums(forest, difference_spy)
    assert sum(call_sizes) < 20_000


def test_source_differences_matches_sql_specification(spark, sample_dir):
    result = source_differences(spark, sample_dir)
    assert result.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert to_multiset(result) == run_specification("source_differences", sample_dir)
