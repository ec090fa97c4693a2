"""Test BM25 ranked search against brute-force scoring of every item-document pair."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from bidsift.llm.queries import benchmark_matches
from bidsift.llm.ranked_search import Bm25, search_documents
from bidsift.llm.sharing_dag import SharingDag
from tests.compare import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    id_sort_key,
    generate_prose,
    run_specification,
    extract_terms,
    with_edge_case_rows,
)

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def make_items(spark, rows):
    return make_documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def brute_force_search(rows, items, limit=10, k1=8, b=90) -> Counter:
    term_freqs = [
        (doc_id, Counter(terms))
        for doc_id, text in rows
        if (terms := extract_terms(text, TERM_PATTERN))
    ]
    n_docs = len(term_freqs)
    n_terms = sum(counts.total() for _, counts in term_freqs)
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }

    def score(terms, counts):
        length_norm = 100 - b + b * counts.total() * n_docs // n_terms
        return sum(
            idf[t] * (10**9 * counts[t] // (1000 * counts[t] + k1 * length_norm))
            for t in terms & counts.keys()
        )

    results = Counter()
    for item_id, text in set(items):
        scores = [
            (doc_id, score(set(extract_terms(text, TERM_PATTERN)), counts))
            for doc_id, counts in term_freqs
        ]
        top_hits = sorted(scores, key=lambda hit: (-hit[1], id_sort_key(hit[0])))[
            :limit
        ]
        results.update(
            (item_id, rank, *hit) for rank, hit in enumerate(top_hits, 1) if hit[1] > 0
        )
    return results


@pytest.mark.parametrize(
    ("limit", "k1", "b", "block_bytes"), [(10, 8, 90, 1 << 20), (3, 12, 100, 9_000)]
)
def test_rankings_match_brute_force(spark, limit, k1, b, block_bytes):
    rng = random.Random(1)
    texts = [generate_prose(rng, rng.randint(1, 80)) for _ in range(150)]
    rows = with_edge_case_rows(
        [*texts, *[texts[2]] * 25, generate_prose(rng, 250_000) + " needle"]
    )
    query_texts = [
        *(generate_prose(rng, 20) for _ in range(25)),
        *EDGE_CASE_TEXTS,
        texts[2],
        "NEEDLE!",
        "absent",
        "no id",
    ]
    items = [
        *enumerate(query_texts),
        (0, query_texts[0]),
        (1, "ba de"),
        (None, "ki"),
        (None, "lo"),
    ]
    docs = make_documents(spark, rows).repartition(5)
    actual = search_documents(
        docs, make_items(spark, items), limit, Bm25(k1, b), block_bytes
    )
    assert actual.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert to_multiset(actual) == brute_force_search(rows, items, limit, k1, b)


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    rows = [(doc_id, "the rare" if doc_id == 7 else "the") for doc_id in range(2_000)]
    actual = search_documents(
        make_documents(spark, rows), make_items(spark, [(1, "the"), (2, "the rare")])
    )
    assert [hit[:3] for hit in actual.collect()] == [(2, 1, 7)]


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, "a")], [(1, "?")]),
        ([(1, None)], [(1, "a")]),
    ],
)
def test_returns_no_hits_when_documents_or_items_have_no_terms(spark, rows, items):
    assert (
        search_documents(
            make_documents(spark, rows), make_items(spark, items)
        ).collect()
        == []
    )


@pytest.mark.parametrize("seed", range(5))
def test_dag_sums_match_matrix_product_with_fewer_additions(seed):
    rng = np.random.default_rng(seed)
    incidence = rng.random((120, 300)) < 4 / np.arange(4, 304)
    incidence = incidence[:, incidence.any(axis=0)]
    dag = SharingDag.mine(*np.nonzero(incidence))
    term_scores = rng.integers(0, 10**12, (incidence.shape[1], 40)) * (
        rng.random((incidence.shape[1], 40)) < 0.3
    )
    terms, docs = np.nonzero(term_scores)
    assert (
        dag.sums(docs, terms, term_scores[terms, docs], 40) == incidence @ term_scores
    ).all()
    assert dag.levels
    assert dag.n_additions < 0.75 * incidence.sum()


def test_common_query_prefix_uses_single_accumulator():
    incidence = np.hstack([np.ones((50, 30), bool), np.eye(50, dtype=bool)])
    dag = SharingDag.mine(*np.nonzero(incidence))
    assert (dag.n_nodes, set(dag.outputs.lengths)) == (51, {2})


def test_registered_search_query_matches_specification(spark, sample_dir):
    assert to_multiset(benchmark_matches(spark, sample_dir)) == run_specification(
        "benchmark_matches", sample_dir
    )
