"""Test the metric-space Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from bidsift.linkage.components import label_components
from bidsift.llm.jaccard_join import JaccardJoin
from bidsift.llm.regions import RegionJoin
from bidsift.llm.shingles import shingle_sets
from bidsift.llm.voronoi import JaccardSpace
from tests.compare import to_multiset
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    id_sort_key,
    generate_prose,
    with_edge_case_rows,
    split_words,
)


def shingles(text, width):
    words = split_words(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(sets, threshold):
    return {
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if x and len(x & y) >= threshold * len(x | y)
    }


def generate_near_duplicates(seed):
    """Generate clusters straddling the threshold, a chain of overlapping texts, and texts with a shared passage."""
    rng = random.Random(seed)
    originals = [generate_prose(rng, rng.randint(30, 120)) for _ in range(6)]
    variants = [
        apply_random_edits(rng, text, rng.randrange(4))
        for text in originals
        for _ in range(rng.choice([2, 5, 30]))
    ]
    words = generate_prose(rng, 500).split()
    passage = generate_prose(rng, 60)
    chain = [" ".join(words[start : start + 60]) for start in range(0, 400, 4)]
    return [
        *variants,
        *chain,
        *(f"{passage} {generate_prose(rng, rng.randrange(25))}" for _ in range(40)),
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
def test_recursive_partitioning_finds_all_similar_pairs(threshold):
    texts = generate_near_duplicates(1)
    actual = JaccardSpace(threshold, n_pivots=8, leaf_size=4).join(
        shingle_sets(pa.array(texts), 4)
    )
    assert set(map(tuple, actual)) == find_similar_pairs(
        [shingles(text, 4) for text in texts], threshold
    )


def test_random_pivots_colocate_similar_pairs_and_reduce_comparisons():
    texts = generate_near_duplicates(2)
    space = JaccardSpace(Fraction(4, 5))
    sets = shingle_sets(pa.array(texts), 4)
    links = find_similar_pairs([shingles(text, 4) for text in texts], space.threshold)
    for seed in range(30):
        cells, _ = space.locate(
            sets, sets.take(np.random.default_rng(seed).permutation(len(texts))[:12])
        )
        assert all((cells[a] & cells[b]).any() for a, b in links)
        assert (cells.sum(axis=0) ** 2).sum() < 0.6 * len(texts) ** 2


def brute_force_components(rows, width, threshold):
    sets = [shingles(text, width) for _, text in rows]
    components = [{row} for row in range(len(rows))]
    for a, b in find_similar_pairs(sets, threshold):
        merged = components[a] | components[b]
        for row in merged:
            components[row] = merged
    representatives = [
        min(component, key=lambda row: (id_sort_key(rows[row][0]), row))
        for component in components
    ]
    return Counter(
        (
            rows[row][0],
            len(sets[row]),
            rows[representative][0],
            len(components[row]),
            row == representative,
        )
        for row, representative in enumerate(representatives)
    )


def test_components_handle_edge_cases_ties_and_long_texts(spark):
    rng = random.Random(3)
    long_text = generate_prose(rng, 250_000)
    words = [f"w{i}" for i in range(23)]
    at_and_below_threshold = [
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[4:]),
    ]
    rows = with_edge_case_rows(
        [
            *generate_near_duplicates(3)[::3],
            *at_and_below_threshold,
            long_text,
            apply_random_edits(rng, long_text, 50),
        ]
    )
    actual = (
        JaccardJoin(make_documents(spark, rows), width=4, threshold=0.85)
        .components()
        .drop("doc_key")
    )
    assert to_multiset(actual) == brute_force_components(rows, 4, Fraction(17, 20))


def test_oversized_regions_yield_same_components(shuffling):
    rows = list(enumerate(generate_near_duplicates(4)))
    actual = (
        JaccardJoin(make_documents(shuffling, rows), task_load=5_000)
        .components()
        .drop("doc_key")
    )
    assert to_multiset(actual) == brute_force_components(rows, 5, Fraction(4, 5))


def test_equivalence_class_links_and_members_cover_all_similar_pairs(spark):
    texts = generate_near_duplicates(5)
    sets = [shingles(text, 5) for text in texts]
    join = JaccardJoin(make_documents(spark, list(enumerate(texts))), task_load=10_000)
    class_ids = [sets.index(shingle_set) for shingle_set in sets]
    assert to_multiset(join.members()) == Counter(enumerate(class_ids))
    expected = {
        tuple(sorted({class_ids[a], class_ids[b]}))
        for a, b in find_similar_pairs(sets, Fraction(4, 5))
    }
    assert to_multiset(join.links()) == Counter(
        pair for pair in expected if len(pair) == 2
    )


def make_single_region(spark, texts):
    sets = shingle_sets(pa.array(texts), 5)
    columns = {
        "set_id": range(len(texts)),
        "n_shingles": sets.lengths,
        "shingles": sets.to_binary(),
    }
    return spark.createDataFrame(
        pa.table(
            {"region": ["all"] * len(texts), "n_rarer": [0] * len(texts), **columns}
        )
    )


def test_pivot_only_join_matches_brute_force(spark):
    texts = generate_near_duplicates(6)
    threshold = Fraction(4, 5)
    edges = RegionJoin(JaccardSpace(threshold), all_links=True, task_load=40_000).edges(
        make_single_region(spark, texts)
    )
    actual = {(min(edge), max(edge)) for edge in edges.collect() if edge.a != edge.b}
    assert actual == find_similar_pairs(
        [shingles(text, 5) for text in texts], threshold
    )


def test_dense_cluster_has_bounded_edges_per_member(spark):
    rng = random.Random(7)
    space = JaccardSpace(Fraction(4, 5))
    original = generate_prose(rng, 150)
    cluster = make_single_region(
        spark, [apply_random_edits(rng, original, 1) for _ in range(3_000)]
    )
    edges = (
        RegionJoin(space, all_links=False, task_load=50_000).edges(cluster).collect()
    )
    assert len({edge.a for edge in edges}) == 3_000
    assert len(edges) <= 3_000 * space.n_pivots


def test_sparse_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(8)
    tile_dfs = []
    original_tiles = RegionJoin._tiles
    original_words = generate_prose(rng, 200).split()

    def make_variant(doc_id):
        edit_positions = rng.sample(range(5, 200, 5), 1 + doc_id % 9 if doc_id else 0)
        return " ".join(
            f"own{doc_id}" if i in edit_positions else word
            for i, word in enumerate(original_words)
        )

    def spy_tiles(join, members):
        tile_dfs.append(original_tiles(join, members))
        return tile_dfs[-1]

    monkeypatch.setattr(RegionJoin, "_tiles", spy_tiles)
    rows = [(doc_id, make_variant(doc_id)) for doc_id in range(600)]
    actual = (
        JaccardJoin(make_documents(spark, rows), task_load=20_000)
        .components()
        .drop("doc_key")
    )
    assert to_multiset(actual) == brute_force_components(rows, 5, Fraction(4, 5))
    assert tile_dfs
    assert sum(df.count() for df in tile_dfs) < 2 * len(rows)


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin(make_documents(spark, [])).components().collect() == []


def test_templated_pages_join_exactly_with_pruned_candidate_pairs(
    spark, monkeypatch, record_property
):
    rng = random.Random(9)
    task_sizes = []
    original_joined = RegionJoin._joined
    texts = [
        " ".join(f"w{i}" + rng.choice("ab") * (i % 8 == 4) for i in range(200))
        for _ in range(4_000)
    ]
    texts += [f"{texts[0]} {texts[1][:length]}" for length in range(20, 700, 40)]

    def spy_joined(join, members):
        task_sizes.extend(
            size for _, size in members.groupBy("region").count().collect()
        )
        return original_joined(join, members)

    monkeypatch.setattr(RegionJoin, "_joined", spy_joined)
    actual = (
        JaccardJoin(make_documents(spark, list(enumerate(texts))), 4, 0.85)
        .components()
        .orderBy("doc_id")
        .collect()
    )

    sets = [shingles(text, 4) for text in texts]
    all_shingles = list(frozenset().union(*sets))
    incidence = np.array(
        [[shingle in shingle_set for shingle in all_shingles] for shingle_set in sets],
        np.float32,
    )
    intersections = incidence @ incidence.T
    sizes = incidence.sum(axis=1)
    links = np.nonzero(
        100 * intersections >= 85 * (sizes[:, None] + sizes - intersections)
    )
    assert [row.component_id for row in actual] == label_components(
        *links, len(texts)
    ).tolist()
    pair_fraction = sum(size * (size - 1) for size in task_sizes) / (
        len(texts) * (len(texts) - 1)
    )
    record_property("copies_and_share_of_pairs", (sum(task_sizes), pair_fraction))
    assert pair_fraction < 0.6
