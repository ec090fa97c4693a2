"""Test connected components and similarity joins against brute-force references. All names are synthetic."""

from __future__ import annotations

import random
import string
from fractions import Fraction
from functools import partial
from hashlib import md5
from itertools import combinations, pairwise

import pytest

from bidsift.linkage import clusters, overlap, similar
from bidsift.linkage.components import EDGES_PER_TASK_SETTING, connected_components
from bidsift.session import materialize
from tests.compare import to_multiset, expected


def reference_connected_components(edges) -> dict[str, str]:
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


@pytest.fixture(scope="module")
def names() -> list[str]:
    """Return edge-case strings and groups of typo variants, using a small alphabet to force large buckets."""
    rng = random.Random(5)
    unique_names = {
        "a",
        "ab",
        "abc",
        "abca",
        "a" * 9,
        "a" * 10,
        "a" * 19,
        "a" * 21,
        "ab" * 10,
        "ab" * 11,
        "ba" * 10,
    }
    for _ in range(45):
        name = "".join(rng.choices("abcd", k=rng.randint(5, 16))) + rng.choice(
            ["", "", " traders"]
        )
        for _ in range(6):
            unique_names.add(name)
            pos = rng.randrange(len(name))
            name = (
                name[:pos]
                + rng.choice(["", *"abcd "])
                + name[pos + rng.randint(0, 1) :]
            )
    return sorted(unique_names)


@pytest.fixture(params=[1e9, 0.5], ids=["unsplit", "split"])
def splitting(request, monkeypatch):
    join = partial(overlap.overlapping_pairs, comparisons_per_entry=request.param)
    monkeypatch.setattr(similar, "overlapping_pairs", join)


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_of_chain_star_and_random_edges(spark, edges_per_task):
    rng = random.Random(2)
    ids = [md5(str(i).encode()).hexdigest() for i in range(1_200)]
    edges = [
        *pairwise(ids[:400]),
        *((ids[400], leaf) for leaf in ids[400:800]),
        *((rng.choice(ids[800:]), rng.choice(ids[800:])) for _ in range(250)),
    ]
    edges_df = spark.createDataFrame(edges + edges[:50], "one string, other string")
    assert to_multiset(connected_components(edges_df, edges_per_task)) == dict.fromkeys(
        reference_connected_components(edges).items(), 1
    )


def test_self_loops_produce_no_components(spark):
    assert connected_components(
        spark.createDataFrame([("a", "a")], "one string, other string")
    ).isEmpty()


def test_one_edit_links_match_brute_force_components(spark, names):
    links_df = clusters.one_edit_links(
        spark.createDataFrame(zip(names, names), "vendor_id string, name_norm string")
    )
    expected_links = [
        pair for pair in combinations(names, 2) if edit_distance(*pair) == 1
    ]
    assert reference_connected_components(
        links_df.collect()
    ) == reference_connected_components(expected_links)


@pytest.mark.parametrize("threshold", ["0.7", "0.5"])
def test_jaccard_pairs_match_brute_force(spark, names, splitting, threshold):
    grams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)}
        for name in names
        if len(name) > 2
    }
    scores = {
        (a, b): Fraction(len(grams[a] & grams[b]), len(grams[a] | grams[b]))
        for a, b in combinations(grams, 2)
    }
    df = materialize(spark.createDataFrame(zip(names), "text string"), "names")
    actual = [
        (*sorted(row[:2]), row.similarity)
        for row in similar.jaccard_pairs(df, float(threshold)).collect()
    ]
    assert Fraction(threshold) in scores.values()
    assert sorted(actual) == [
        (*pair, float(score))
        for pair, score in scores.items()
        if score >= Fraction(threshold)
    ]


def test_edit_pairs_match_brute_force(spark, names, splitting):
    rows = [(name, i % 3 != 0, i % 3 != 1) for i, name in enumerate(names)]
    df = materialize(
        spark.createDataFrame(rows, "text string, is_left boolean, is_right boolean"),
        "names",
    )
    distances = [
        (a, b, edit_distance(a, b))
        for a, is_left, _ in rows
        for b, _, is_right in rows
        if is_left and is_right
    ]
    expected_pairs = [
        (a, b, dist)
        for a, b, dist in distances
        if 1 <= dist <= min(2, max(len(a), len(b)) // 8)
    ]
    assert {dist for _, _, dist in expected_pairs} == {1, 2}
    assert to_multiset(
        similar.edit_pairs(df, max_edits=2, chars_per_edit=8)
    ) == dict.fromkeys(expected_pairs, 1)


@pytest.fixture
def candidates(monkeypatch) -> list:
    """Record the DataFrame of candidate pairs generated by each similarity join."""
    candidate_dfs = []

    def spy_join(*args, **kwargs):
        candidate_dfs.append(
            materialize(overlap.overlapping_pairs(*args, **kwargs), "candidates")
        )
        return candidate_dfs[-1]

    monkeypatch.setattr(similar, "overlapping_pairs", spy_join)
    return candidate_dfs


def test_edit_pairs_avoid_all_pairs_comparison_for_shared_prefix(spark, candidates):
    rng = random.Random(8)
    suffixes = sorted(
        {"".join(rng.choices(string.ascii_lowercase, k=4)) for _ in range(700)}
    )
    rows = [(f"ganesh engineering works {suffix}", True, True) for suffix in suffixes]
    df = materialize(
        spark.createDataFrame(rows, "text string, is_left boolean, is_right boolean"),
        "names",
    )
    n_true_pairs = sum(edit_distance(*pair) <= 2 for pair in combinations(suffixes, 2))
    assert (
        similar.edit_pairs(df, max_edits=2, chars_per_edit=10).count()
        == 2 * n_true_pairs
    )
    assert candidates[0].count() < len(suffixes) ** 2 / 10


def test_jaccard_candidates_are_bounded_for_shared_prefix_with_mixed_suffix_lengths(
    spark, candidates
):
    rng = random.Random(9)
    prefix = "ganesh engineering works "
    names = sorted(
        {
            prefix + "".join(rng.choices(string.ascii_lowercase, k=size))
            for size in [4] * 100 + [7] * 1_500
        }
    )
    grams = [{name[i : i + 3] for i in range(len(name) - 2)} for name in names]
    n_true_pairs = sum(
        17 * len(a & b) >= 7 * (len(a) + len(b)) for a, b in combinations(grams, 2)
    )
    df = materialize(spark.createDataFrame(zip(names), "text string"), "names")
    assert similar.jaccard_pairs(df, 0.7).count() == n_true_pairs > 1_000
    assert candidates[0].count() < 3 * n_true_pairs


def test_anchor_bucket_count_is_linear_in_text_length(spark):
    rng = random.Random(10)
    rows = [
        (size, "".join(rng.choices(string.ascii_lowercase, k=size)), True)
        for size in (30, 300, 3_000)
    ]
    buckets_df = similar._by_anchors(
        2, spark.createDataFrame(rows, "id long, text string, is_left boolean")
    )
    assert all(
        n_buckets <= 7 * size
        for size, n_buckets in buckets_df.groupBy("id").count().collect()
    )


@pytest.mark.parametrize(
    "query", [similar.similar_vendor_names, similar.fuzzy_company_candidates]
)
def test_name_query_results_are_unchanged_when_every_bucket_is_oversized(
    spark, sample_dir, monkeypatch, query
):
    monkeypatch.setattr(overlap, "MAX_SPLITS", 0)
    monkeypatch.setattr(
        similar,
        "overlapping_pairs",
        partial(overlap.overlapping_pairs, comparisons_per_entry=0),
    )
    expected(sample_dir).check(query.__name__, query(spark, sample_dir))


@pytest.mark.parametrize(
    "query", [clusters.vendor_address_clusters, clusters.vendor_name_clusters]
)
def test_clusters_are_unchanged_when_graph_spans_multiple_tasks(
    spark, sample_dir, query
):
    session = spark.newSession()
    session.conf.set(EDGES_PER_TASK_SETTING, "8")
    expected(sample_dir).check(query.__name__, query(session, sample_dir))
