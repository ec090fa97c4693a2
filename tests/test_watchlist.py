"""Test batched watchlist searches against a brute-force substring search."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from bidsift.reports import watchlist
from tests.builders import award, write_snapshot
from tests.compare import to_multiset, expected


def test_batched_index_searches_match_brute_force(spark, sample_dir, indexed_release):
    rng = random.Random(1)
    awards = expected(sample_dir).rows("fact_award")
    text_by_id = {
        row["internal_id"]: f"{row['title'] or ''} {row['description'] or ''}".lower()
        for row in awards
    }
    tokenized_texts = [
        text.split()
        for text in rng.sample(sorted(text_by_id.values()), 200)
        if text.split()
    ]
    searches = [
        " ".join(word[rng.randrange(len(word)) :] for word in rng.choices(words, k=3))
        for words in tokenized_texts
    ]
    searches += ["ROAD road", "ROAD road", "road zzzq", "%", "र"]
    expected_matches = Counter(
        (keywords, internal_id)
        for keywords in set(searches)
        for internal_id, text in text_by_id.items()
        if all(term in text for term in keywords.lower().split())
    )
    matches_df = watchlist.watchlist_awards(spark, indexed_release, searches=searches)
    assert to_multiset(matches_df.select("keywords", "internal_id")) == expected_matches


def test_long_terms_match_in_full_and_counts_aggregate_across_blocks(spark, tmp_path):
    titles = {
        1: "Electromechanical-works",
        2**40: "electromechanical-yard",
        -(2**40): "ELECTROMECHANICAL-WORKS 2",
    }
    snapshot_dir = write_snapshot(
        tmp_path,
        awards=[
            award(internal_id, title=title) for internal_id, title in titles.items()
        ],
    )
    expected_counts = {
        "electromechanical-works": 2,
        "lectromechanical-": 3,
        "electromechanical-x": 0,
    }
    totals_df = watchlist.watchlist_totals(
        spark, snapshot_dir, searches=list(expected_counts)
    )
    assert dict(totals_df.select("keywords", "n_awards").collect()) == expected_counts


def test_empty_watchlist_returns_no_rows_and_invalid_searches_raise(
    spark, indexed_release
):
    assert (
        watchlist.watchlist_totals(spark, indexed_release, searches=[]).collect() == []
    )
    for searches in (["road", " "], "x" * (watchlist.MAX_CHARACTERS + 1)):
        with pytest.raises(ValueError):
            watchlist.watchlist_totals(spark, indexed_release, searches=searches)
