"""Tests that indexed searches and the red flag explorer match a full scan while reading only a fraction of the files."""

from __future__ import annotations

from collections import defaultdict

import pytest

from bidsift.functions.text import contains_all_terms
from bidsift.operators import word_index
from bidsift.plans import build
from bidsift.reports import indexed, search
from bidsift.reports.common import largest_first
from bidsift.session import run_concurrently
from bidsift.sources.release import Release
from tests.compare import to_multiset, expected
from tests.releases import copy_release


@pytest.fixture(scope="module")
def unindexed(spark, indexed_release, tmp_path_factory) -> str:
    index_tables = (*build.SEARCH.tables, *build.RISK.tables)
    return copy_release(
        spark,
        indexed_release,
        tmp_path_factory.mktemp("unindexed") / "release",
        index_tables,
    )


@pytest.fixture
def opened(monkeypatch) -> dict[str, set[str]]:
    """Track the files requested through Release.read and Release.read_files, keyed by table."""
    files_by_table = defaultdict(set)
    original_read = Release.read
    original_read_files = Release.read_files

    def spy_read(release, table):
        files_by_table[table].update(release.files(table))
        return original_read(release, table)

    def spy_read_files(release, table, selected_files, *fields):
        files_by_table[table].update(selected_files)
        return original_read_files(release, table, selected_files, *fields)

    monkeypatch.setattr(Release, "read", spy_read)
    monkeypatch.setattr(Release, "read_files", spy_read_files)
    return files_by_table


def find_mismatched_cases(spark, left_dir, right_dir, cases) -> list:
    def results_match(case) -> bool:
        report, options = case
        return to_multiset(report(spark, left_dir, **options)) == to_multiset(
            report(spark, right_dir, **options)
        )

    return [
        case
        for case, is_match in zip(cases, run_concurrently(spark, results_match, cases))
        if not is_match
    ]


@pytest.mark.parametrize("listed_keys", [512, 4])
def test_indexed_search_matches_full_scan(
    spark, indexed_release, unindexed, monkeypatch, listed_keys
):
    monkeypatch.setattr(indexed, "LISTED_KEYS", listed_keys)
    cases = [
        (search.award_search, {"keywords": "ROAD repair road"}),
        (search.award_search, {"keywords": "e of", "limit": 3}),
        (search.award_search, {"keywords": "road zzzq"}),
        (search.notice_search, {"keywords": "ion 1"}),
        (search.notice_search, {"keywords": "र"}),
        (search.award_search, {"keywords": "road repair", "limit": 4}),
        (search.notice_search, {"keywords": "of road", "limit": 4}),
        (search.award_search, {"keywords": "REP%r_ad", "wildcards": True}),
        (search.award_search, {"keywords": "%road% of", "wildcards": True, "limit": 4}),
        (search.award_search, {"keywords": "_ %", "wildcards": True}),
        (search.notice_search, {"keywords": "ion_of \\", "wildcards": True}),
    ]
    assert find_mismatched_cases(spark, indexed_release, unindexed, cases) == []


def test_rare_term_reads_one_of_sixteen_files(
    spark, indexed_release, unindexed, request
):
    postings = (
        Release(spark, indexed_release)
        .read("word_index")
        .where("feed = 'award'")
        .collect()
    )
    corpus = " ".join(row.word for row in postings for _ in row.internal_ids)
    rare_term = next(
        word
        for word in sorted(corpus.split())
        if len(word) > 5 and corpus.count(word[1:17]) == 1
    )[1:].upper()
    full_scan_rows = to_multiset(
        search.award_search(spark, unindexed, keywords=rare_term)
    )
    opened = request.getfixturevalue("opened")
    assert (
        to_multiset(search.award_search(spark, indexed_release, keywords=rare_term))
        == full_scan_rows
        != {}
    )
    for table in ("word_grams", "word_index", "fact_award"):
        assert (
            len(opened[table]),
            len(Release(spark, indexed_release).files(table)),
        ) == (1, 16)


@pytest.mark.parametrize(
    ("feed", "report"),
    [("award", search.award_search), ("notice", search.notice_search)],
)
def test_common_terms_read_only_top_rank_tiers(
    spark, indexed_release, unindexed, request, monkeypatch, feed, report
):
    monkeypatch.setattr(indexed, "LISTED_KEYS", 64)
    full_scan_rows = to_multiset(report(spark, unindexed, keywords="of ion", limit=3))
    opened = request.getfixturevalue("opened")
    assert (
        to_multiset(report(spark, indexed_release, keywords="of ion", limit=3))
        == full_scan_rows
        != {}
    )
    rank_table = word_index.RANK_TABLES[feed]
    assert (
        0
        < len(opened[rank_table])
        < len(Release(spark, indexed_release).files(rank_table)) / 3
    )
    assert len(opened[word_index.FEED_TABLES[feed]]) <= 3


@pytest.fixture(scope="module")
def made_up_release(spark, tmp_path_factory) -> Release:
    """Build a 16-shard release of synthetic awards: half titled "Road", half "Well", and three matching both terms."""
    value_expr = "CASE id % 7 WHEN 0 THEN NULL WHEN 1 THEN -5 ELSE (1 + 2 * (id % 2)) * pow(10, id % 11) END"
    awards_df = spark.range(3_000).selectExpr(
        "id AS internal_id",
        "if(id % 2 = 0, 'Road', 'Well') || if(id = 8, ' near Zebra Gate', '') AS title",
        "if(id % 1000 = 0, 'with a well', NULL) AS description",
        f"CAST({value_expr} AS decimal(18,2)) AS contract_value_inr",
    )
    with Release(spark, tmp_path_factory.mktemp("made-up")).next_version() as draft:
        draft.manifest.n_shards = 16
        draft.write("fact_award", awards_df)
        draft.write("award_ranks", word_index.build_rank_table("award", awards_df))
        draft.write(
            "word_index",
            word_index.build_postings(
                word_index.extract_word_occurrences({"award": awards_df})
            ),
        )
        draft.write(
            "word_grams",
            word_index.dictionary(
                draft.read("word_index").select(*word_index.WORD_KEY).distinct()
            ),
        )
    return draft


@pytest.mark.parametrize(
    ("keywords", "ids"),
    [("road well", [0, 1_000, 2_000]), ("ro%bra_g", [8]), ("zebra a", [8])],
)
def test_selective_queries_use_id_lookup_even_with_common_terms(
    made_up_release, opened, keywords, ids
):
    matches_df = indexed.find_keyword_matches(
        made_up_release, "award", keywords, largest_first(), 300, wildcards=True
    )
    assert sorted(row.internal_id for row in matches_df.collect()) == ids
    assert (
        len(opened["fact_award"]) <= len(ids)
        and len(opened["word_grams"]) <= 2
        and not opened["award_ranks"]
    )


@pytest.mark.parametrize("limit", [0, 1, 700, 1_499])
def test_early_termination_is_exact_across_tiers_ties_and_nulls(
    made_up_release, monkeypatch, limit
):
    monkeypatch.setattr(indexed, "LISTED_KEYS", 1_499)
    expected_df = (
        made_up_release.read("fact_award")
        .where("title LIKE 'Road%'")
        .orderBy(*largest_first())
        .limit(limit)
    )
    assert to_multiset(
        indexed.find_keyword_matches(
            made_up_release, "award", "road", largest_first(), limit
        )
    ) == to_multiset(expected_df)


@pytest.mark.parametrize(
    ("pattern", "listed_keys", "needs_scan"),
    [
        ("ro_d", 4, False),
        ("a_well", 300, False),
        ("ad%ro", 400, False),
        ("a_well", 4, True),
    ],
)
def test_wildcards_between_common_fragments_are_verified_in_rank_order(
    made_up_release, monkeypatch, pattern, listed_keys, needs_scan
):
    predicate = contains_all_terms(
        word_index.SEARCH_COLUMNS["award"], pattern, wildcards=True
    )
    full_scan_rows = (
        made_up_release.read("fact_award")
        .where(predicate)
        .orderBy(*largest_first())
        .take(4)
    )
    monkeypatch.setattr(indexed, "LISTED_KEYS", listed_keys)
    matches_df = indexed.find_keyword_matches(
        made_up_release, "award", pattern, largest_first(), 4, wildcards=True
    )
    assert matches_df.orderBy(*largest_first()).take(4) == full_scan_rows
    assert (len(matches_df.inputFiles()) > 4) == needs_scan


def test_dictionary_covers_every_offset_and_is_linear_in_word_length(spark):
    words = ["a", "é🙂\nx", "".join(map(str, range(10_000)))]
    dictionary_df = word_index.dictionary(
        spark.createDataFrame(list(enumerate(words)), ["word_id", "word"])
    )
    assert set(to_multiset(dictionary_df)) == {
        (word_id, word[pos : pos + 16], word[pos : pos + 3])
        for word_id, word in enumerate(words)
        for pos in range(len(word))
    }


def test_indexed_explorer_matches_full_scan(
    spark, sample_dir, indexed_release, unindexed
):
    expected(sample_dir).check(
        "red_flag_explorer", search.red_flag_explorer(spark, indexed_release)
    )
    option_sets = [
        {"limit": 1},
        {"flags": [], "years": (0, 3000), "limit": 2_500},
        {"flags": [], "min_score": 2, "limit": 40},
        {"flags": ["f_zero_bid", "f_single_bid"]},
        {"flags": ["f_corrigendum"], "org_keyword": "A", "limit": 9},
    ]
    assert (
        find_mismatched_cases(
            spark,
            indexed_release,
            unindexed,
            [(search.red_flag_explorer, options) for options in option_sets],
        )
        == []
    )


def test_explorer_stops_reading_once_limit_is_reached(spark, indexed_release, opened):
    result_df = search.red_flag_explorer(spark, indexed_release, limit=5)
    assert result_df.count() == 5 >= len(result_df.inputFiles())
    assert set(opened) == {"awards_by_risk"}
    assert (
        len(opened["awards_by_risk"])
        < len(Release(spark, indexed_release).files("awards_by_risk")) / 2
    )
