"""Tests for the drill-down store, the search index and the summary bundle."""

from __future__ import annotations

import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bidsift.plans import build, serving
from bidsift.reports import (
    central,
    organisations,
    overview,
    search,
    states,
    units,
    vendors,
)
from bidsift.sources.release import Draft, Release
from bidsift.sources.schemas import SourceError
from tests.compare import to_multiset, expected, read_published_tables
from tests.releases import copy_release, publish

STORE_REPORTS = [
    search.red_flag_explorer,
    organisations.org_flagged_awards,
    organisations.org_top_vendors,
    vendors.vendor_top_awards,
    vendors.vendor_top_buyers,
    units.state_top_awards,
]
BUNDLE_REPORTS = [
    states.region_rollup,
    states.state_ranking,
    central.central_ranking,
    vendors.vendor_leaderboard,
    organisations.org_scorecard,
    overview.notice_coverage,
]


@pytest.fixture(scope="module")
def store(spark, plain_release, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("store"))
    serving.build_drilldown_store(spark, plain_release, store_dir)
    return store_dir


@pytest.mark.parametrize("report", STORE_REPORTS)
def test_report_matches_spec_from_standalone_store_and_plain_release(
    spark, odd_dir, store, plain_release, report
):
    for data_dir in (store, plain_release):
        expected(odd_dir).check(report.__name__, report(spark, data_dir))


@pytest.mark.parametrize(
    ("report", "option", "key", "n_files"),
    [
        (organisations.org_flagged_awards, "org_id", "org_id", 1),
        (vendors.vendor_top_awards, "vendor_id", "vendor_id", 1),
        (organisations.org_flag_counts, "org_id", "org_id", 1),
        (units.central_top_awards, "org_id", "org_id", 1),
        (vendors.awards_over_time, "entity_id", "vendor_id", 2),
        (vendors.awards_over_time, "entity_id", "org_id", 2),
    ],
)
def test_point_lookup_reads_single_shard(
    spark, sample_dir, indexed_release, report, option, key, n_files
):
    awards_df = Release(spark, indexed_release).read("awards_by_org")
    assert len(awards_df.inputFiles()) == 16
    key_value = (
        awards_df.where("risk_score > 0")
        .dropna(subset=["vendor_id", "sub_unit"])
        .orderBy("internal_id")
        .first()[key]
    )
    result_df = report(spark, indexed_release, **{option: key_value})
    assert (
        len([file for file in result_df.inputFiles() if "/dim_org/" not in file])
        == n_files
    )
    expected_rows = [
        tuple(row.values())
        for row in expected(sample_dir).rows(report.__name__)
        if row[option] == key_value
    ]
    assert to_multiset(result_df) == Counter(expected_rows) != {}
    assert report(spark, indexed_release, **{option: "unknown"}).isEmpty()


@pytest.mark.parametrize(
    ("lists", "parent", "unit", "rank"),
    [
        ("state_top_awards", "state", "unit", "rank_in_state"),
        ("central_top_awards", "org_id", "sub_unit", "rank_in_org"),
    ],
)
def test_largest_awards_matches_filtered_full_ranking(
    spark, sample_dir, indexed_release, tmp_path, lists, parent, unit, rank
):
    rows = expected(sample_dir).rows(lists)
    (parent_key, unit_name), _ = Counter(
        (row[parent], row[unit]) for row in rows if row[unit]
    ).most_common(1)[0]
    parent_rows = [row for row in rows if row[parent] == parent_key]
    parent_ranks = {row[rank]: row["internal_id"] for row in parent_rows if row[rank]}
    unit_ranks = {
        row["rank_in_unit"]: row["internal_id"]
        for row in parent_rows
        if row[unit] == unit_name and row["rank_in_unit"]
    }
    for release_dir in (
        indexed_release,
        copy_release(
            spark, indexed_release, tmp_path / "plain", serving.DRILLDOWN.tables
        ),
    ):
        for unit_filter, expected_ranks in (
            (None, parent_ranks),
            (unit_name, unit_ranks),
        ):
            result_df = units.largest_awards(
                spark, release_dir, unit=unit_filter, **{parent: parent_key}
            )
            assert {
                row.rank_no: row.internal_id for row in result_df.collect()
            } == expected_ranks
            assert release_dir != indexed_release or len(result_df.inputFiles()) == 1
    with pytest.raises(ValueError, match="needs its state"):
        units.largest_awards(spark, indexed_release, unit=unit_name)


def test_partially_written_store_is_not_published(
    spark, odd_dir, store, plain_release, indexed_release, tmp_path, monkeypatch
):
    store_dir = str(shutil.copytree(store, tmp_path / "store"))
    original_write = Draft.write
    with monkeypatch.context() as patch, pytest.raises(KeyError):
        patch.setattr(
            Draft,
            "write",
            lambda draft, table, df: original_write(
                draft, {"awards_by_org": table}[table], df
            ),
        )
        serving.build_drilldown_store(spark, indexed_release, store_dir)
    assert read_published_tables(store_dir) == read_published_tables(store)
    expected(odd_dir).check(
        "served_awards", serving.build_drilldown_store(spark, plain_release, store_dir)
    )
    assert read_published_tables(store_dir) == read_published_tables(store)


def test_indexed_search_matches_full_scan(spark, odd_dir, plain_release, tmp_path):
    release_dir = str(shutil.copytree(plain_release, tmp_path / "release"))
    expected(odd_dir).check(
        "indexed_words", serving.build_search_index(spark, release_dir)
    )
    expected(odd_dir).check("risk_tiers", serving.build_risk_index(spark, release_dir))
    expected(odd_dir).check(
        "red_flag_explorer", search.red_flag_explorer(spark, release_dir)
    )
    assert (
        read_published_tables(plain_release).items()
        <= read_published_tables(release_dir).items()
    )
    for keywords in ("ROAD road", "cable 0% e_g", "upkeep oa", "absent"):
        for report in (search.award_search, search.notice_search):
            assert to_multiset(
                report(spark, release_dir, keywords=keywords)
            ) == to_multiset(report(spark, plain_release, keywords=keywords))


def test_bundle_is_globally_sorted_and_serves_rankings(
    spark, odd_dir, odd_release, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected(odd_dir).check(
        "bundle_extents",
        serving.publish_summary_bundle(session, odd_release, str(tmp_path)),
    )
    assert len(read_published_tables(tmp_path)) == 15
    assert (
        read_published_tables(tmp_path).items()
        <= read_published_tables(odd_release).items()
    )
    for report in BUNDLE_REPORTS:
        expected(odd_dir).check(report.__name__, report(spark, str(tmp_path)))

    files = sorted(Path(tmp_path).glob("versions/*/sum_value_anomaly/part-*"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    sort_keys = [(row["value_quality"], -row["contract_value_inr"]) for row in rows]
    assert len(files) > 1
    assert sort_keys == sorted(sort_keys)


def test_coverage_is_recomputed_when_only_brief_quality_report_is_published(
    spark, odd_dir, plain_release, tmp_path
):
    release_dir = copy_release(spark, plain_release, tmp_path / "release")
    with build.building(spark, release_dir, release_dir) as job:
        job.publish_stages([build.BRIEF_QUALITY])
    expected(odd_dir).check(
        "notice_coverage", overview.notice_coverage(spark, release_dir)
    )


def test_bundle_requires_complete_release_and_dedicated_directory(
    spark, plain_release, tmp_path
):
    release_dir = str(shutil.copytree(plain_release, tmp_path / "release"))
    with pytest.raises(FileExistsError):
        serving.publish_summary_bundle(spark, plain_release, release_dir)
    publish(spark, release_dir, without=["sum_org"])
    with pytest.raises(SourceError, match="sum_org is not published"):
        serving.publish_summary_bundle(spark, release_dir, str(tmp_path / "bundle"))
