"""Test maintenance operations on a published release and recovery from interrupted runs."""

from __future__ import annotations

import shutil

import pytest

from bidsift.operators import flags
from bidsift.plans import build, maintenance
from bidsift.reports.search import red_flag_explorer
from bidsift.sources.release import Release
from bidsift.sources.schemas import SourceError
from tests.builders import SCRAPED, award, notice, write_snapshot
from tests.compare import to_multiset, read_published_tables
from tests.releases import publish, rederive_release


@pytest.fixture
def release(spark, odd_release, tmp_path) -> Release:
    """Return a copy of the edge-case release that a test can safely modify."""
    return Release(spark, shutil.copytree(odd_release, tmp_path / "release"))


def files_in_use(spark, release_dir) -> set[str]:
    release = Release(spark, release_dir)
    return {file for table in release.manifest.tables for file in release.files(table)}


def test_refresh_counts_changed_keys_and_replaces_all_files(spark, tmp_path):
    original = award(1, tender_id="T")
    removed = award(2, winner="Gone Traders", org_name="Gone Board")
    old_source = write_snapshot(tmp_path / "older", awards=[original, removed])
    rescraped = award(3, tender_id="T", scraped_at=SCRAPED.replace(month=6))
    new_source = write_snapshot(
        tmp_path / "newer",
        awards=[original, rescraped, award(4), award(5)],
        notices=[notice(4)],
    )
    release_dir = str(tmp_path / "release")
    expected_dir = str(tmp_path / "fresh")
    for source, target in ((old_source, release_dir), (new_source, expected_dir)):
        with build.building(spark, source, target) as job:
            job.rebuild([build.STATE])
    old_files = files_in_use(spark, release_dir)

    assert set(
        to_multiset(maintenance.refresh_release(spark, new_source, release_dir))
    ) == {
        ("dim_org", 2, 1, 0, 1),
        ("dim_vendor", 2, 1, 0, 1),
        ("fact_award", 2, 3, 3, 2),
        ("flag_award", 2, 3, 3, 2),
        ("fact_tender", 0, 1, 1, 0),
    }
    assert read_published_tables(release_dir) == read_published_tables(expected_dir)
    assert not old_files & files_in_use(spark, release_dir)


def test_refresh_keeps_old_release_readable_and_can_be_retried_after_failure(
    spark, tmp_path, monkeypatch
):
    old_source = write_snapshot(tmp_path / "older", awards=[award(1)])
    new_source = write_snapshot(tmp_path / "newer", awards=[award(2), award(3)])
    release_dir = tmp_path / "release"
    expected_dir = tmp_path / "fresh"
    for source, target in ((old_source, release_dir), (new_source, expected_dir)):
        build.build_core_model(spark, source, str(target))

    def query_then_fail(awards_df):
        assert [
            row.internal_id
            for row in red_flag_explorer(spark, str(release_dir), flags=[]).collect()
        ] == [1]
        raise ZeroDivisionError

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(flags, "with_score", query_then_fail)
        maintenance.refresh_release(spark, new_source, str(release_dir))
    assert ("fact_award", 1, 2, 2, 1) in to_multiset(
        maintenance.refresh_release(spark, new_source, str(release_dir))
    )
    assert read_published_tables(release_dir) == read_published_tables(expected_dir)
    assert Release(spark, release_dir).manifest.brief_report
    assert {entry.name for entry in release_dir.iterdir()} == {
        entry.name for entry in expected_dir.iterdir()
    }


def test_refresh_is_rejected_if_crosswalk_would_be_stale(
    spark, release, odd_release, tmp_path
):
    with pytest.raises(SourceError, match="company_register is missing"):
        maintenance.refresh_release(
            spark,
            write_snapshot(tmp_path / "newer", companies=None),
            release.folder.uri,
        )
    assert read_published_tables(release.folder.uri) == read_published_tables(
        odd_release
    )


def test_rebuild_flags_ignores_existing_table_contents(spark, release, odd_release):
    publish(spark, release.folder.uri, flag_award=spark.range(3).toDF("internal_id"))
    report = dict(maintenance.rebuild_flags(spark, release.folder.uri).collect())
    assert read_published_tables(release.folder.uri) == read_published_tables(
        odd_release
    )
    assert (report["rows"], report["risk_score NULL"]) == (
        release.read("fact_award").count(),
        0,
    )
    maintenance.roll_back(spark, release.folder.uri)
    assert read_published_tables(release.folder.uri)["flag_award"] == {
        (0,): 1,
        (1,): 1,
        (2,): 1,
    }


def test_flag_rule_change_propagates_to_derived_tables(
    spark, release, odd_release, tmp_path, monkeypatch
):
    monkeypatch.setattr(flags, "HIGH_FEE_RUPEES", 0)
    maintenance.rebuild_flags(spark, release.folder.uri)
    before = read_published_tables(odd_release)
    after = read_published_tables(release.folder.uri)
    assert {"sum_flag", "sum_risk", "awards_by_org"} <= {
        table for table in before if before[table] != after[table]
    }
    assert after == read_published_tables(
        rederive_release(spark, odd_release, tmp_path / "afresh")
    )


def test_flags_are_not_published_when_join_duplicates_awards(
    spark, release, odd_release, monkeypatch
):
    collapse = flags.collapse_notices
    monkeypatch.setattr(
        flags,
        "collapse_notices",
        lambda notices: collapse(notices).union(collapse(notices)),
    )
    with pytest.raises(maintenance.VerificationError):
        maintenance.rebuild_flags(spark, release.folder.uri)
    assert read_published_tables(release.folder.uri) == read_published_tables(
        odd_release
    )


def test_backfill_restores_portal_ids_in_fact_award(
    spark, release, odd_dir, odd_release
):
    publish(
        spark,
        release.folder.uri,
        fact_award=release.read("fact_award").drop(*maintenance.PORTAL_ID_COLUMNS),
    )
    report = dict(
        maintenance.backfill_portal_ids(spark, odd_dir, release.folder.uri).collect()
    )
    assert read_published_tables(release.folder.uri) == read_published_tables(
        odd_release
    )
    assert report.pop("rows") == sum(report.values())
    assert set(report) == {"Tender ID", "Reference Number", "none"}


@pytest.fixture
def unmerged(spark, tmp_path) -> str:
    orgs = [
        ("a", "Orissa", "orissa", None, "state"),
        ("b", "Odisha||Works", "odisha||works", "State", "state"),
        ("c", "odisha", "odisha", "PSU", "psu"),
        ("d", "Idle Board", "idle board", None, "other"),
    ]
    schema = "org_id string, org_name_raw string, name_norm string, org_type string, govt_level string"
    rows = [(1, "a", "x"), (2, "b", "y"), (3, None, "z")]
    fact_df = spark.createDataFrame(
        rows, "internal_id long, org_id string, note string"
    )
    tables = dict.fromkeys(maintenance.TABLES_WITH_ORG_IDS, fact_df)
    return publish(
        spark,
        tmp_path / "unmerged",
        dim_org=spark.createDataFrame(orgs, schema),
        **tables,
    )


def test_remap_orgs_merges_name_variants_and_updates_foreign_keys(spark, unmerged):
    merged = {
        row.name_norm: row for row in maintenance.remap_orgs(spark, unmerged).collect()
    }
    assert merged["odisha"][2:] == ("Odisha", "PSU", "state", 3, 2, 2, 2)
    assert merged["idle board"][2:] == ("Idle Board", None, "other", 1, 0, 0, 0)
    new_id = merged["odisha"].org_id
    for table in maintenance.TABLES_WITH_ORG_IDS:
        assert read_published_tables(unmerged)[table] == {
            (1, new_id, "x"): 1,
            (2, new_id, "y"): 1,
            (3, None, "z"): 1,
        }
