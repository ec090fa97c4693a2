"""Tests for applying corrections to a published release, using synthetic awards and requests."""

from __future__ import annotations

import shutil
from decimal import Decimal

import pytest

from bidsift.operators import upkeep
from bidsift.plans.build import build_core_model, build_release, build_summary_marts
from bidsift.plans.changes import apply_change_batch
from bidsift.plans.corrections import (
    carry_corrections_forward,
    apply_correction_requests,
)
from bidsift.reports.search import red_flag_explorer
from bidsift.sources.release import Release
from tests.builders import SCRAPED, award, notice, write_snapshot
from tests.compare import to_multiset, read_published_tables

REQUEST_SCHEMA = "internal_id long, action string, corrected_text string, note string"
REQUESTS = [
    (1, "correct", "50,00,000", None),
    (2, "annotate", None, "checked"),
    (3, "remove", None, None),
]
MISPARSED_AMOUNT = "Rs. 50,00,000"


@pytest.fixture(scope="module")
def releases(spark, tmp_path_factory) -> dict[str, str]:
    """Build one release with data errors and a reference release from a clean source."""
    sources = {
        "faulty": [award(1, value=MISPARSED_AMOUNT), award(2), award(3)],
        "sound": [award(1, value="5000000"), award(2)],
    }
    release_dirs = {name: str(tmp_path_factory.mktemp(name)) for name in sources}
    for name, awards in sources.items():
        source_dir = write_snapshot(
            tmp_path_factory.mktemp("source"),
            awards=awards,
            notices=[notice(1)],
            companies=None,
        )
        build_release(spark, source_dir, release_dirs[name])
    return release_dirs


@pytest.fixture
def folder(releases, tmp_path) -> str:
    return str(shutil.copytree(releases["faulty"], tmp_path / "release"))


def test_corrections_update_all_tables_atomically_and_are_idempotent(
    spark, releases, folder, monkeypatch
):
    requests_df = spark.createDataFrame(
        [*REQUESTS, REQUESTS[0], (99, "remove", None, None)], REQUEST_SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(upkeep, "figures", lambda *args: 1 / 0)
        apply_correction_requests(folder, requests_df)
    assert read_published_tables(folder) == read_published_tables(releases["faulty"])

    report_rows = to_multiset(apply_correction_requests(folder, requests_df))
    assert set(report_rows) == {
        (
            1,
            "correct",
            MISPARSED_AMOUNT,
            Decimal("0.50"),
            5_000_000,
            "clean",
            2,
            2,
            5_500_000,
        ),
        (2, "annotate", "500000", None, 500_000, "clean", 0, 2, 5_500_000),
    }
    corrected_tables = read_published_tables(folder)
    clean_tables = read_published_tables(releases["sound"])
    assert {
        table
        for table in corrected_tables
        if corrected_tables[table] != clean_tables.get(table)
    } == {
        "stg_award",
        "fact_award",
        "correction_log",
        "award_note",
    }
    assert to_multiset(red_flag_explorer(spark, folder, flags=[])) == to_multiset(
        red_flag_explorer(spark, releases["sound"], flags=[])
    )
    log_df = (
        Release(spark, folder)
        .read("correction_log")
        .select("internal_id", "value_before", "value_after", "applied")
    )
    assert set(to_multiset(log_df)) == {
        (1, Decimal("0.50"), 5_000_000, True),
        (2, 500_000, 500_000, True),
        (3, 500_000, None, True),
        (99, None, None, False),
    }

    assert to_multiset(apply_correction_requests(folder, requests_df)) == report_rows
    assert read_published_tables(folder) == corrected_tables
    updated_report_df = apply_correction_requests(
        folder,
        requests_df.union(
            spark.createDataFrame([(1, "correct", "700", None)], REQUEST_SCHEMA)
        ),
    )
    assert updated_report_df.where("internal_id = 1").first()[3:7] == (
        5_000_000,
        700,
        "clean",
        0,
    )


@pytest.mark.parametrize(
    "faulty",
    [(1, "correct", "7", None), (4, "correct", None, None), (4, None, None, None)],
)
def test_invalid_requests_leave_release_unchanged(spark, releases, folder, faulty):
    with pytest.raises(ValueError, match="request needs|more than one"):
        apply_correction_requests(
            folder, spark.createDataFrame([*REQUESTS, faulty], REQUEST_SCHEMA)
        )
    assert read_published_tables(folder) == read_published_tables(releases["faulty"])


def test_earlier_correction_can_be_restored_but_request_id_applies_only_once(
    spark, folder
):
    def apply_corrections(*requests):
        requests_df = spark.createDataFrame(
            requests, "corrected_text string, request_id string"
        )
        report_df = apply_correction_requests(
            folder,
            requests_df.selectExpr("*", "2 AS internal_id", "'correct' AS action"),
        )
        return report_df.where("internal_id = 2").first().contract_value_inr, len(
            read_published_tables(folder)["correction_log"]
        )

    first = ("1000", None)
    second = ("2000", "ticket 7")
    assert [apply_corrections(request) for request in (first, second, first)] == [
        (1_000, 1),
        (2_000, 2),
        (1_000, 3),
    ]
    assert (
        apply_corrections(first)
        == apply_corrections(second)
        == apply_corrections(first, second)
        == (1_000, 3)
    )


def test_removals_persist_after_change_batch_and_preserve_dimension_names_and_counts(
    spark, tmp_path
):
    awards = [
        award(1, winner="ALPHA Builders"),
        award(2, winner="Alpha Builders"),
        award(3, winner="Once Only"),
    ]
    source_dir = write_snapshot(tmp_path / "source", awards=awards)
    release_dir = str(tmp_path / "release")
    build_summary_marts(spark, source_dir, release_dir)
    redelivered_df = (
        Release(spark, release_dir)
        .read("fact_award")
        .selectExpr("*", "'add' AS change")
    )
    apply_correction_requests(
        release_dir,
        spark.createDataFrame(
            [(1, "remove"), (3, "remove")], ["internal_id", "action"]
        ),
    )
    apply_change_batch(release_dir, redelivered_df, 1)
    incremental_tables = read_published_tables(release_dir)
    read_table = Release(spark, release_dir).read
    assert read_table("sum_overview").first().total_vendors == 2
    assert [row.vendor_name for row in read_table("sum_vendor").collect()] == [
        "ALPHA Builders"
    ]
    build_summary_marts(spark, source_dir, release_dir)
    assert read_published_tables(release_dir) == incremental_tables


def test_corrections_carry_forward_across_refreshes(spark, folder, tmp_path):
    def make_rescraped_award(original_id, **overrides):
        return award(
            10 + original_id,
            tender_id=f"2021_PWD_{original_id}_1",
            scraped_at=SCRAPED.replace(month=6),
            **overrides,
        )

    apply_correction_requests(folder, spark.createDataFrame(REQUESTS, REQUEST_SCHEMA))
    # The corrected award has a newer duplicate, the annotated one is missing, and the removed one reappears with a new ID.
    awards = [
        award(1, value=MISPARSED_AMOUNT),
        make_rescraped_award(1, value=MISPARSED_AMOUNT),
        make_rescraped_award(3),
    ]
    second_snapshot = write_snapshot(
        tmp_path / "newer", awards=awards, notices=[notice(1)], companies=None
    )
    assert set(
        to_multiset(carry_corrections_forward(spark, second_snapshot, folder))
    ) == {
        (1, "correct", 11, True, True, 5_000_000, "clean", 2, 1, 5_000_000),
        (2, "annotate", None, False, False, None, None, None, None, None),
        (3, "remove", 13, True, False, None, None, None, 1, 5_000_000),
    }
    assert {row[0] for row in read_published_tables(folder)["state_award"]} == {1, 11}

    third_snapshot = write_snapshot(
        tmp_path / "newest",
        awards=[*awards[1:], make_rescraped_award(2)],
        companies=None,
    )
    build_core_model(spark, third_snapshot, folder)
    assert set(read_published_tables(folder)["award_note"]) == {
        (11, "correct", Decimal("0.50"), "50,00,000", None),
        (12, "annotate", None, None, "checked"),
    }
    values_df = (
        Release(spark, folder)
        .read("fact_award")
        .select("internal_id", "contract_value_inr")
    )
    assert dict(values_df.collect()) == {11: 5_000_000, 12: 500_000}
