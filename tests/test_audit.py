"""Tests that audits detect corrupt data and report it as rows instead of raising exceptions."""

from __future__ import annotations

import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from bidsift.plans import audit
from bidsift.sources.release import Release
from tests.builders import NO_PAGE, award, notice, write_snapshot
from tests.compare import to_multiset
from tests.releases import copy_release, publish

CORRUPTIONS = {
    "tiers_present": ("sum_value_quality", lambda df: df.limit(4)),
    "anomaly_tiers_only": (
        "sum_value_anomaly",
        lambda df: df.replace("review", None, "value_quality"),
    ),
    "junk_listed": (
        "sum_value_anomaly",
        lambda df: df.where("value_quality <> 'junk_sequence'"),
    ),
    "junk_excluded": (
        "fact_award",
        lambda df: df.withColumn("value_is_suspect", lit(False)),
    ),
    "flags_match_awards": (
        "flag_award",
        lambda df: df.withColumn("internal_id", col("internal_id") + 1),
    ),
    "score_never_null": ("flag_award", lambda df: df.replace(3, None, "risk_score")),
}


def get_failed_checks(report_df) -> set[str]:
    return {
        row.check_name
        for row in report_df.collect()
        if (row.ok, row.result) != (True, "PASS")
    }


@pytest.mark.parametrize("check", CORRUPTIONS)
def test_each_corruption_fails_only_its_corresponding_check(
    spark, odd_release, tmp_path, check
):
    release_dir = str(shutil.copytree(odd_release, tmp_path / "release"))
    table, corrupt = CORRUPTIONS[check]
    publish(
        spark, release_dir, **{table: corrupt(Release(spark, odd_release).read(table))}
    )
    assert get_failed_checks(audit.audit_release(spark, release_dir)) == {check}


def test_missing_and_corrupt_files_fail_only_dependent_checks(
    spark, odd_release, tmp_path
):
    release_dir = copy_release(
        spark, odd_release, tmp_path / "release", ["sum_value_quality"]
    )
    for file in Path(release_dir).glob("versions/*/flag_award/part-*"):
        file.write_bytes(b"not Parquet")
    report_df = audit.audit_release(spark, str(release_dir))
    assert report_df.count() == 7
    assert get_failed_checks(report_df) == {
        "tiers_present",
        "flags_match_awards",
        "score_never_null",
    }


def test_reports_mismatch_between_tier_rule_and_truth_table(
    spark, odd_release, monkeypatch
):
    monkeypatch.setattr(
        audit, "TIER_TRUTH_TABLE", (*audit.TIER_TRUTH_TABLE, ("50", "clean"))
    )
    assert get_failed_checks(audit.audit_release(spark, odd_release)) == {"tier_rule"}


def test_known_junk_ids_must_appear_in_anomaly_table(spark, odd_release):
    anomalies_df = Release(spark, odd_release).read("sum_value_anomaly")
    junk_id = (
        anomalies_df.where("value_quality = 'junk_magnitude' AND portal_id IS NOT NULL")
        .first()
        .portal_id
    )
    assert (
        get_failed_checks(audit.audit_release(spark, odd_release, known_junk=[junk_id]))
        == set()
    )
    assert get_failed_checks(
        audit.audit_release(spark, odd_release, known_junk=[junk_id, "unknown"])
    ) == {"known_junk_listed"}


def test_invalid_raw_rows_are_quarantined_with_all_columns_and_counted(spark, tmp_path):
    malformed_award = award(2, value="lots", bids="few", dated="soon")
    awards = [
        award(1, value=" ", bids="", dated=None),
        malformed_award,
        award(3, org_name=" &amp; ", blob=NO_PAGE),
    ]
    source_dir = write_snapshot(
        tmp_path / "source", awards=awards, notices=[notice(1, blob="[]")]
    )

    findings = to_multiset(
        audit.validate_sources(spark, source_dir, str(tmp_path / "quarantine"))
    )
    assert set(findings) == {
        ("award_details", 2, "bad_value"),
        ("award_details", 2, "bad_bids"),
        ("award_details", 2, "bad_date"),
        ("award_listings", 3, "no_detail"),
        ("award_listings", 3, "no_org"),
        ("notice_details", 1, "invalid_json"),
    }
    counts_df = spark.read.parquet(
        str(tmp_path / "quarantine" / "problem_counts.parquet")
    )
    assert to_multiset(counts_df) == Counter(
        (table, problem, 1) for table, _, problem in findings
    )
    (quarantined_row,) = spark.read.parquet(
        str(tmp_path / "quarantine" / "faulty_award_details.parquet")
    ).collect()
    assert quarantined_row.asDict() == {
        **malformed_award.page,
        "problems": ["bad_value", "bad_bids", "bad_date"],
    }
