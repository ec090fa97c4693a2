"""Tests for incremental award change batches, checked against a full recompute. All changes are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, desc, lit, pmod, when, xxhash64

from bidsift.operators import upkeep
from bidsift.operators.corrections import with_corrected_values
from bidsift.operators.tallies import union_with_labels
from bidsift.plans import build
from bidsift.plans.changes import HIERARCHY_COLUMNS, apply_change_batch
from bidsift.plans.corrections import apply_correction_requests
from bidsift.sources.release import Release
from tests.builders import award, write_snapshot
from tests.compare import to_multiset, differing_tables
from tests.releases import copy_release, count_newly_written_files, rederive_release


def test_incremental_update_matches_full_recompute(spark, indexed_release, tmp_path):
    release_dir = copy_release(spark, indexed_release, tmp_path / "release")
    read_table = Release(spark, release_dir).read
    bucket = pmod(xxhash64("internal_id"), lit(10))
    awards_df = read_table("fact_award").join(
        read_table("awards_by_org").select("internal_id", *HIERARCHY_COLUMNS),
        "internal_id",
    )
    largest_org_id = read_table("sum_org").orderBy(desc("n_awards")).first().org_id
    is_withdrawn = (
        (bucket == 0)
        | col("org_id").eqNullSafe(largest_org_id)
        | col("award_year").eqNullSafe(2015)
    )
    junk_value = when(col("bids_received") > 2, "12345678").otherwise("0")
    updated_df = with_corrected_values(
        awards_df.where((bucket == 1) & ~is_withdrawn), junk_value
    ).withColumns(
        {
            "bids_received": lit(1),
            "title": lit("Zebra crossing"),
            "vendor_id": lit(None),
        }
    )
    added_df = awards_df.where((bucket == 2) & ~is_withdrawn).withColumns(
        {
            "internal_id": -col("internal_id"),
            "award_year": lit(2040),
            "state": lit(None),
            "sub_unit": lit("New"),
        }
    )
    withdrawn_df = awards_df.where(is_withdrawn).select("internal_id")
    changes_df = union_with_labels(
        "change", {"withdraw": withdrawn_df, "replace": updated_df, "add": added_df}
    )

    report_df = apply_change_batch(release_dir, changes_df, 1)
    expected_df = (
        awards_df.where(~is_withdrawn & (bucket != 1)).union(updated_df).union(added_df)
    )
    release = Release(spark, release_dir)
    assert to_multiset(release.read("fact_award")) == to_multiset(
        expected_df.select(*release.columns("fact_award"))
    )
    assert (
        differing_tables(
            release_dir, rederive_release(spark, release_dir, tmp_path / "afresh")
        )
        == set()
    )
    assert report_df.where(col("group_id") == largest_org_id).first()[:5] == (
        1,
        "sum_org",
        largest_org_id,
        None,
        None,
    )
    assert report_df.where("group_id = 'all'").first().n_awards == expected_df.count()

    assert (
        apply_change_batch(release_dir, changes_df, 1).schema.simpleString()
        == report_df.schema.simpleString()
    )
    assert apply_change_batch(release_dir, changes_df, 1).isEmpty()
    assert Release(spark, release_dir).version == release.version


def test_correction_rewrites_only_affected_files_and_annotation_skips_facts(
    spark, indexed_release, tmp_path
):
    release_dir = copy_release(spark, indexed_release, tmp_path / "release")
    awards_df = (
        Release(spark, release_dir)
        .read("awards_by_org")
        .dropna(subset=["unit", "vendor_id"])
    )
    request_df = awards_df.where("NOT value_is_suspect").selectExpr(
        "min(internal_id) AS internal_id", "7 AS corrected_text"
    )
    apply_correction_requests(
        release_dir, request_df.withColumn("action", lit("annotate"))
    )
    assert set(count_newly_written_files(release_dir)) == {
        "correction_log",
        "award_note",
    }

    apply_correction_requests(
        release_dir, request_df.withColumn("action", lit("correct"))
    )
    file_counts = count_newly_written_files(release_dir)
    assert (
        file_counts.pop("award_tallies") <= 3
        and file_counts.pop("awards_by_risk") <= 2
        and file_counts.pop("award_ranks") <= 2
    )
    assert set(file_counts.values()) == {1}
    for table in (
        "fact_award",
        "flag_award",
        "awards_by_org",
        "awards_by_vendor",
        "sum_vendor",
    ):
        assert (
            table in file_counts and len(Release(spark, release_dir).files(table)) == 16
        )
    assert not file_counts.keys() & {
        "state_award",
        "word_index",
        "word_grams",
        "sum_month",
        "sum_central",
        "dim_vendor",
    }


@pytest.fixture(scope="module")
def marts_only(spark, tmp_path_factory) -> str:
    release_dir = str(tmp_path_factory.mktemp("marts"))
    build.build_summary_marts(
        spark,
        write_snapshot(tmp_path_factory.mktemp("source"), awards=[award(1)]),
        release_dir,
    )
    return release_dir


def test_failed_batch_can_be_retried_and_withdrawing_last_award_empties_marts(
    spark, marts_only, tmp_path, monkeypatch
):
    release_dir = copy_release(spark, marts_only, tmp_path / "release")
    changes_df = spark.createDataFrame(
        [(1, "withdraw"), (1, "withdraw"), (99, "withdraw")], ["internal_id", "change"]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(upkeep, "figures", lambda tallies: 1 / 0)
        apply_change_batch(release_dir, changes_df, 7)
    assert differing_tables(release_dir, marts_only) == set(
        build.INCREMENTAL_STATE.tables
    )

    assert apply_change_batch(release_dir, changes_df, 7).where(
        "group_id = 'all'"
    ).first()[4:8] == (0, None, 0, 1)
    assert (
        differing_tables(
            release_dir, rederive_release(spark, release_dir, tmp_path / "afresh")
        )
        == set()
    )
    assert apply_change_batch(release_dir, changes_df.limit(0), 8).isEmpty()


@pytest.mark.parametrize(
    "faulty", [(1, "add"), (None, "withdraw"), (1, "drop"), (1, None)]
)
def test_rejects_invalid_batch(spark, odd_release, faulty):
    with pytest.raises(ValueError, match="exactly one change"):
        apply_change_batch(
            odd_release,
            spark.createDataFrame([faulty], "internal_id long, change string"),
            1,
        )
