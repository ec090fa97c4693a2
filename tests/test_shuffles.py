"""Tests that wide rows are bucketed once and that downstream jobs shuffle only keys and IDs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from bidsift.linkage.similar import edit_pairs
from bidsift.operators import dedup, skew
from bidsift.plans import build, changes, corrections, extension, maintenance
from bidsift.plans.tables import STAGING_TABLES, Tables
from bidsift.sources.layouts import LAYOUTS, SHARDS_SETTING
from bidsift.sources.release import Release
from bidsift.sources.schemas import SCRAPED_TABLES
from bidsift.sources.snapshot import Snapshot
from tests.builders import award, notice, write_snapshot
from tests.compare import to_multiset, read_published_tables
from tests.releases import copy_release, publish

IDS = range(1, 41)


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with automatic broadcast joins disabled, so every table is treated as large."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_broadcast_session.conf.set(SHARDS_SETTING, "4")
    return no_broadcast_session


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("source"),
        awards=[*map(award, IDS)],
        notices=[*map(notice, IDS)],
    )


@pytest.fixture(scope="module")
def built(session, source, tmp_path_factory) -> str:
    release_dir = str(tmp_path_factory.mktemp("built"))
    with build.building(session, source, release_dir) as job:
        job.rebuild([build.MARTS, build.INCREMENTAL_STATE])
    return release_dir


@pytest.fixture
def written(monkeypatch) -> list:
    """Record every DataFrame written during the test."""
    dfs = []

    def make_spy(original_write):
        def spy_write(writer, *args, **kwargs):
            dfs.append(writer._df)
            original_write(writer, *args, **kwargs)

        return spy_write

    for method in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, method, make_spy(getattr(DataFrameWriter, method))
        )
    return dfs


def find_wide_row_shuffles(
    dfs, column_pattern: str = "closing_at|doc_dl_end_at"
) -> list[str]:
    """Return the Exchange nodes that shuffle matching columns, by default those unique to full award and notice rows."""
    assert dfs
    explain = dfs[0].sparkSession._jvm.PythonSQLUtils.explainString
    # Spark removes a redundant repartition only when it has a downstream consumer, such as a write.
    consumer_dfs = (df.mapInArrow(lambda batches: batches, df.schema) for df in dfs)
    plans = " ".join(
        explain(df._jdf.queryExecution(), "formatted") for df in consumer_dfs
    )
    return re.findall(rf"\) Exchange\nInput .*\b(?:{column_pattern})#.*", plans)


def test_build_does_not_shuffle_parsed_rows(session, source, tmp_path, written):
    build.build_core_model(session, source, str(tmp_path))
    release = Release(session, tmp_path)
    assert find_wide_row_shuffles(written) == []
    assert (
        release.read("fact_award").count()
        == release.read("fact_tender").count()
        == len(IDS)
    )
    assert [file.endswith(".zstd.parquet") for file in release.files("fact_award")] == [
        True
    ] * 4


@pytest.mark.parametrize("ids", [(1, 2, 3), (1, 2, 2), (1, 2, None)])
def test_bucketed_dedup_matches_plain_dedup_for_unique_duplicate_and_null_ids(
    session, ids
):
    rows = [(internal_id, key, True, None) for internal_id, key in zip(ids, "aab")]
    df = session.createDataFrame(
        rows, "internal_id long, award_key string, has_detail boolean, scraped_at date"
    )
    assert to_multiset(dedup.deduplicate_bucketed_captures(df)) == to_multiset(
        dedup.deduplicate_by_award_key(df)
    )


def test_unbucketed_staging_table_can_be_read_and_patched(
    session, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.delitem(LAYOUTS, "stg_award")
        publish(
            session,
            tmp_path,
            stg_award=session.range(3)
            .toDF("internal_id")
            .withColumn("title", lit("old")),
        )
    with Release(session, tmp_path).next_version() as draft:
        updates_df = (
            session.range(2, 4).toDF("internal_id").withColumn("title", lit("new"))
        )
        draft.patch("stg_award", draft.select(updates_df, "internal_id"), updates_df)
    patched_df = Release(session, tmp_path).read("stg_award").distinct()
    assert sorted(patched_df.collect()) == [
        (0, "old"),
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]


def test_denormalize_awards_joins_names_without_shuffling_wide_rows(session, built):
    denormalized_df = Tables.open(session, built).derive("awards_by_org")
    assert find_wide_row_shuffles([denormalized_df], "title") == []
    assert denormalized_df.dropna(subset=["org_name", "vendor_name"]).count() == len(
        IDS
    )


@pytest.mark.parametrize("ids", [(1, 2, 3, 4), (1, 1, 3, 4), (None, 2, 3, 4)])
def test_join_preserving_buckets_matches_left_join(spark, session, ids):
    for test_session in (spark, session):
        df = test_session.createDataFrame(
            zip(ids, ["a", "b", "c", None]), "id long, key string"
        )
        lookup_df = test_session.createDataFrame(
            [("a", 1), ("b", None), ("b", 2), (None, 3)], "key string, value int"
        )
        joined_df = skew.join_preserving_buckets(df, lookup_df, "key", row_id="id")
        assert to_multiset(joined_df.select("key", "id", "value")) == to_multiset(
            df.join(lookup_df, "key", "left")
        )


def test_remap_orgs_does_not_shuffle_fact_rows(session, built, tmp_path, written):
    report = maintenance.remap_orgs(
        session, copy_release(session, built, tmp_path / "release")
    )
    assert find_wide_row_shuffles(written) == []
    assert report.select("n_awards", "n_notices", "n_flags").collect() == [
        (len(IDS),) * 3
    ]


def test_patching_all_buckets_does_not_shuffle_existing_rows(
    session, built, tmp_path, written
):
    with Release(
        session, copy_release(session, built, tmp_path / "release")
    ).next_version() as draft:
        updates_df = (
            draft.read("fact_award")
            .where("internal_id > 10")
            .withColumn("title", lit("Corrected"))
        )
        draft.patch(
            "fact_award",
            draft.select(updates_df, "internal_id"),
            updates_df.where("internal_id > 15"),
        )
    assert find_wide_row_shuffles(written) == []
    assert dict(draft.read("fact_award").groupBy("title").count().collect()) == {
        "Road repair": 10,
        "Corrected": 25,
    }


def test_large_change_batch_does_not_shuffle_wide_rows(
    session, built, tmp_path, written
):
    release_dir = copy_release(session, built, tmp_path / "release")
    single_bid_cols = {"bids_received": lit(1), "change": lit("replace")}
    batch_df = (
        Release(session, release_dir)
        .read("fact_award")
        .where("internal_id > 10")
        .withColumns(single_bid_cols)
    )
    report = changes.apply_change_batch(release_dir, batch_df, 1)
    assert find_wide_row_shuffles(written) == []
    assert report.where("mart = 'sum_org'").select(
        "n_awards", "n_single_bid"
    ).collect() == [(40, 30)]


def test_refresh_does_not_shuffle_parsed_rows(
    session, source, built, tmp_path, written
):
    report = maintenance.refresh_release(
        session, source, copy_release(session, built, tmp_path / "release")
    )
    assert find_wide_row_shuffles(written) == []
    assert report.select("n_added", "n_removed").distinct().collect() == [(0, 0)]


def test_multi_file_input_is_shuffled_once_without_large_text_columns(
    session, odd_dir, odd_release, tmp_path, written
):
    for table in SCRAPED_TABLES:
        Snapshot(session, odd_dir).read(table).repartition(3).write.parquet(
            f"{tmp_path}/raw/{table}.parquet"
        )
    written.clear()
    with build.building(session, f"{tmp_path}/raw", f"{tmp_path}/release") as job:
        job.publish(STAGING_TABLES)
    assert find_wide_row_shuffles(written, "details_json|title|description_text") == []
    assert len(find_wide_row_shuffles(written, "internal_id")) == len(SCRAPED_TABLES)
    assert read_published_tables(f"{tmp_path}/release") == {
        table: read_published_tables(odd_release)[table] for table in STAGING_TABLES
    }


def test_single_row_group_input_is_shuffled_once_and_parsed_after_bucketing(
    session, source, tmp_path, written
):
    with build.building(session, source, str(tmp_path)) as job:
        job.publish(STAGING_TABLES)
    assert len(find_wide_row_shuffles(written, "details_json")) == len(STAGING_TABLES)
    assert len(find_wide_row_shuffles(written, "internal_id")) == len(SCRAPED_TABLES)


def test_refresh_compares_fact_ids_without_shuffle(session, built, tmp_path):
    new_ids = range(31, 51)
    new_snapshot = write_snapshot(
        tmp_path / "newer",
        awards=[*map(award, new_ids)],
        notices=[*map(notice, new_ids)],
    )
    report = maintenance.refresh_release(
        session, new_snapshot, copy_release(session, built, tmp_path / "release")
    )
    assert find_wide_row_shuffles([report], "internal_id|key") == []
    assert set(to_multiset(report)) == {
        *((table, 1, 1, 0, 0) for table in ("dim_org", "dim_vendor")),
        *(
            (table, 40, 20, 10, 30)
            for table in ("fact_award", "fact_tender", "flag_award")
        ),
    }


def test_refresh_counts_are_independent_of_bucket_count(session, built, tmp_path):
    eight_bucket_session = session.newSession()
    new_ids = range(31, 51)
    eight_bucket_session.conf.set(SHARDS_SETTING, "8")
    new_snapshot = write_snapshot(tmp_path / "newer", awards=[*map(award, new_ids)])
    report = maintenance.refresh_release(
        eight_bucket_session,
        new_snapshot,
        copy_release(session, built, tmp_path / "release"),
    )
    assert {("fact_award", 40, 20, 10, 30), ("fact_tender", 40, 0, 0, 40)} <= set(
        to_multiset(report)
    )


def test_correction_requests_carry_forward_without_writing_wide_rows(
    session, source, built, tmp_path, written
):
    release_dir = copy_release(session, built, tmp_path / "release")
    corrections.apply_correction_requests(
        release_dir, session.sql("SELECT 7L AS internal_id, 'annotate' AS action")
    )
    written.clear()
    with build.building(session, source, release_dir) as job:
        job.carry_requests_forward()
    assert not any("closing_at" in df.columns for df in written)
    assert job.release.read("award_note").select("internal_id", "action").collect() == [
        (7, "annotate")
    ]


def test_large_incremental_load_does_not_shuffle_parsed_rows(
    session, built, tmp_path, written
):
    release_dir = copy_release(session, built, tmp_path / "release")
    new_ids = range(41, 81)
    delivery_dir = write_snapshot(
        tmp_path / "delivery",
        awards=[*map(award, new_ids)],
        notices=[*map(notice, new_ids)],
    )
    extension.extend_release(session, delivery_dir, release_dir)
    assert find_wide_row_shuffles(written) == []
    assert sorted(
        row.internal_id
        for row in Release(session, release_dir).read("fact_award").collect()
    ) == [*IDS, *new_ids]


def test_edit_pairs_does_not_reaggregate_exploded_trigrams(session, written):
    # The names are synthetic.
    rows = [
        ("tavorin works", True, False),
        ("tavorim works", False, True),
        ("pelu", True, True),
        (None, True, True),
    ]
    pairs_df = edit_pairs(
        session.createDataFrame(rows, "text string, is_left boolean, is_right boolean"),
        2,
        6,
    )
    assert pairs_df.collect() == [("tavorin works", "tavorim works", 1)]
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in written]
    assert plans and not any("collect_set" in plan for plan in plans)
