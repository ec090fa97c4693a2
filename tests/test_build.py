"""Tests for publishing a release: reruns, interrupted builds, and missing or empty sources."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bidsift.plans import build
from bidsift.reports.search import red_flag_explorer
from bidsift.sources.csv_files import export_csv
from bidsift.sources.release import Draft, Release
from bidsift.sources.schemas import RAW_SCHEMAS, SourceError
from bidsift.sources.snapshot import Snapshot
from tests.builders import EMAIL, SCRAPED, award, notice, write_snapshot
from tests.compare import to_multiset, read_published_tables
from tests.releases import copy_release


def read_file_contents(directory) -> dict[Path, bytes]:
    return {
        file: file.read_bytes() for file in Path(directory).rglob("*") if file.is_file()
    }


def test_release_has_all_tables_and_no_email_address(odd_release):
    tables = read_published_tables(odd_release)
    auxiliary_tables = {
        "regions",
        *build.STAGING_TABLES,
        *build.DRILLDOWN.tables,
        *build.INCREMENTAL_STATE.tables,
    }
    assert len(tables.keys() - auxiliary_tables) == 22
    assert EMAIL not in repr(tables)


def test_fact_foreign_keys_exist_in_dimensions(spark, odd_release):
    read_table = Release(spark, odd_release).read
    foreign_keys = [
        ("fact_award", "dim_org", "org_id"),
        ("fact_tender", "dim_org", "org_id"),
        ("fact_award", "dim_vendor", "vendor_id"),
    ]
    for fact, dimension, join_key in foreign_keys:
        assert (
            read_table(fact)
            .dropna(subset=join_key)
            .join(read_table(dimension), join_key, "anti")
            .isEmpty()
        )


def test_interrupted_build_preserves_existing_release_and_reruns_cleanly(
    spark, odd_dir, odd_release, sample_release, tmp_path, monkeypatch
):
    release_dir = str(shutil.copytree(sample_release, tmp_path / "release"))
    source_files = read_file_contents(odd_dir)
    original_write = Draft.write

    def write_with_interrupt(draft, table, df):
        if table != "flag_award":
            return original_write(draft, table, df)
        original_write(draft, table, df.limit(5))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Draft, "write", write_with_interrupt)
        build.build_release(spark, odd_dir, release_dir)
    assert read_published_tables(release_dir) == read_published_tables(sample_release)
    assert to_multiset(red_flag_explorer(spark, release_dir)) == to_multiset(
        red_flag_explorer(spark, sample_release)
    )

    build.build_release(spark, odd_dir, release_dir)
    assert read_published_tables(release_dir) == read_published_tables(odd_release)
    assert read_file_contents(odd_dir) == source_files


def test_downstream_stages_read_published_model_without_modifying_it(
    spark, odd_release, tmp_path
):
    all_tables = read_published_tables(odd_release)
    release_dir = copy_release(
        spark, odd_release, tmp_path / "release", all_tables.keys() - build.CORE.tables
    )
    model_files = read_file_contents(f"{release_dir}/versions")

    build.build_summary_marts(spark, str(tmp_path / "no-raw-tables"), str(release_dir))
    build.dq_report(spark, str(tmp_path / "no-raw-tables"), str(release_dir))
    assert model_files.items() <= read_file_contents(release_dir).items()
    expected_tables = (*build.CORE.tables, *build.MARTS.tables, "dq_report")
    assert read_published_tables(release_dir) == {
        table: all_tables[table] for table in expected_tables
    }


@pytest.mark.parametrize(
    "job", [build.build_state_hierarchy, build.build_central_hierarchy]
)
def test_hierarchy_is_built_from_source_instead_of_stale_staging(
    spark, odd_release, tmp_path, job
):
    release_dir = str(shutil.copytree(odd_release, tmp_path / "release"))
    with pytest.raises(SourceError, match="missing"):
        job(spark, str(tmp_path / "nowhere"), release_dir)
    assert read_published_tables(release_dir) == read_published_tables(odd_release)
    source_dir = write_snapshot(
        tmp_path / "source", awards=[award(1), award(2, portal_type="central")]
    )
    assert (
        job(spark, source_dir, release_dir).where("metric LIKE '%award rows'").first().v
        == 1
    )
    assert (
        read_published_tables(release_dir)["awards_by_org"]
        != read_published_tables(odd_release)["awards_by_org"]
    )


def test_partial_build_drops_stages_it_does_not_rebuild(spark, odd_release, tmp_path):
    release_dir = shutil.copytree(odd_release, tmp_path / "release")
    build.build_core_model(
        spark, write_snapshot(tmp_path / "source", awards=[award(1)]), str(release_dir)
    )
    assert set(read_published_tables(release_dir)) == {
        *build.STAGING_TABLES,
        *build.CORE.tables,
        "dq_report",
    }
    assert red_flag_explorer(spark, str(release_dir), flags=[]).count() == 1


def test_empty_sources_without_register_yield_empty_tables_and_no_crosswalk(
    spark, tmp_path
):
    inventory = build.build_release(
        spark, write_snapshot(tmp_path, companies=None)
    ).collect()
    assert len(inventory) == 21
    nonzero_row_counts = {row.table_name: row.n_rows for row in inventory if row.n_rows}
    assert nonzero_row_counts == {"sum_flag": 6, "sum_overview": 1, "dq_report": 19}


def test_accepts_company_register_as_csv(spark, odd_dir, odd_release, tmp_path):
    register_df = spark.read.parquet(f"{odd_dir}/company_register.parquet")
    export_csv(
        register_df.toDF(*map(str.upper, register_df.columns)), str(tmp_path / "csv")
    )
    source_dir = shutil.copytree(
        odd_dir, tmp_path / "source", ignore=shutil.ignore_patterns("company_register*")
    )
    build.build_company_crosswalk(
        spark,
        str(source_dir),
        str(tmp_path / "release"),
        register_csv=str(tmp_path / "csv"),
    )
    assert (
        read_published_tables(tmp_path / "release")["vendor_company"]
        == read_published_tables(odd_release)["vendor_company"]
    )


def test_read_conforms_int_widths_time_zones_and_extra_columns_to_schema(
    spark, tmp_path
):
    utc_timestamps = pa.array([SCRAPED], pa.timestamp("us", "UTC"))
    columns = {
        "extra": [1],
        "details_json": ["{}"],
        "scraped_at": utc_timestamps,
        "internal_id": pa.array([7], pa.int32()),
    }
    pq.write_table(pa.table(columns), tmp_path / "award_details.parquet")
    details_df = Snapshot(spark, tmp_path).read("award_details")
    assert details_df.schema == RAW_SCHEMAS["award_details"]
    assert details_df.collect() == [(7, SCRAPED, "{}")]


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda file: file.unlink(), "table notice_listings is missing"),
        (
            lambda file: (file.unlink(), file.mkdir()),
            "table notice_listings has no readable Parquet files",
        ),
        (
            lambda file: pq.write_table(pq.read_table(file).drop(["title"]), file),
            "column title is missing",
        ),
        (
            lambda file: pq.write_table(
                pq.read_table(file).set_column(0, "internal_id", [["1"]]), file
            ),
            "string instead of bigint",
        ),
    ],
)
def test_invalid_source_fails_before_writing_output(spark, tmp_path, damage, message):
    source_dir = write_snapshot(
        tmp_path / "source", awards=[award(1)], notices=[notice(1)]
    )
    damage(Path(source_dir) / "notice_listings.parquet")
    with pytest.raises(SourceError, match=message):
        build.build_release(spark, source_dir, str(tmp_path / "release"))
    assert not (tmp_path / "release").exists()
