"""Test release versioning, sharding and patching."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when

from bidsift.plans import maintenance
from bidsift.sources import layouts
from bidsift.sources.release import Release
from bidsift.sources.schemas import SourceError
from bidsift.sources.storage import Location
from tests.compare import read_published_tables
from tests.releases import publish


def test_release_supports_snapshot_isolation_and_rollback(spark, tmp_path):
    publish(spark, tmp_path, one=spark.range(1), two=spark.range(2))
    reader = Release(spark, tmp_path)
    with Release(spark, tmp_path).next_version() as draft:
        draft.write("one", spark.range(5))
        assert Release(spark, tmp_path).read("one").count() == 1
    assert (
        reader.read("one").count(),
        Release(spark, tmp_path).read("one").count(),
    ) == (1, 5)
    assert draft.files("two") == reader.files("two")

    assert {
        row.table_name for row in maintenance.roll_back(spark, str(tmp_path)).collect()
    } == {"one", "two"}
    assert read_published_tables(tmp_path)["one"] == {(0,): 1}
    with pytest.raises(SourceError, match="no earlier version"):
        maintenance.roll_back(spark, str(tmp_path))


@pytest.mark.parametrize(("torn_file", "value"), [("manifest.json", 0), ("CURRENT", 1)])
@pytest.mark.parametrize("n_written", [0, 9])
def test_commit_is_atomic_when_manifest_or_pointer_write_is_interrupted(
    spark, tmp_path, monkeypatch, torn_file, value, n_written
):
    publish(spark, tmp_path, one=spark.range(1), two=spark.range(1))
    write_text = Location.write_text

    def write_or_interrupt(file, text):
        write_text(file, text[:n_written] if file.name == torn_file else text)
        if file.name == torn_file:
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "write_text", write_or_interrupt)
        publish(spark, tmp_path, one=spark.range(1, 2), two=spark.range(1, 2))
    assert [
        Release(spark, tmp_path).read(table).collect() for table in ("one", "two")
    ] == [[(value,)]] * 2


def test_concurrent_write_conflict_rejects_later_commit(spark, tmp_path):
    with pytest.raises(SourceError, match="another job"), Release(
        spark, tmp_path
    ).next_version() as stale_draft:
        stale_draft.write("slow", spark.range(1))
        publish(spark, tmp_path, fast=spark.range(1))
    assert set(read_published_tables(tmp_path)) == {"fast"}


@pytest.mark.parametrize(
    ("table", "key"), [("fact_award", "internal_id"), ("awards_by_org", "org_id")]
)
def test_patch_rewrites_single_file_even_in_skewed_shard(
    spark, tmp_path, monkeypatch, table, key
):
    monkeypatch.setattr(layouts, "ROWS_PER_FILE", 100)
    org_id = when(col("id") % 3 == 0, "hot").when(
        col("id") % 3 == 1, col("id").cast("string")
    )
    df = (
        spark.range(1_500)
        .select("id", org_id, lit("v"))
        .toDF("internal_id", "org_id", "vendor_id")
    )
    release_dir = tmp_path / "it's a release"
    with Release(spark, release_dir).next_version() as initial_version:
        initial_version.manifest.n_shards = 4
        initial_version.write(table, df)

    for vendor_id in ("w", "x"):
        patch_df = df.where("internal_id = 300").withColumn("vendor_id", lit(vendor_id))
        with Release(spark, release_dir).next_version() as draft:
            draft.patch(
                table, draft.select(patch_df, "internal_id", shard=key), patch_df
            )
    assert len(set(draft.files(table)) ^ set(initial_version.files(table))) == 2
    assert len(draft.manifest.tables[table].parts) == 2
    release = Release(spark, release_dir)
    assert dict(release.read(table).groupBy("vendor_id").count().collect()) == {
        "v": 1_499,
        "x": 1,
    }
    assert (
        release.look_up(table, [patch_df.first()[key]]).where("vendor_id = 'x'").count()
        == 1
    )

    unused = [
        row.path.removeprefix("file:")
        for row in maintenance.unused_files(spark, str(release_dir)).collect()
    ]
    in_use = {
        f"file:{file}"
        for file in Path(release_dir).rglob("part-*")
        if not str(file).startswith(tuple(unused))
    }
    assert in_use == set(release.files(table))


def test_shard_count_scales_with_row_count_up_to_maximum():
    assert [
        layouts.choose_shard_count(n) for n in (0, 50_000, 5 * 10**6, 10**10, 10**13)
    ] == [1, 8, 64, 16_384, 65_536]
