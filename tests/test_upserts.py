"""Tests for UpsertTable and for merging deliveries into it."""

from __future__ import annotations

import pytest

from bidsift.operators.facts import AWARD_FACT_COLUMNS
from bidsift.plans import ingest
from bidsift.sources import upserts
from bidsift.sources.schemas import SourceError
from bidsift.sources.upserts import UpsertTable
from tests.builders import SCRAPED, award, write_snapshot
from tests.compare import to_multiset, read_published_tables
from tests.odd_rows import generate_edge_case_rows


@pytest.fixture
def table(spark, tmp_path) -> UpsertTable:
    return UpsertTable(spark, tmp_path, "key")


def upsert(table, version, values_by_key):
    table.upsert(
        table.spark.createDataFrame(
            list(values_by_key.items()), "key string, value int"
        ),
        version,
    )


def test_read_returns_latest_row_per_key_before_and_after_compaction(table):
    upsert(table, 2, {"a": 1, "b": 1, None: 1})
    upsert(table, 10, {"a": 2})
    assert dict(table.read().collect()) == {"a": 2, "b": 1, None: 1}
    table.compact()
    assert dict(table.read().collect()) == {"a": 2, "b": 1, None: 1}
    upsert(table, 11, {None: 3, "c": 3})
    assert to_multiset(table.read()) == {
        ("a", 2): 1,
        ("b", 1): 1,
        (None, 3): 1,
        ("c", 3): 1,
    }
    assert table.version() == 11


def test_auto_compacts_at_change_threshold(table, monkeypatch):
    monkeypatch.setattr(upserts, "MIN_CHANGES_TO_COMPACT", 3)
    for version in range(3):
        upsert(table, version, {"a": version})
    assert all("/base/" in file for file in table.read().inputFiles())
    assert to_multiset(table.read()) == {("a", 2): 1}


def test_uncommitted_version_is_ignored_and_then_overwritten(table, tmp_path):
    upsert(table, 0, {"a": 1})
    upsert(table, 1, {"a": 9, "b": 9})
    (tmp_path / "changes" / "version=1" / "_SUCCESS").unlink()
    assert (table.version(), to_multiset(table.read())) == (0, {("a", 1): 1})
    upsert(table, 1, {"a": 2})
    assert to_multiset(table.read()) == {("a", 2): 1}


def test_read_before_first_upsert_raises_source_error(table):
    with pytest.raises(SourceError, match="nothing has been stored"):
        table.read()


def test_duplicate_replaces_stored_award_only_if_newer(spark, tmp_path):
    stored_rows = []
    for delivery, month in ((7, 5), (8, 6), (9, 4)):
        duplicate = award(
            delivery, tender_id=None, scraped_at=SCRAPED.replace(month=month)
        )
        delivery_dir = write_snapshot(
            tmp_path / f"delivery-{delivery}", awards=[duplicate]
        )
        awards_df = ingest.apply_delivery(
            spark, delivery_dir, str(tmp_path / "awards"), delivery
        )
        stored_rows += awards_df.select("internal_id", "first_delivery").collect()
    assert stored_rows == [(7, 7), (8, 7), (8, 7)]


def test_merged_deliveries_match_fact_table_and_replay_writes_no_rows(
    spark, odd_release, tmp_path
):
    captures = generate_edge_case_rows()["awards"]
    delivery_dirs = [
        write_snapshot(tmp_path / f"delivery-{n}", awards=captures[n::2])
        for n in range(2)
    ]
    for delivery in (1, 0, 1):
        awards_df = ingest.apply_delivery(
            spark, delivery_dirs[delivery], str(tmp_path / "awards"), delivery
        )
    assert (
        to_multiset(awards_df.select(*AWARD_FACT_COLUMNS))
        == read_published_tables(odd_release)["fact_award"]
    )
    assert spark.read.parquet(
        str(tmp_path / "awards" / "changes" / "version=2")
    ).isEmpty()
