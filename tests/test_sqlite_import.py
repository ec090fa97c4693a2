"""Tests for importing the scrapers' SQLite databases. The edge-case values are synthetic."""

from __future__ import annotations

import random
import sqlite3
from contextlib import closing
from datetime import datetime

import pytest

from bidsift.plans import ingest
from bidsift.sources import sqlite_files
from bidsift.sources.schemas import RAW_SCHEMAS, SCRAPED_TABLES, SourceError
from bidsift.sources.snapshot import Snapshot
from bidsift.sources.sqlite_files import read_sqlite_tables
from tests.builders import award, write_snapshot
from tests.compare import to_multiset
from tests.odd_rows import generate_edge_case_rows


def to_sqlite_value(value):
    return value.isoformat() if isinstance(value, datetime) else value


def write_database(path, feed, captures, *statements) -> str:
    tables = {
        f"{feed}_listings": [capture.listing for capture in captures],
        f"{feed}_details": [capture.page for capture in captures],
    }
    with closing(sqlite3.connect(path)) as conn:
        for table, rows in tables.items():
            columns = RAW_SCHEMAS[table].names
            values = [
                [to_sqlite_value(row[name]) for name in columns] for row in rows if row
            ]
            conn.execute(
                f"CREATE TABLE {table} (internal_id INTEGER PRIMARY KEY, {', '.join(columns[1:])})"
            )
            conn.executemany(
                f"INSERT INTO {table} VALUES ({', '.join('?' * len(columns))})", values
            )
        conn.executescript(";".join(statements))
    return str(path)


def test_import_is_lossless_and_idempotent(spark, tmp_path):
    rows = generate_edge_case_rows()
    rows["awards"] += [
        award(2**63 - 1, title="nul\x00 🛣"),
        award(-(2**63), scraped_at=datetime(1, 1, 1, 0, 0, 0, 1)),
    ]
    original = Snapshot(spark, write_snapshot(tmp_path / "original", **rows))
    files = {
        "award_files": [
            write_database(tmp_path / f"awards #{n}?.db", "award", rows["awards"][n::2])
            for n in range(2)
        ],
        "notice_files": [
            write_database(tmp_path / "notices.db", "notice", rows["notices"]),
            write_database(tmp_path / "empty.db", "notice", []),
        ],
    }
    original_bytes = [
        db_path.read_bytes() for db_path in sorted(tmp_path.glob("*.db*"))
    ]

    for _ in range(2):
        report = ingest.import_databases(spark, str(tmp_path / "imported"), **files)
    for table in SCRAPED_TABLES:
        assert to_multiset(
            Snapshot(spark, tmp_path / "imported").read(table)
        ) == to_multiset(original.read(table))
    assert [
        db_path.read_bytes() for db_path in sorted(tmp_path.glob("*.db*"))
    ] == original_bytes

    profile = {(row.source_table, row.column_name): row[2:] for row in report.collect()}
    titles = [capture.listing["title"] for capture in rows["awards"] if capture.listing]
    assert len(profile) == 26
    assert profile["award_listings", "title"] == (
        len(titles),
        titles.count(None),
        len("".join(filter(None, titles))),
    )
    assert profile["award_listings", "internal_id"] == (len(titles), 0, None)


def test_single_file_with_sparse_ids_is_split_into_partitions(spark, tmp_path):
    ids = [*range(20), *(10**power for power in range(2, 18))]
    db_path = write_database(
        tmp_path / "awards.db", "award", [award(award_id) for award_id in ids]
    )
    listings_df = read_sqlite_tables(
        spark, {"award_listings": [db_path]}, rows_per_slice=5
    )["award_listings"]
    assert sorted(row.internal_id for row in listings_df.collect()) == ids
    assert listings_df.rdd.getNumPartitions() == 8


@pytest.mark.parametrize("id_bits", [20, 62], ids=["dense", "scattered"])
def test_partition_planning_avoids_full_table_scan(id_bits):
    ids = random.Random(id_bits).sample(range(2**id_bits), 300_000)
    vm_steps = []
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.execute("CREATE TABLE pages (id INTEGER PRIMARY KEY)")
        conn.executemany("INSERT INTO pages VALUES (?)", zip(sorted(ids)))
        conn.set_progress_handler(lambda: vm_steps.append(100), 100)
        ranges = sqlite_files._split_rowid_ranges(conn, "pages", "true", 50_000)
    partition_sizes = [
        sum(low <= row_id <= high for row_id in ids) for low, high in ranges
    ]
    assert sum(partition_sizes) == len(ids)
    assert len(partition_sizes) <= 16 and max(partition_sizes) < 80_000
    assert sum(vm_steps) < len(ids) / 10


def test_filters_are_pushed_down_and_key_filters_prune_partitions(spark, tmp_path):
    awards = [
        award(award_id, portal_type=["state", "central", None][award_id % 3])
        for award_id in range(40)
    ]
    db_path = write_database(
        tmp_path / "awards.db", "award", [*awards, award(40, listing_year="unreadable")]
    )

    def read_listings(*filters):
        return read_sqlite_tables(spark, {"award_listings": [db_path]}, 5, filters)[
            "award_listings"
        ]

    filtered_df = read_listings(
        ("internal_id", ">", 33),
        ("internal_id", "<", 41),
        ("portal_type", "=", "central"),
    )
    assert sorted(row.internal_id for row in filtered_df.collect()) == [34, 37]
    assert filtered_df.rdd.getNumPartitions() == 2
    assert read_listings(("internal_id", "<", 0)).collect() == []
    with pytest.raises(SourceError, match="cannot be filtered"):
        read_listings(("title", "; DROP", "x"))


def test_incremental_import_reads_only_rows_above_high_water_mark(spark, tmp_path):
    new_awards = [
        award(award_id, title=f"Lot {award_id}") for award_id in (11, 12, 2**40)
    ]
    db_path = write_database(
        tmp_path / "awards.db",
        "award",
        [award(10, listing_year="unreadable"), *new_awards],
    )
    delivery_dir = str(tmp_path / "delivery")
    original = Snapshot(spark, write_snapshot(tmp_path / "original", awards=new_awards))
    report = ingest.import_delivery(
        spark, delivery_dir, award_files=[db_path], after_id=10
    )
    assert set(to_multiset(report)) == {
        ("award_listings", 3, 2**40),
        ("award_details", 3, 2**40),
    }
    for table in ("award_listings", "award_details"):
        assert to_multiset(Snapshot(spark, delivery_dir).read(table)) == to_multiset(
            original.read(table)
        )
    empty_import_report = ingest.import_delivery(
        spark, str(tmp_path / "next"), award_files=[db_path], after_id=2**40
    )
    assert {row[1:] for row in to_multiset(empty_import_report)} == {(0, None)}


def test_filters_do_not_leak_between_queries(spark, tmp_path):
    db_path = write_database(tmp_path / "awards.db", "award", [award(1), award(2)])
    listings_df = read_sqlite_tables(spark, {"award_listings": [db_path]})[
        "award_listings"
    ]
    assert (listings_df.where("internal_id > 1").count(), listings_df.count()) == (1, 2)


def test_maps_scraper_table_and_column_names_and_coerces_types(spark, tmp_path):
    awards = [
        award(award_id, listing_year=year)
        for award_id, year in enumerate(["2019", 2019.0, ""])
    ]
    renames = [
        f"ALTER TABLE award_listings RENAME {clause}"
        for clause in ("listing_year TO year", "TO aoc_tenders")
    ]
    db_path = write_database(tmp_path / "awards.db", "award", awards, *renames)
    listings_df = read_sqlite_tables(spark, {"award_listings": [db_path]})[
        "award_listings"
    ]
    assert [row.listing_year for row in listings_df.collect()] == [2019, 2019, None]


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        ("DROP TABLE award_details", "table award_details is missing"),
        (
            "ALTER TABLE award_listings DROP COLUMN title",
            "table award_listings lacks column title",
        ),
    ],
)
def test_invalid_schema_fails_before_any_write(spark, tmp_path, damage, message):
    files = {
        "award_files": [
            write_database(tmp_path / "awards.db", "award", [award(1)], damage)
        ],
        "notice_files": [write_database(tmp_path / "notices.db", "notice", [])],
    }
    with pytest.raises(SourceError, match=message):
        ingest.import_databases(spark, str(tmp_path / "imported"), **files)
    assert not (tmp_path / "imported").exists()


def test_missing_file_is_reported_and_not_created(spark, tmp_path):
    with pytest.raises(SourceError, match="absent.db"):
        read_sqlite_tables(spark, {"award_listings": [str(tmp_path / "absent.db")]})
    assert not (tmp_path / "absent.db").exists()


def test_type_mismatch_raises_instead_of_dropping_value(spark, tmp_path):
    db_path = write_database(
        tmp_path / "awards.db", "award", [award(1, listing_year="last year")]
    )
    with pytest.raises(Exception, match="listing_year.*last year"):
        read_sqlite_tables(spark, {"award_listings": [db_path]})[
            "award_listings"
        ].collect()


def test_rejects_non_local_path_with_clear_error(spark):
    with pytest.raises(SourceError, match="SQLite cannot open hdfs:///awards.db"):
        read_sqlite_tables(spark, {"award_listings": ["hdfs:///awards.db"]})
