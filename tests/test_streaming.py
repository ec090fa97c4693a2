"""Test that streaming output matches the batch build regardless of arrival order or interruptions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from pathlib import Path

import pytest

from bidsift.operators.dedup import AWARD_DEDUP_COLUMNS
from bidsift.plans.tables import Tables
from bidsift.streaming import follow, jobs
from bidsift.streaming.runner import ROCKSDB_STATE_SETTINGS, read_inbox
from tests.builders import award, notice, write_rows
from tests.compare import to_multiset, expected
from tests.odd_rows import generate_edge_case_rows


def write_to_inbox(inbox: Path, table_name: str, rows) -> str:
    write_rows(inbox / f"{len(list(inbox.glob('*')))}.parquet", table_name, rows)
    return str(inbox)


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after a micro-batch is written but before it is committed to the checkpoint."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def count_projected_rows(rows: list[dict], columns) -> Counter:
    return Counter(tuple(row[column] for column in columns) for row in rows)


@pytest.fixture
def pages() -> list[dict]:
    rows = [
        capture.page for capture in generate_edge_case_rows()["awards"] if capture.page
    ]
    return random.Random(1).sample(rows, len(rows))


@pytest.fixture
def run_with_a_crash(pages, tmp_path):
    """Return a runner that splits the pages across two job runs, forcing the second to replay the first batch."""

    def run_job(job):
        output_dir = tmp_path / "output"
        job(
            write_to_inbox(tmp_path / "inbox", "award_details", pages[::2]),
            str(output_dir),
        )
        delete_last_commit(output_dir)
        return job(
            write_to_inbox(tmp_path / "inbox", "award_details", pages[1::2]),
            str(output_dir),
        )

    return run_job


def test_streamed_awards_match_batch_fact_table(
    spark, odd_dir, pages, run_with_a_crash
):
    awards_df = run_with_a_crash(
        lambda inbox, output_dir: follow.follow_awards(
            spark, inbox, odd_dir, output_dir
        )
    )
    ids_with_page = {page["internal_id"] for page in pages}
    dedup_rows = expected(odd_dir).rows("award_dedup")
    page_counts = Counter(
        row["kept_id"] for row in dedup_rows if row["internal_id"] in ids_with_page
    )
    facts = [
        {**row, "n_pages": page_counts[row["internal_id"]]}
        for row in expected(odd_dir).rows("fact_award")
    ]
    assert to_multiset(awards_df) == count_projected_rows(
        [row for row in facts if row["has_detail"]], awards_df.columns
    )


def test_each_risky_award_raises_one_alert(spark, odd_dir, run_with_a_crash):
    alerts = run_with_a_crash(
        lambda inbox, output_dir: follow.follow_risk_alerts(
            spark, inbox, odd_dir, output_dir
        )
    ).collect()
    canonical_ids = {
        row["internal_id"]: row["kept_id"]
        for row in expected(odd_dir).rows("award_dedup")
    }
    staged_by_id = {
        row["internal_id"]: row for row in expected(odd_dir).rows("stg_award")
    }
    flag_rows = expected(odd_dir).rows("flag_award")
    risky_rows = [
        row
        for row in flag_rows
        if row["risk_score"] >= 5 and staged_by_id[row["internal_id"]]["has_detail"]
    ]

    assert len(risky_rows) > 20
    alert_counts = Counter(
        (canonical_ids[row.internal_id], row.risk_score) for row in alerts
    )
    assert alert_counts == count_projected_rows(
        risky_rows, ["internal_id", "risk_score"]
    )
    assert all(
        row[column] == staged_by_id[row.internal_id][column]
        for row in alerts
        for column in AWARD_DEDUP_COLUMNS
    )


def test_pages_are_counted_exactly_once_by_scrape_day(spark, pages, run_with_a_crash):
    intake_df = run_with_a_crash(
        lambda inbox, output_dir: follow.follow_intake(spark, inbox, output_dir)
    )
    scrape_days = [page["scraped_at"] and page["scraped_at"].date() for page in pages]
    assert dict(intake_df.select("scrape_day", "n_pages").collect()) == Counter(
        scrape_days
    )


def test_late_arriving_file_is_included_in_page_and_data_quality_counts(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    follow.follow_intake(
        spark, write_to_inbox(inbox, "award_details", [award(1).page]), output_dir
    )
    write_to_inbox(
        inbox,
        "award_details",
        [
            award(2, blob="[]").page,
            award(3, kind=" 7 ").page,
            award(4, value="50").page,
        ],
    )
    os.utime(inbox / "1.parquet", (10**9, 10**9))
    (metrics,) = follow.follow_intake(spark, str(inbox), output_dir).collect()
    assert (
        metrics.n_pages,
        metrics.n_invalid,
        metrics.n_misaligned,
        metrics.n_value_suspect,
    ) == (4, 1, 1, 2)


def test_listing_is_inserted_on_arrival_and_updated_by_detail_page(spark, tmp_path):
    first, second = notice(1), notice(2)

    def run_job(listing, page):
        listings_dir = write_to_inbox(
            tmp_path / "listings", "notice_listings", [listing]
        )
        details_dir = write_to_inbox(tmp_path / "pages", "notice_details", [page])
        notices_df = follow.follow_notices(
            spark, listings_dir, details_dir, str(tmp_path / "output")
        )
        return to_multiset(
            notices_df.select("internal_id", "has_detail", "emd_inr", "bid_window_days")
        )

    assert run_job(first.listing, second.page) == {(1, False, None, 21): 1}
    assert run_job(second.listing, first.page) == {
        (1, True, 10_000, 19): 1,
        (2, True, 10_000, 19): 1,
    }


def test_streamed_notices_match_batch_fact_table(spark, odd_dir, tmp_path):
    notices = generate_edge_case_rows()["notices"]
    for part in range(3):
        listings_dir = write_to_inbox(
            tmp_path / "listings",
            "notice_listings",
            [capture.listing for capture in notices[part::3]],
        )
        details_dir = write_to_inbox(
            tmp_path / "pages",
            "notice_details",
            [capture.page for capture in notices[2 - part :: 3]],
        )
    streams = read_inbox(spark, "notice_listings", listings_dir, 1), read_inbox(
        spark, "notice_details", details_dir, 1
    )
    notices_df = jobs.notice_staging_job(*streams, str(tmp_path / "output")).run()
    assert to_multiset(notices_df) == count_projected_rows(
        expected(odd_dir).rows("fact_tender"), notices_df.columns
    )


def test_interval_triggered_job_stays_active_and_restores_session_config(
    spark, tmp_path
):
    inbox = write_to_inbox(tmp_path / "inbox", "award_details", [award(1).page])
    job = jobs.daily_intake_job(
        read_inbox(spark, "award_details", inbox), str(tmp_path / "output")
    )
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert job.read().first().n_pages == 1
    finally:
        query.stop()
    assert [spark.conf.get(key, None) for key in ROCKSDB_STATE_SETTINGS] == [
        None
    ] * len(ROCKSDB_STATE_SETTINGS)


@pytest.mark.parametrize("with_notices", [False, True])
def test_micro_batch_does_not_shuffle_or_broadcast_static_tables(
    spark, odd_dir, pages, tmp_path, capsys, with_notices
):
    tables = Tables.open(spark, odd_dir)
    stream_df = read_inbox(
        spark,
        "award_details",
        write_to_inbox(tmp_path / "inbox", "award_details", pages),
    )
    static_dfs = [
        tables.snapshot.read("award_listings"),
        *[tables.notice_collapse] * with_notices,
    ]
    build_job = jobs.risk_alert_job if with_notices else jobs.award_dedup_job
    query = build_job(stream_df, *static_dfs, str(tmp_path / "out")).start()
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert re.findall(r"\w*Exchange", plan) == ["Exchange"] * 2
    assert plan.count("Exchange hashpartitioning(internal_id") == 1
    assert (plan.count("FileScan"), plan.count("Bucketed: true")) == (2, 1)
