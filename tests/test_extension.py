"""Tests that incremental loads into a release match a full rebuild from all records. The small datasets are synthetic."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from bidsift.plans import build
from bidsift.plans.corrections import apply_correction_requests
from bidsift.plans.extension import extend_release
from bidsift.sources.layouts import SHARDS_SETTING
from bidsift.sources.release import Release
from bidsift.sources.schemas import NOTICE_TABLES, RAW_SCHEMAS, SourceError
from tests.builders import (
    NO_PAGE,
    SCRAPED,
    award,
    company,
    notice,
    write_rows,
    write_snapshot,
)
from tests.compare import to_multiset, differing_tables
from tests.releases import copy_release, count_newly_written_files

LATER = SCRAPED + timedelta(days=1)
COMPANIES = [company("C1", "ALPHA BUILDERS"), company("C2", "NEWCOMER WORKS")]
AWARDS = [
    award(1, winner="M/s Alpha Builders"),
    award(
        2,
        winner="M/s Alpha Builders",
        portal_type="central",
        org_name="Rail Board||East",
        value="12345678",
    ),
    award(3, blob=NO_PAGE),
    award(4, winner="Misread Traders"),
    award(5, winner="Beta Works", address="A Street"),
    award(6, winner="Beta Works", address="B Street"),
    award(7, value="Rs. 900000"),
    award(8),
]
NOTICES = [
    notice(1),
    notice(
        2,
        portal_type="central",
        organisation_name="Rail Board",
        org_type="Central Government",
    ),
]


def run_all_stages(spark, source_dir, release_dir) -> str:
    with build.building(spark, str(source_dir), str(release_dir)) as job:
        job.rebuild(
            [
                *build.DATA_STAGES[1:],
                build.DRILLDOWN,
                build.INCREMENTAL_STATE,
                build.SEARCH,
                build.RISK,
            ]
        )
    return str(release_dir)


@pytest.fixture(scope="module")
def small_release(spark, tmp_path_factory) -> str:
    source_dir = write_snapshot(
        tmp_path_factory.mktemp("first"),
        awards=AWARDS,
        notices=NOTICES,
        companies=COMPANIES,
    )
    return run_all_stages(spark, source_dir, tmp_path_factory.mktemp("small-release"))


def test_incremental_load_matches_full_rebuild(
    spark, sample_dir, indexed_release, tmp_path
):
    hash_bucket = pmod(xxhash64("internal_id"), lit(10))
    for table in RAW_SCHEMAS:
        df = spark.read.parquet(f"{sample_dir}/{table}.parquet")
        if "internal_id" in df.columns:
            df.where(hash_bucket < 3).write.parquet(
                f"{tmp_path}/delivery/{table}.parquet"
            )
            # Simulate late-arriving data: 10% of the listings are initially loaded without their detail pages.
            df = df.where(hash_bucket >= (3 if table.endswith("details") else 2))
        df.write.parquet(f"{tmp_path}/first/{table}.parquet")
    release_dir = str(tmp_path / "release")
    session = spark.newSession()
    session.conf.set(SHARDS_SETTING, "2")
    with build.building(session, str(tmp_path / "first"), release_dir) as job:
        job.rebuild(
            [
                *build.DATA_STAGES[1:-1],
                build.DRILLDOWN,
                build.INCREMENTAL_STATE,
                build.SEARCH,
                build.RISK,
            ]
        )

    initial_release = Release(spark, release_dir)
    report_rows = extend_release(
        spark, str(tmp_path / "delivery"), release_dir
    ).collect()
    assert differing_tables(release_dir, indexed_release) == set()
    for table, n_added, _, n_removed in report_rows:
        assert (
            n_added - n_removed
            == Release(spark, release_dir).read(table).count()
            - initial_release.read(table).count()
            > 0
        )


def test_incremental_load_handles_duplicates_late_details_name_variants_notices_and_corrections(
    spark, small_release, tmp_path
):
    release_dir = copy_release(spark, small_release, tmp_path / "release")
    requests = [(7, "correct", "900000"), (8, "remove", None), (14, "annotate", None)]
    apply_correction_requests(
        release_dir,
        spark.createDataFrame(
            requests, "internal_id long, action string, corrected_text string"
        ),
    )
    awards = [
        award(3, winner="Newcomer Works"),
        award(4, winner="Alpha Builders"),
        award(5, winner="Beta Works", address="C Street"),
        award(12, value="Rs. 900000", tender_id="2021_PWD_7_1", scraped_at=LATER),
        award(13, tender_id="2021_PWD_8_1", scraped_at=LATER),
        award(
            14,
            portal_type="central",
            org_name="Port Trust||Docks",
            title="Zebra crossing",
        ),
    ]
    notices = [
        notice(1, tender_id="elsewhere"),
        notice(
            6,
            closes="03-Feb-2021 05:00 PM",
            corrigendum_url="https://portal.example/amended",
        ),
        *(
            notice(
                notice_id,
                portal_type="central",
                organisation_name="RAIL BOARD",
                org_type="PSU",
            )
            for notice_id in (20, 21)
        ),
    ]
    full_snapshot = write_snapshot(
        tmp_path / "all",
        awards=[*AWARDS[:2], *AWARDS[5:], *awards],
        notices=NOTICES[1:] + notices,
        companies=COMPANIES,
    )
    rebuilt_dir = run_all_stages(
        spark, full_snapshot, copy_release(spark, release_dir, tmp_path / "refreshed")
    )
    batch_dir = write_snapshot(
        tmp_path / "delivery", awards=awards, notices=notices, companies=COMPANIES
    )

    assert to_multiset(extend_release(spark, batch_dir, release_dir)).keys() == {
        ("fact_award", 2, 3, 1),
        ("flag_award", 2, 4, 1),
        ("fact_tender", 3, 1, 0),
        ("dim_org", 1, 1, 0),
        ("dim_vendor", 1, 1, 1),
    }
    assert differing_tables(release_dir, rebuilt_dir) == set()
    release = Release(spark, release_dir)
    awards_by_id = {
        row.internal_id: row for row in release.read("awards_by_org").collect()
    }
    assert awards_by_id.keys() == {1, 2, 3, 4, 5, 6, 12, 14}
    assert (
        awards_by_id[2].org_name,
        awards_by_id[6].risk_score,
        awards_by_id[12].contract_value_inr,
    ) == ("RAIL BOARD", 3, 900_000)

    assert {
        row[1:] for row in extend_release(spark, batch_dir, release_dir).collect()
    } == {(0, 0, 0)}
    assert Release(spark, release_dir).version == release.version


def test_single_notice_rewrites_one_flag_file_and_no_award_fact_files(
    spark, indexed_release, tmp_path
):
    release_dir = copy_release(spark, indexed_release, tmp_path / "release")
    release = Release(spark, release_dir)
    unmatched_df = release.read("fact_award").join(
        release.read("fact_tender"), "tender_id", "left_anti"
    )
    tender_id = (
        unmatched_df.groupBy("tender_id")
        .count()
        .where("count = 1")
        .agg(F.max("tender_id"))
        .first()[0]
    )
    late_notice = notice(-1, tender_id=tender_id, organisation_name=None, fee="50000")
    for table, row in zip(NOTICE_TABLES, (late_notice.listing, late_notice.page)):
        write_rows(tmp_path / "delivery" / f"{table}.parquet", table, [row])

    assert ("flag_award", 0, 1, 0) in to_multiset(
        extend_release(spark, str(tmp_path / "delivery"), release_dir)
    )
    new_file_counts = count_newly_written_files(release_dir)
    assert [
        new_file_counts[table]
        for table in ("fact_tender", "flag_award", "awards_by_org", "notice_terms")
    ] == [1] * 4
    assert not new_file_counts.keys() & {
        "stg_award",
        "fact_award",
        "state_award",
        "dim_org",
        "sum_org",
        "award_tallies",
    }


def test_invalid_batch_is_rejected_even_if_one_feed_is_valid(
    spark, small_release, tmp_path
):
    release_dir = copy_release(spark, small_release, tmp_path / "release")
    write_rows(
        tmp_path / "half" / "company_register.parquet", "company_register", COMPANIES
    )
    write_rows(
        tmp_path / "half" / "award_listings.parquet",
        "award_listings",
        [award(9).listing],
    )
    batches_by_error = {
        "neither awards nor notices": str(tmp_path / "nothing"),
        "award_details is missing": str(tmp_path / "half"),
        "company_register is missing": write_snapshot(
            tmp_path / "unregistered", awards=[award(9)], companies=None
        ),
        "an id of its own: 9": write_snapshot(
            tmp_path / "twice",
            awards=[award(9), award(9, title="Another")],
            notices=[notice(9)],
        ),
    }
    for expected_error, batch_dir in batches_by_error.items():
        with pytest.raises(SourceError, match=expected_error):
            extend_release(spark, batch_dir, release_dir)
    assert Release(spark, release_dir).version == Release(spark, small_release).version
