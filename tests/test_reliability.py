"""Test data quality reports against hand-computed results."""

from __future__ import annotations

from bidsift.linkage.notices import award_notice_links
from bidsift.reports import overview, reliability
from tests.builders import NO_PAGE, SCRAPED, award, notice, write_snapshot
from tests.compare import to_multiset


def test_org_data_quality_reports_field_completeness(spark, tmp_path):
    awards = [
        award(1),
        award(2, bids="", value="0"),
        award(3, winner="-", value="nil", tender_id="", ref_no=""),
        award(4, blob=NO_PAGE),
    ]
    source = write_snapshot(
        tmp_path, awards=awards, notices=[notice(1), notice(9, tender_id="")]
    )
    assert reliability.org_data_quality(spark, source).drop(
        "org_id"
    ).first().asDict() == {
        "org_name": "Odisha",
        "n_awards": 4,
        "page_pct": 75,
        "bids_pct": 50,
        "value_pct": 25,
        "vendor_pct": 50,
        "date_pct": 75,
        "portal_id_pct": 75,
        "notice_pct": 25,
    }


def test_changed_awards_includes_only_awards_with_differing_pages(spark, tmp_path):
    rescraped_at = SCRAPED.replace(month=6)
    awards = [
        award(1, tender_id="changed"),
        award(
            2,
            tender_id="changed",
            scraped_at=rescraped_at,
            address="2 New Road",
            description=None,
        ),
        award(3, tender_id="same"),
        award(4, tender_id="same", scraped_at=rescraped_at),
    ]
    changed_df = reliability.changed_awards(
        spark, write_snapshot(tmp_path, awards=awards)
    )
    assert changed_df.collect() == [
        (2, 2, SCRAPED, rescraped_at, "description, winner_addr_raw")
    ]


def test_contract_years_counts_awards_and_distinct_months(spark, tmp_path):
    dates = [
        "01-Jan-2020 10:00 AM",
        "31-Jan-2020 10:00 AM",
        "31-Dec-2020 11:59 PM",
        "01-Jan-2021 12:00 AM",
        "NA",
    ]
    awards = [
        award(i, dated=contract_date)
        for i, contract_date in enumerate([*dates, "01-Jan-1900 12:00 AM"])
    ]
    years_df = overview.contract_years(spark, write_snapshot(tmp_path, awards=awards))
    assert set(to_multiset(years_df)) == {(2020, 3, 2), (2021, 1, 1)}


def test_award_notice_links_assigns_each_link_status(spark, tmp_path):
    mismatched_dates = {
        "published": "02-Feb-2021 09:00 AM",
        "closes": "21-Feb-2021 05:00 PM",
    }
    awards = [
        award(1, title="Confirmed"),
        award(2, title="Two ids", tender_id=""),
        award(3, title="Lost id", tender_id=None),
        award(4, title="Stranger", tender_id="77"),
        award(5, title="Other standard id"),
        award(6, title="Other days"),
    ]
    notices = [
        notice(0, title="Confirmed", tender_id="12", fee="20000"),
        notice(1, title="CONFIRMED"),
        *(notice(i, title="Two ids") for i in (20, 21)),
        notice(
            30, title="Lost id", fee="20000", published=mismatched_dates["published"]
        ),
        notice(40, title="Something else", tender_id="77", fee="20000"),
        notice(50, title="Other standard id"),
        notice(6, title="Other days", **mismatched_dates),
    ]
    assert set(
        to_multiset(
            award_notice_links(
                spark, write_snapshot(tmp_path, awards=awards, notices=notices)
            )
        )
    ) == {
        (1, "confirmed", 1, True, 0, 0),
        (2, "ambiguous", None, False, 0, 0),
        (3, "recovered", 30, False, 0, 1),
        (4, "none", None, True, 1, 0),
        (5, "none", None, False, 0, 0),
        (6, "none", None, True, 0, 0),
    }
