"""Test deduplication, dimension and flag rules on inputs small enough to verify by hand."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from itertools import product

from bidsift.operators import dedup, flags
from bidsift.plans import model
from tests.builders import NO_PAGE, award, notice, write_snapshot
from tests.compare import to_multiset, read_published_tables
from tests.odd_rows import generate_edge_case_rows


def get_retained_ids(spark, source) -> list[int]:
    return sorted(row.internal_id for row in model.fact_award(spark, source).collect())


def test_dedup_keeps_latest_scrape_and_breaks_ties_by_smallest_id(spark, tmp_path):
    earlier = datetime(2026, 4, 1)
    later = datetime(2026, 4, 1, 0, 0, 0, 1)
    scrape_times = {1: None, 2: earlier, 3: later, 4: later}
    duplicates = [
        award(n, tender_id="T", title=f"Road{' ' * n}repair", scraped_at=ts)
        for n, ts in scrape_times.items()
    ]
    lineage_df = model.award_dedup(spark, write_snapshot(tmp_path, awards=duplicates))
    assert set(to_multiset(lineage_df)) == {
        (1, 3, False, 4),
        (2, 3, False, 4),
        (3, 3, True, 4),
        (4, 3, False, 4),
    }


def test_dedup_prefers_capture_with_detail_page_even_if_malformed(spark, tmp_path):
    duplicates = [
        award(1, tender_id="T", blob=NO_PAGE),
        award(2, tender_id="T", blob="<html>", scraped_at=None),
    ]
    assert get_retained_ids(spark, write_snapshot(tmp_path, awards=duplicates)) == [2]


def test_dedup_key_is_null_safe_and_distinguishes_empty_strings(spark, tmp_path):
    captures = [
        award(1, tender_id=None),
        award(2, tender_id=None),
        award(3, tender_id=""),
    ]
    reformatted_value_capture = award(4, tender_id="", value="500000.0")
    assert get_retained_ids(
        spark, write_snapshot(tmp_path, awards=[*captures, reformatted_value_capture])
    ) == [1, 3, 4]


def test_dedup_is_idempotent(spark, odd_dir):
    deduped_df = dedup.deduplicate_captures(model.stg_award(spark, odd_dir))
    assert dedup.deduplicate_captures(deduped_df).count() == deduped_df.count()


def test_results_are_independent_of_input_row_order(spark, odd_release, tmp_path):
    reversed_dir = write_snapshot(
        tmp_path,
        **{name: rows[::-1] for name, rows in generate_edge_case_rows().items()},
    )
    expected_tables = read_published_tables(odd_release)
    for query in (
        model.dim_org,
        model.dim_vendor,
        model.flag_award,
        model.vendor_company,
    ):
        assert (
            to_multiset(query(spark, reversed_dir)) == expected_tables[query.__name__]
        )


def test_vendor_summary_aggregates_name_variants(spark, tmp_path):
    name_variants = [
        "M/s Alpha Builders Pvt. Ltd.",
        "ALPHA BUILDERS",
        "Alpha &amp; Builders",
    ]
    source = write_snapshot(
        tmp_path, awards=[award(i, winner=name) for i, name in enumerate(name_variants)]
    )
    (vendor,) = model.sum_vendor(spark, source).collect()
    assert (vendor.vendor_name, vendor.n_awards, vendor.total_value) == (
        "ALPHA BUILDERS",
        3,
        1_500_000,
    )


def test_dim_org_resolves_org_type_and_govt_level(spark, tmp_path):
    org_records = [
        ("Tied", "Public Sector Undertakings", "central"),
        ("Tied", "Public Sector Banks", "central"),
        ("Silent", "", "central"),
        ("Silent", "", "central"),
        ("Silent", "Autonomous Bos", "central"),
        ("Mixed", None, "central"),
        ("Mixed", None, "state"),
        ("Stray", None, "central"),
        ("Stray", None, "org"),
    ]
    notices = [
        notice(i, organisation_name=name, org_type=org_type, portal_type=portal)
        for i, (name, org_type, portal) in enumerate(org_records)
    ]
    orgs_df = model.dim_org(spark, write_snapshot(tmp_path, notices=notices))
    assert set(
        to_multiset(orgs_df.select("org_name_raw", "org_type", "govt_level"))
    ) == {
        ("Tied", "Bank", "bank"),
        ("Silent", "Autonomous Body", "central"),
        ("Mixed", None, "state"),
        ("Stray", None, "other"),
    }


def test_org_concentration_rounds_hhi_half_up(spark, tmp_path):
    winners = (
        ["Aa"] * 2
        + ["Bb"] * 2
        + [f"Firm {letter}x" for letter in "abcdefghijkl"]
        + [None]
    )
    awards = [
        award(i, winner=name, value="482000.55") for i, name in enumerate(winners)
    ]
    (org,) = model.org_concentration(
        spark, write_snapshot(tmp_path, awards=awards)
    ).collect()
    assert 10_000 * (2**2 + 2**2 + 12) / 16**2 == 781.25
    assert (org.hhi_count, org.hhi_value) == (781.3, 781.3)


def test_flags_and_risk_score_for_all_input_combinations(spark):
    values = [None, Decimal(1_000_000), Decimal(2_000_000)]
    deposits = [None, Decimal("9999.99"), Decimal(10_000)]
    fees = [None, Decimal(10_000), Decimal("10000.01")]
    notice_terms = list(product([None, -1, 6, 7], deposits, fees, [False, True]))
    cases = dict(enumerate(product([None, 0, 1, 2], values, [None, *notice_terms])))
    awards_df = spark.createDataFrame(
        [
            (case_id, f"T{case_id}", bids, value, value is None)
            for case_id, (bids, value, _) in cases.items()
        ],
        "internal_id long, tender_id string, bids_received int, "
        "contract_value_inr decimal(18,2), value_is_suspect boolean",
    )
    notices_df = spark.createDataFrame(
        [(f"T{case_id}", *terms) for case_id, (_, _, terms) in cases.items() if terms],
        "tender_id string, bid_window_days int, emd_inr decimal(18,2), "
        "tender_fee_inr decimal(18,2), has_corrigendum boolean",
    )

    flagged_rows = flags.with_flags(awards_df, notices_df).collect()
    assert len(flagged_rows) == len(cases)
    for row in flagged_rows:
        bids, value, terms = cases[row.internal_id]
        window_days, deposit, fee, has_corrigendum = terms or (None, None, None, False)
        expected = {
            "f_single_bid": None if bids is None else bids == 1,
            "f_zero_bid": None if bids is None else bids == 0,
            "f_short_window": window_days in (-1, 6),
            "f_low_emd": deposit is not None
            and (None if value is None else value == 2_000_000 and deposit < 10_000),
            "f_high_fee": None if fee is None else fee > 10_000,
            "f_corrigendum": has_corrigendum,
        }
        assert {flag: row[flag] for flag in expected} == expected
        assert row.risk_score == sum(
            weight
            for weight, is_set in zip((3, 2, 2, 2, 1, 1), expected.values())
            if is_set
        )
    assert {row.risk_score for row in flagged_rows} == set(range(10))
