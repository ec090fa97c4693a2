"""Tests for report options, profile cards, and the error bounds of the approximate reports."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from bidsift.reports import (
    adhoc,
    anomalies,
    central,
    organisations,
    search,
    states,
    units,
    vendors,
)
from tests.builders import award, write_snapshot
from tests.compare import to_multiset, expected

DRILL_DOWNS = [
    (vendors.vendor_profile, "vendor_id"),
    (vendors.vendor_identity, "vendor_id"),
    (vendors.incorporation_timing, "vendor_id"),
    (vendors.awards_over_time, "entity_id"),
    (vendors.vendor_top_buyers, "vendor_id"),
    (vendors.vendor_top_awards, "vendor_id"),
    (vendors.shared_address_vendors, "vendor_id"),
    (organisations.org_profile, "org_id"),
    (organisations.org_flag_counts, "org_id"),
    (organisations.org_top_vendors, "org_id"),
    (organisations.org_flagged_awards, "org_id"),
    (states.state_profile, "state"),
    (central.central_profile, "org_id"),
    (units.top_procuring_units, "parent"),
    (units.state_top_awards, "state"),
    (units.central_top_awards, "org_id"),
]


@pytest.mark.parametrize(("report", "key"), DRILL_DOWNS)
def test_drill_down_matches_filtered_full_report(spark, sample_release, report, key):
    all_rows = report(spark, sample_release).collect()
    ((key_value, _),) = Counter(row[key] for row in all_rows).most_common(1)
    expected_rows = Counter(row for row in all_rows if row[key] == key_value)
    assert (
        to_multiset(report(spark, sample_release, **{key: key_value})) == expected_rows
    )


@pytest.mark.parametrize(
    "state", ["Odisha", "odisha", "Telangana", "", " &amp; ", "Grid Power Ltd||"]
)
def test_drill_down_supports_nonstandard_state_names(
    spark, odd_dir, odd_release, state
):
    expected_rows = [
        tuple(row.values())
        for row in expected(odd_dir).rows("state_top_awards")
        if row["state"] == state
    ]
    assert expected_rows
    assert to_multiset(
        units.state_top_awards(spark, odd_release, state=state)
    ) == Counter(expected_rows)


@pytest.mark.parametrize(
    ("report", "options"),
    [
        (search.red_flag_explorer, {"flags": ["f_single_bid", "f_unknown"]}),
        (search.award_search, {"keywords": " "}),
        (vendors.vendor_leaderboard, {"rank_by": "vendor_name"}),
        (organisations.org_scorecard, {"govt_levels": ["county"]}),
        (anomalies.anomaly_list, {"tiers": "clean"}),
    ],
)
def test_rejects_invalid_options(spark, odd_release, report, options):
    with pytest.raises(ValueError, match="unknown|needs"):
        report(spark, odd_release, **options)


def test_red_flag_explorer_applies_all_filters(spark, odd_dir, odd_release):
    options = {
        "years": (2010, 2021),
        "flags": ["f_single_bid", "f_corrigendum"],
        "min_score": 5,
        "org_keyword": "rIss",
    }
    actual = (
        search.red_flag_explorer(spark, odd_release, **options, limit=3)
        .orderBy("rank_no")
        .collect()
    )

    amended_ids = {
        row["internal_id"]
        for row in expected(odd_dir).rows("flag_award")
        if row["f_corrigendum"]
    }
    expected_keys = sorted(
        (-row["risk_score"], -(row["contract_value_inr"] or 0), row["internal_id"])
        for row in expected(odd_dir).rows("listed_awards")
        if row["award_year"] in range(2010, 2022)
        and row["bids"] == 1
        and row["internal_id"] in amended_ids
        if row["risk_score"] >= 5 and "riss" in (row["organisation"] or "").lower()
    )
    assert len(expected_keys) > 3
    assert [(row.internal_id, row.partial_view) for row in actual] == [
        (key[-1], True) for key in expected_keys[:3]
    ]


def test_search_terms_are_order_independent_and_literal_by_default(spark, odd_release):
    def search_titles(keywords, **options):
        return to_multiset(
            search.award_search(
                spark, odd_release, keywords=keywords, **options
            ).select("title")
        )

    assert search_titles("REPAIR\troad") == search_titles("road repair")
    assert not search_titles("r_ad")
    assert search_titles("r_ad", wildcards=True) == search_titles("road")


def test_rankings_apply_filters(spark, sample_release):
    options = {"rank_by": "n_awards", "min_awards": 5, "govt_levels": "psu", "limit": 4}
    psu_df = organisations.org_scorecard(spark, sample_release, **options)
    assert to_multiset(psu_df.select("rank_by", "govt_level")) == {
        ("n_awards", "psu"): 4
    }
    unknown_type_df = central.central_ranking(
        spark, sample_release, rank_by="awards", org_types="Unknown", limit=2
    )
    assert to_multiset(unknown_type_df.select("org_type")) == {("Unknown",): 2}
    unit_names = [
        row.unit
        for row in units.top_procuring_units(
            spark, sample_release, keyword="DIVISION"
        ).collect()
    ]
    assert unit_names
    assert all("division" in unit_name.lower() for unit_name in unit_names)


def test_top_award_in_unit_is_included_when_outside_state_top_n(spark, tmp_path):
    unit_values = [
        ("Big", 9000),
        ("Big", 8000),
        ("Big", 7000),
        ("Small", 200),
        (None, 8500),
        (None, 300),
    ]
    source = write_snapshot(
        tmp_path,
        awards=[
            award(value, unit=unit, value=str(value)) for unit, value in unit_values
        ],
    )
    ranks_df = units.state_top_awards(spark, source, limit=2).select(
        "internal_id", "rank_in_state", "rank_in_unit"
    )
    assert set(to_multiset(ranks_df)) == {
        (9000, 1, 1),
        (8500, 2, None),
        (8000, None, 2),
        (200, None, 1),
    }


def test_org_with_any_central_award_is_classified_as_central(spark, tmp_path):
    listings = [
        ("Grid", "org", 9000),
        ("Grid", "central", 200),
        ("Rail||North", "org", 8000),
    ]
    listings += [("Port", "central", 7000), ("Port||Dock", "central", 300)]
    awards = [
        award(value, org_name=name, portal_type=portal, value=str(value))
        for name, portal, value in listings
    ]
    top_awards_df = units.central_top_awards(
        spark, write_snapshot(tmp_path, awards=awards), limit=1
    )
    ranks_df = top_awards_df.select(
        "internal_id", "sub_unit", "rank_in_org", "rank_in_unit"
    )
    assert set(to_multiset(ranks_df)) == {
        (9000, None, 1, None),
        (7000, None, 1, None),
        (300, "Dock", None, 1),
    }


def test_vendor_share_denominator_includes_vendors_beyond_limit(spark, tmp_path):
    source = write_snapshot(
        tmp_path,
        awards=[
            award(n, winner=name) for n, name in enumerate(["Aa", "Aa", "Bb", None])
        ],
    )
    top_vendor_df = organisations.org_top_vendors(spark, source, limit=1).select(
        "rank_no", "vendor", "share_pct"
    )
    assert to_multiset(top_vendor_df) == {(1, "Aa", 66.7): 1}


def test_profile_cards(spark, tmp_path):
    delhi_award = award(1, org_name="NCT of Delhi", value="25000000")
    values = {2: "5000000", 3: ""}
    half_disclosed = [
        award(n, org_name="Grid", portal_type="central", value=value)
        for n, value in values.items()
    ]
    source = write_snapshot(tmp_path, awards=[delhi_award, *half_disclosed])

    def get_cards(report, *columns):
        return set(
            to_multiset(report(spark, source).select("total_value_label", *columns))
        )

    assert get_cards(vendors.vendor_profile, "address_raw", "n_awards", "n_orgs") == {
        ("₹3.00 Cr", "1 Mill Road", 3, 2)
    }
    assert get_cards(organisations.org_profile, "band_count") == {
        ("₹2.50 Cr", "High"),
        ("₹0.50 Cr", "High"),
    }
    assert get_cards(states.state_profile, "region") == {("₹2.50 Cr", "Delhi")}
    assert get_cards(central.central_profile, "org_type") == {
        ("not disclosed", "Unknown")
    }


def test_anomaly_list_includes_explanations_and_applies_filters(
    spark, odd_dir, odd_release
):
    anomalies_df = anomalies.anomaly_list(spark, odd_release)
    expected(odd_dir).check("export_anomalies_csv", anomalies_df.drop("explanation"))
    assert all(
        row.explanation.endswith("counted in totals") == row.in_totals
        for row in anomalies_df.collect()
    )
    sequence_df = anomalies.anomaly_list(spark, odd_release, only_sequence=True)
    assert {row.raw_value for row in sequence_df.collect()} == {"12345678"}


@pytest.fixture(params=["odd", "sample"])
def source_and_release(request) -> tuple[str, str]:
    return request.getfixturevalue(f"{request.param}_dir"), request.getfixturevalue(
        f"{request.param}_release"
    )


def test_approx_vendor_counts_are_within_five_percent(spark, source_and_release):
    source, release = source_and_release
    state_by_id = {
        row["internal_id"]: row["state"] for row in expected(source).rows("state_award")
    }
    region_by_state = {
        row["state"]: row["region"] for row in expected(source).rows("state_regions")
    }
    vendor_ids_by_area = defaultdict(list)
    for row in expected(source).rows("fact_award"):
        if (state := state_by_id.get(row["internal_id"])) is not None:
            for area in (
                ("state", state),
                ("region", region_by_state[state]),
                ("all", "all"),
            ):
                vendor_ids_by_area[area].append(row["vendor_id"])

    estimates = {
        (row.area_kind, row.area): row
        for row in states.approx_region_vendors(spark, release).collect()
    }
    assert set(estimates) == set(vendor_ids_by_area)
    for area, vendor_ids in vendor_ids_by_area.items():
        distinct_count = len(set(vendor_ids) - {None})
        assert estimates[area].awards == len(vendor_ids)
        assert (
            abs(estimates[area].approx_vendors - distinct_count)
            <= 0.05 * distinct_count
        )


def test_approx_vendor_count_is_zero_without_state_awards(spark, tmp_path):
    assert to_multiset(
        states.approx_region_vendors(spark, write_snapshot(tmp_path))
    ) == {("all", "all", 0, 0): 1}


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, source_and_release
):
    source, release = source_and_release
    amounts_by_org = defaultdict(list)
    for row in expected(source).rows("counted_awards"):
        if row["org_id"] and row["disclosed"]:
            amounts_by_org[row["org_id"]].append(row["disclosed"])

    quantiles = anomalies.approx_value_quantiles(spark, release).collect()
    assert {row.org_id: row.n_values for row in quantiles} == {
        org: len(amounts) for org, amounts in amounts_by_org.items()
    }
    for row in quantiles:
        amounts = amounts_by_org[row.org_id]
        for name, probability in anomalies.QUANTILES.items():
            assert row[name] in amounts
            assert sum(value < row[name] for value in amounts) <= (
                probability + 0.01
            ) * len(amounts)
            assert sum(value <= row[name] for value in amounts) >= (
                probability - 0.01
            ) * len(amounts)


def test_run_sql_returns_same_result_for_release_and_snapshot(
    spark, odd_dir, odd_release
):
    statement = "SELECT risk_score, count(*) AS n_awards FROM Fact_Award JOIN flag_award USING (internal_id) GROUP BY 1"
    for data_dir in (odd_release, odd_dir):
        expected(odd_dir).check("sum_risk", adhoc.run_sql(spark, data_dir, statement))


def test_to_pandas_rejects_results_exceeding_max_rows(spark):
    assert len(adhoc.to_pandas(spark.range(3), max_rows=3)) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        adhoc.to_pandas(spark.range(4), max_rows=3)
