"""Test the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from bidsift.linkage import clusters
from bidsift.plans import model
from bidsift.plans.tables import Tables
from bidsift.reports import organisations, overview, search, units, vendors
from bidsift.sources import snapshot
from bidsift.sources.release import Release
from tests.compare import expected
from tests.releases import copy_release


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        search.award_search,
        model.sum_overview,
        vendors.vendor_leaderboard,
        units.top_procuring_units,
    ],
)
def test_json_is_parsed_once_when_filtering_on_parsed_fields(
    spark, odd_dir, plan, query
):
    assert plan(query(spark, odd_dir)).count("from_json") == 1


def test_scan_prunes_unused_raw_columns(spark, odd_dir, plan):
    schemas = " ".join(
        re.findall("ReadSchema: .*", plan(model.sum_year(spark, odd_dir)))
    )
    assert "details_json" in schemas
    assert "detail_url" not in schemas
    assert "closing_date" not in schemas


@pytest.mark.parametrize(
    "row_group_bytes", [0, snapshot.ROW_GROUP_BYTES], ids=["large", "small"]
)
def test_fact_award_shuffles_once_per_input_and_once_for_dedup(
    spark, odd_dir, plan, monkeypatch, row_group_bytes
):
    monkeypatch.setattr(snapshot, "ROW_GROUP_BYTES", row_group_bytes)
    assert (
        len(re.findall(r"\(\d+\) \w*Exchange", plan(model.fact_award(spark, odd_dir))))
        == 3
    )
    expected(odd_dir).check("fact_award", model.fact_award(spark, odd_dir))


@pytest.mark.parametrize(
    "query",
    [
        model.fact_award,
        model.notice_collapse,
        vendors.vendor_top_awards,
        units.state_top_awards,
    ],
)
def test_ranking_windows_apply_group_limit_before_shuffle(spark, odd_dir, plan, query):
    plan_text = plan(query(spark, odd_dir))
    assert (
        len(re.findall(r"row_number\(\), \d+, Partial", plan_text))
        == len(re.findall(r"\(\d+\) Window\n", plan_text))
        > 0
    )


def test_large_top_n_applies_group_limit_before_shuffle(spark, odd_release, plan):
    assert (
        plan(vendors.vendor_top_awards(spark, odd_release, limit=5_000)).count(
            "row_number(), 5000, Partial"
        )
        == 2
    )


def test_drill_down_pushes_id_filter_to_scan_without_store(spark, plain_release, plan):
    assert "EqualTo(vendor_id,abc)" in plan(
        vendors.vendor_top_awards(spark, plain_release, vendor_id="abc")
    )
    for flagged_df in (
        organisations.org_flagged_awards(spark, plain_release, org_id="abc"),
        units.state_top_awards(spark, plain_release, state="Odisha"),
    ):
        assert (
            len(
                re.findall(r"PushedFilters: .*Equal\w+\(org_id,\w+\)", plan(flagged_df))
            )
            == 2
        )


def test_explorer_has_no_shuffle_before_top_n_without_store(spark, plain_release, plan):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan_text = plan(search.red_flag_explorer(no_broadcast_session, plain_release))
    assert ") Exchange" not in plan_text[: plan_text.index(") TakeOrderedAndProject\n")]


def test_award_grain_tables_join_without_shuffle_in_new_session(
    spark, indexed_release, tmp_path, plan
):
    release_dir = copy_release(spark, indexed_release, tmp_path / "release")
    with Release(spark, release_dir).next_version() as draft:
        patch_df = draft.read("flag_award").orderBy("internal_id").limit(1)
        draft.patch("flag_award", draft.select(patch_df, "internal_id"), patch_df)
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = Tables.open(new_session, release_dir)
    for joined_df in (
        tables.with_flags(tables.fact_award),
        tables.awards_in_states,
        tables.awards_with_sub_unit,
    ):
        plan_text = plan(joined_df)
        assert "SortMergeJoin" in plan_text and "Exchange" not in plan_text
    assert tables.with_flags(tables.fact_award).count() == tables.fact_award.count()
    assert not [
        table for table in new_session.catalog.listTables() if not table.isTemporary
    ]


def test_deriving_flags_from_stored_awards_shuffles_only_filtered_ids(
    spark, indexed_release, plan
):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan_text = plan(
        Tables.open(no_broadcast_session, indexed_release).derive("flag_award")
    )
    assert "BroadcastHashJoin LeftSemi" in plan_text
    assert "bids_received" not in " ".join(
        re.findall(r"\) Exchange\nInput .*", plan_text)
    )


@pytest.mark.parametrize(
    "query",
    [
        search.vendor_search,
        vendors.vendor_profile,
        vendors.incorporation_timing,
        vendors.repeat_single_bid_winners,
        organisations.org_top_vendors,
        clusters.vendor_address_clusters,
    ],
)
def test_vendor_reports_parse_json_once_including_materialized_steps(
    spark, odd_dir, plan, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    plans.append(plan(query(spark, odd_dir)))
    assert " ".join(plans).count("from_json") == 1


def test_overview_reports_on_release_read_only_summary_tables(spark, odd_release, plan):
    for report in (
        overview.yearly_trend,
        overview.year_end_clustering,
        organisations.org_scorecard,
    ):
        assert "fact_award" not in plan(report(spark, odd_release))


@pytest.mark.parametrize(
    "query",
    [model.sum_overview, overview.notice_coverage, organisations.org_top_vendors],
)
def test_totals_avoid_cross_joins_and_python_udfs(spark, odd_dir, plan, query):
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan(query(spark, odd_dir)))
