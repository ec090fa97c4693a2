"""Search for awards, notices, vendors and organisations.

Keyword matching is literal and case-insensitive; with ``wildcards``, ``%`` and ``_`` work as in SQL.
Keyword searches use the release's word index if available, and the explorer uses its risk index. Results are ranked on
a few columns, and text and names are looked up after the limit, for the returned rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc_nulls_last, length, lit

from bidsift.functions.text import contains_all_terms, contains_keyword
from bidsift.operators.dimensions import with_org_name
from bidsift.operators.flags import SCORED_FLAGS
from bidsift.operators.ranking import SortOrder, top_n
from bidsift.operators.word_index import FEED_TABLES, SEARCH_COLUMNS
from bidsift.plans.tables import Tables, VendorTables
from bidsift.reports.common import (
    validate_options,
    with_display_columns,
    largest_first,
    matching,
    riskiest_first,
)
from bidsift.reports.indexed import find_keyword_matches, find_riskiest_matches


def red_flag_explorer(
    spark: SparkSession,
    data_dir: str,
    *,
    years: tuple[int, int] = (2020, 2026),
    flags: str | Sequence[str] = ("f_single_bid",),
    min_score: int = 0,
    org_keyword: str | None = None,
    limit: int = 500,
) -> DataFrame:
    """Return the riskiest awards that have all the given flags, filtered by listing year, minimum score and buyer.

    ``partial_view`` warns that a selected flag requires a notice, which most awards lack.
    """
    flags_by_column = {flag.column: flag for flag in SCORED_FLAGS}
    required_flags = [
        flags_by_column[column]
        for column in validate_options("flag", flags, flags_by_column)
    ]
    tables = Tables.open(spark, data_dir)

    def apply_filters(flagged: DataFrame) -> DataFrame:
        awards = flagged.where(
            col("award_year").between(*years) & (col("risk_score") >= min_score)
        )
        for flag in required_flags:
            awards = awards.where(flag.column)
        return (
            matching(awards, "org_name", org_keyword)
            if "org_name" in awards.columns
            else awards
        )

    if tables.is_published("awards_by_risk"):
        effective_min_score = max(
            min_score, sum(flag.weight for flag in required_flags)
        )
        awards = find_riskiest_matches(
            tables.release, apply_filters, effective_min_score, limit
        )
    else:
        awards = tables.awards_of("org_id")
        if not tables.is_served and org_keyword and org_keyword.strip():
            awards = awards.join(
                matching(tables.org_names, "org_name_raw", org_keyword),
                "org_id",
                "left_semi",
            )
        awards = apply_filters(tables.with_flags(awards))

    top_awards = top_n(awards, riskiest_first(), limit)
    if "org_name" in top_awards.columns:
        top_awards = top_awards.withColumnRenamed("org_name", "organisation")
    else:
        if tables.is_published("fact_award"):
            top_awards = _fetch_full_rows(
                top_awards.select("internal_id", "rank_no", "risk_score"),
                tables.fact_award,
            )
        top_awards = with_org_name(top_awards, tables.org_names, "organisation")
    partial_view = lit(any(flag.needs_notice for flag in required_flags)).alias(
        "partial_view"
    )
    return with_display_columns(top_awards).select(
        "rank_no",
        "internal_id",
        "award_year",
        "title",
        "organisation",
        "winner",
        "value_cr",
        "bids",
        "risk_score",
        "portal_id",
        partial_view,
    )


def award_search(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: str = "road repair",
    wildcards: bool = False,
    limit: int = 300,
) -> DataFrame:
    """Return the largest awards that contain every keyword in their title or description."""
    tables = Tables.open(spark, data_dir)
    top_awards = _find_top_matches(
        tables, "award", keywords, wildcards, largest_first(), limit
    )
    return with_display_columns(
        with_org_name(top_awards, tables.org_names, "organisation")
    ).select(
        "rank_no",
        "internal_id",
        "award_year",
        "title",
        "organisation",
        "winner",
        "value_cr",
        "portal_id",
    )


def notice_search(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: str = "road repair",
    wildcards: bool = False,
    limit: int = 300,
) -> DataFrame:
    """Return the latest notices that contain every keyword in their title or work description."""
    tables = Tables.open(spark, data_dir)
    order = [desc_nulls_last("epublished_at"), "internal_id"]
    latest_notices = _find_top_matches(
        tables, "notice", keywords, wildcards, order, limit
    )
    return with_org_name(latest_notices, tables.org_names, "organisation").select(
        "rank_no",
        "internal_id",
        col("epublished_at").alias("published"),
        "title",
        "organisation",
        col("tender_category").alias("category"),
        col("emd_inr").alias("emd"),
        col("tender_id").alias("portal_id"),
    )


def vendor_search(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = "infra",
    wildcards: bool = False,
    limit: int = 50,
) -> DataFrame:
    """Return vendors whose name contains the keyword, with summary metrics. Shorter names rank as closer matches."""
    tables = VendorTables.open(spark, data_dir)
    matches = _find_closest_names(
        tables.dim_vendor, "name_raw", "vendor_id", keyword, wildcards, limit
    )
    return matches.join(tables.sum_vendor, "vendor_id").select(
        "rank_no",
        "vendor_id",
        "name_raw",
        "address_raw",
        "n_awards",
        "total_value",
        "single_bid_pct",
        "n_orgs",
    )


def org_search(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = "power",
    wildcards: bool = False,
    limit: int = 50,
) -> DataFrame:
    """Return organisations whose name contains the keyword, shortest first. Those without awards have null metrics."""
    tables = Tables.open(spark, data_dir)
    matches = _find_closest_names(
        tables.dim_org, "org_name_raw", "org_id", keyword, wildcards, limit
    )
    metrics = ["n_awards", "total_value", "single_bid_pct", "n_vendors", "hhi_count"]
    return matches.join(
        tables.org_totals.select("org_id", *metrics), "org_id", "left"
    ).select("rank_no", "org_id", "org_name_raw", "govt_level", *metrics)


def _find_top_matches(
    tables: Tables,
    feed: str,
    keywords: str,
    wildcards: bool,
    order: SortOrder,
    limit: int,
) -> DataFrame:
    if not tables.is_published("word_index"):
        has_terms = contains_all_terms(
            SEARCH_COLUMNS[feed], keywords, wildcards=wildcards
        )
        return top_n(getattr(tables, FEED_TABLES[feed]).where(has_terms), order, limit)
    return top_n(
        find_keyword_matches(tables.release, feed, keywords, order, limit, wildcards),
        order,
        limit,
    )


def _fetch_full_rows(top_rows: DataFrame, fact_table: DataFrame) -> DataFrame:
    """Join the top-N rows back to the fact table, so that upstream shuffles only carry the ranking columns."""
    return fact_table.join(broadcast(top_rows), "internal_id")


def _find_closest_names(
    rows: DataFrame, name: str, key: str, keyword: str, wildcards: bool, limit: int
) -> DataFrame:
    return top_n(
        rows.where(contains_keyword(name, keyword, wildcards=wildcards)),
        [length(name), key],
        limit,
    )
