"""Reports on buying organisations: competition, vendor concentration and risk flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    zeroifnull,
)

from bidsift.functions.labels import concentration_band
from bidsift.functions.numbers import crore, is_whole_lakh, percentage, rupee_label
from bidsift.operators import measures
from bidsift.operators.dimensions import GOVT_LEVELS
from bidsift.operators.ranking import rank_by_measures, top_n_per_group
from bidsift.plans.tables import Tables, VendorTables
from bidsift.reports.common import (
    validate_options,
    with_display_columns,
    filter_by_value,
    riskiest_first,
)

ORG_RANKINGS = ("single_bid_pct", "hhi_count", "hhi_value", "n_awards", "total_value")
COUNTED_FLAGS = ("single_bid", "zero_bid", "short_window", "corrigendum")


def org_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    rank_by: str | Sequence[str] = ORG_RANKINGS,
    min_awards: int = 200,
    govt_levels: str | Sequence[str] = GOVT_LEVELS,
    limit: int = 300,
) -> DataFrame:
    """Return the top organisations by each measure, with their count-based vendor concentration band."""
    rankings = validate_options("ranking", rank_by, ORG_RANKINGS)
    orgs = _filter_orgs(Tables.open(spark, data_dir), min_awards, govt_levels)
    return rank_by_measures(orgs, rankings, "org_id", limit).select(
        "rank_by",
        "rank_no",
        "org_id",
        "org_name",
        "govt_level",
        "n_awards",
        "single_bid_pct",
        "hhi_count",
        "hhi_value",
        concentration_band(col("hhi_count")).alias("concentration"),
        "value_disclosed_pct",
        crore("total_value").alias("total_value_cr"),
        "n_vendors",
    )


def concentration_vs_competition(
    spark: SparkSession,
    data_dir: str,
    *,
    min_awards: int = 200,
    govt_levels: str | Sequence[str] = GOVT_LEVELS,
    limit: int = 500,
) -> DataFrame:
    """Return chart points of vendor concentration vs. single-bid share for the top organisations by award count."""
    orgs = _filter_orgs(Tables.open(spark, data_dir), min_awards, govt_levels).where(
        isnotnull("hhi_count")
    )
    return (
        orgs.orderBy(desc("n_awards"), "org_id")
        .limit(limit)
        .select(
            "org_id",
            "org_name",
            "govt_level",
            "n_awards",
            "single_bid_pct",
            "hhi_count",
            zeroifnull(crore("total_value")).alias("value_cr"),
        )
    )


def org_profile(
    spark: SparkSession, data_dir: str, *, org_id: str | None = None
) -> DataFrame:
    """Return an organisation's summary metrics, with both concentration bands and a formatted total value."""
    return filter_by_value(
        Tables.open(spark, data_dir).sum_org, "org_id", org_id
    ).withColumns(
        {
            "total_value_label": rupee_label(col("total_value")),
            "band_count": concentration_band(col("hhi_count")),
            "band_value": concentration_band(col("hhi_value")),
        }
    )


def org_flag_counts(
    spark: SparkSession, data_dir: str, *, org_id: str | None = None
) -> DataFrame:
    """Count an organisation's awards with each flag in ``COUNTED_FLAGS``. Counts are zero if it has no awards."""
    tables = Tables.open(spark, data_dir)
    flagged = (
        tables.awards_of("org_id", org_id) if tables.is_served else tables.flag_award
    )
    counts = flagged.groupBy("org_id").agg(
        *(count_if(f"f_{flag}").alias(flag) for flag in COUNTED_FLAGS)
    )
    return (
        filter_by_value(tables.org_names.select("org_id"), "org_id", org_id)
        .join(counts, "org_id", "left")
        .fillna(0)
    )


def org_top_vendors(
    spark: SparkSession, data_dir: str, *, org_id: str | None = None, limit: int = 50
) -> DataFrame:
    """Return an organisation's top vendors by award count, with their share of its awards that have a vendor."""
    tables = VendorTables.open(spark, data_dir)
    awards = tables.awards_of("org_id", org_id).dropna(subset=["org_id", "vendor_id"])
    group_keys = ["org_id", "vendor_id", *["vendor_name"] * tables.is_served]
    totals = awards.groupingSets([group_keys, ["org_id"]], *group_keys).agg(
        count("*").alias("awards"),
        crore(measures.stated_value()).alias("value_cr"),
        crore(measures.disclosed_value()).alias("disclosed_cr"),
        measures.single_bid_pct().alias("single_bid_pct"),
    )
    # The organisation's subtotal row has a null vendor and ranks first, so computing shares needs no second pass.
    ranked = top_n_per_group(
        totals, ["org_id"], [desc("awards"), asc_nulls_first("vendor_id")], limit + 1
    )
    share = percentage(
        col("awards"), F.max("awards").over(Window.partitionBy("org_id"))
    )
    top_vendors = ranked.withColumns(
        {"share_pct": share, "rank_no": col("rank_no") - 1}
    )
    top_vendors = top_vendors.where(isnotnull("vendor_id"))
    if not tables.is_served:
        top_vendors = top_vendors.join(
            tables.dim_vendor.withColumnRenamed("name_raw", "vendor_name"), "vendor_id"
        )
    return top_vendors.select(
        "org_id",
        "rank_no",
        "vendor_id",
        col("vendor_name").alias("vendor"),
        "awards",
        "share_pct",
        "value_cr",
        "disclosed_cr",
        "single_bid_pct",
    )


def org_flagged_awards(
    spark: SparkSession,
    data_dir: str,
    *,
    org_id: str | None = None,
    min_score: int = 1,
    limit: int = 300,
) -> DataFrame:
    """Return an organisation's riskiest awards, marking values that are an exact multiple of one lakh."""
    tables = Tables.open(spark, data_dir)
    awards = tables.awards_of("org_id", org_id).where(isnotnull("org_id"))
    flagged = tables.with_flags(awards, org_id).where(col("risk_score") >= min_score)
    return with_display_columns(
        top_n_per_group(flagged, ["org_id"], riskiest_first(), limit)
    ).select(
        "org_id",
        "rank_no",
        "internal_id",
        "title",
        "value_cr",
        "bids",
        "risk_score",
        is_whole_lakh(col("contract_value_inr")).alias("round_number"),
        col("contract_at").alias("award_date"),
        col("portal_type").alias("portal"),
        "portal_id",
    )


def _filter_orgs(
    tables: Tables, min_awards: int, govt_levels: str | Sequence[str]
) -> DataFrame:
    levels = validate_options("level of government", govt_levels, GOVT_LEVELS)
    return tables.sum_org.where(
        (col("n_awards") >= min_awards) & col("govt_level").isin(levels)
    )
