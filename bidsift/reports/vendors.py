"""Vendor reports: rankings, profiles, buyers and company register matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    datediff,
    desc,
    explode,
    isnotnull,
    lit,
    to_date,
    when,
)

from bidsift.functions.numbers import crore, rupee_label
from bidsift.operators import crosswalk, marts
from bidsift.operators.dimensions import with_org_name
from bidsift.operators.ranking import rank_by_measures, top_n_per_group
from bidsift.operators.skew import find_top_peers
from bidsift.operators.tallies import union_with_labels
from bidsift.plans.tables import Tables, VendorTables
from bidsift.reports.common import (
    PLAUSIBLE_YEARS,
    validate_options,
    with_display_columns,
    largest_first,
    filter_by_value,
)
from bidsift.session import materialize

VENDOR_RANKINGS = ("single_bid_pct", "n_awards", "total_value")
NEW_COMPANY_MAX_AGE_DAYS = 365


def vendor_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    rank_by: str | Sequence[str] = VENDOR_RANKINGS,
    min_awards: int = 50,
    limit: int = 300,
) -> DataFrame:
    """Return the top vendors by each measure. ``min_awards`` excludes vendors whose rates come from a small sample."""
    measures = validate_options("ranking", rank_by, VENDOR_RANKINGS)
    vendors = Tables.open(spark, data_dir).sum_vendor.where(
        col("n_awards") >= min_awards
    )
    return rank_by_measures(vendors, measures, "vendor_id", limit).select(
        "rank_by",
        "rank_no",
        "vendor_id",
        "vendor_name",
        "n_awards",
        "n_single_bid",
        "single_bid_pct",
        crore("total_value").alias("total_value_cr"),
        "n_orgs",
    )


def vendor_profile(
    spark: SparkSession, data_dir: str, *, vendor_id: str | None = None
) -> DataFrame:
    """Return a vendor's name, address and summary metrics, including the total value formatted in crore."""
    tables = VendorTables.open(spark, data_dir)
    return (
        filter_by_value(tables.dim_vendor, "vendor_id", vendor_id)
        .join(tables.sum_vendor, "vendor_id")
        .select(
            "vendor_id",
            "name_raw",
            "address_raw",
            "n_awards",
            "total_value",
            rupee_label(col("total_value")).alias("total_value_label"),
            "single_bid_pct",
            "n_orgs",
        )
    )


def vendor_identity(
    spark: SparkSession, data_dir: str, *, vendor_id: str | None = None
) -> DataFrame:
    """Return a vendor's registered company details, populated only when exactly one company matches the name.

    The status is current, not as of the award date: a defunct company may have been active when it won.
    """
    vendors = filter_by_value(
        Tables.open(spark, data_dir).vendors_with_company, "vendor_id", vendor_id
    )
    return crosswalk.build_company_profiles(vendors).drop("name_raw")


def incorporation_timing(
    spark: SparkSession, data_dir: str, *, vendor_id: str | None = None
) -> DataFrame:
    """Count awards dated before incorporation or within a year after it, for unambiguously matched vendors.

    Awards before incorporation usually indicate an earlier firm with the same name, so this is informational only.
    """
    tables = VendorTables.open(spark, data_dir)
    companies = filter_by_value(tables.vendor_company, "vendor_id", vendor_id)
    companies = companies.where(crosswalk.is_unambiguous() & isnotnull("reg_date"))
    # Pre-aggregate so that each vendor has at most one row per day in the join, regardless of its award count.
    daily_counts = (
        tables.awards_of("vendor_id", vendor_id)
        .groupBy("vendor_id", to_date("contract_at").alias("day"))
        .count()
    )

    age_days = datediff("day", "reg_date")
    award_count = col("count")
    timing = (
        companies.join(daily_counts, "vendor_id", "left")
        .groupBy("vendor_id", "cin", "reg_date")
        .agg(
            F.sum(when(age_days < 0, award_count).otherwise(0)).alias("before_incorp"),
            F.sum(
                when(
                    age_days.between(0, NEW_COMPANY_MAX_AGE_DAYS - 1), award_count
                ).otherwise(0)
            ).alias("within_1yr"),
        )
    )
    note = when(col("before_incorp") > 0, "before_incorporation").when(
        col("within_1yr") > 0, "within_first_year"
    )
    return timing.withColumn("timing_note", note)


def awards_over_time(
    spark: SparkSession,
    data_dir: str,
    *,
    entity_id: str | None = None,
    years: tuple[int, int] = PLAUSIBLE_YEARS,
) -> DataFrame:
    """Count awards per listing year for each vendor and organisation, optionally filtered to ``entity_id``."""
    tables = Tables.open(spark, data_dir)
    key_by_kind = {"vendor": "vendor_id", "org": "org_id"}
    if entity_id is not None and tables.is_served:
        entities = union_with_labels(
            "entity_kind",
            {
                kind: tables.awards_of(key, entity_id)
                for kind, key in key_by_kind.items()
            },
        )
        entities = entities.withColumn("entity_id", lit(entity_id))
    else:
        awards = tables.fact_award
        if entity_id is not None:
            awards = awards.where(
                (col("vendor_id") == entity_id) | (col("org_id") == entity_id)
            )
        parties = awards.select("award_year", *key_by_kind.values()).toDF(
            "award_year", *key_by_kind
        )
        entities = filter_by_value(
            parties.unpivot("award_year", None, "entity_kind", "entity_id"),
            "entity_id",
            entity_id,
        )
    entities = entities.where(col("award_year").between(*years))
    return entities.groupBy("entity_kind", "entity_id", "award_year").agg(
        count("*").alias("awards")
    )


def vendor_top_buyers(
    spark: SparkSession, data_dir: str, *, vendor_id: str | None = None, limit: int = 50
) -> DataFrame:
    """Return a vendor's top buyers by award count. Unlike ``value_cr``, ``disclosed_cr`` excludes invalid values."""
    tables = Tables.open(spark, data_dir)
    awards = tables.awards_of("vendor_id", vendor_id).where(isnotnull("vendor_id"))
    pair_stats = marts.by_org_and_vendor(awards, *["org_name"] * tables.is_served)
    top_buyers = top_n_per_group(
        pair_stats, ["vendor_id"], [desc("awards"), asc_nulls_last("org_id")], limit
    )
    return _with_buyer(top_buyers, tables, vendor_id).select(
        "vendor_id",
        "rank_no",
        "org_id",
        "organisation",
        "awards",
        crore("stated_value").alias("value_cr"),
        crore("disclosed_value").alias("disclosed_cr"),
    )


def vendor_top_awards(
    spark: SparkSession,
    data_dir: str,
    *,
    vendor_id: str | None = None,
    limit: int = 500,
) -> DataFrame:
    """Return a vendor's largest awards by value."""
    tables = Tables.open(spark, data_dir)
    awards = tables.awards_of("vendor_id", vendor_id).where(isnotnull("vendor_id"))
    top_awards = top_n_per_group(awards, ["vendor_id"], largest_first(), limit)
    return with_display_columns(_with_buyer(top_awards, tables, vendor_id)).select(
        "vendor_id",
        "rank_no",
        "internal_id",
        "award_year",
        "title",
        "organisation",
        "value_cr",
        "bids",
        "portal_id",
    )


def shared_address_vendors(
    spark: SparkSession, data_dir: str, *, vendor_id: str | None = None, limit: int = 50
) -> DataFrame:
    """Find potentially related firms: up to ``limit`` other vendors at the same address, with their total count."""
    vendors = Tables.open(spark, data_dir).dim_vendor.where(isnotnull("address_raw"))
    vendors = vendors.select("vendor_id", "name_raw", "address_hash")
    if vendor_id is not None:
        vendors = vendors.join(
            filter_by_value(vendors, "vendor_id", vendor_id),
            "address_hash",
            "left_semi",
        )
    vendors = materialize(vendors, "vendor-addresses")
    vendors_with_peers = find_top_peers(
        vendors,
        "address_hash",
        row_id="vendor_id",
        order=["vendor_id"],
        limit=limit,
        show=["name_raw"],
    )
    return (
        filter_by_value(vendors_with_peers, "vendor_id", vendor_id)
        .withColumn("peer", explode("peers"))
        .select(
            "vendor_id",
            col("peer.vendor_id").alias("other_vendor_id"),
            col("peer.name_raw").alias("other_vendor"),
            "address_hash",
            col("n_peers").alias("n_others"),
        )
    )


def repeat_single_bid_winners(
    spark: SparkSession,
    data_dir: str,
    *,
    min_awards: int = 5,
    min_single_bid_pct: float = 80,
) -> DataFrame:
    """Return vendors that repeatedly win single-bid awards from the same buyer, with their company status."""
    tables = VendorTables.open(spark, data_dir)
    pair_stats = marts.by_org_and_vendor(
        tables.fact_award.where(isnotnull("org_id") & isnotnull("vendor_id"))
    )
    # Window partitions are bounded: each has one row per buyer, and the number of buyers does not grow with the data.
    pair_stats = pair_stats.withColumn(
        "sole_buyer", count("*").over(Window.partitionBy("vendor_id")) == 1
    )
    n_awards = col("awards")
    flagged = pair_stats.where(
        (n_awards >= min_awards)
        & (col("single_bids") * 100 >= n_awards * min_single_bid_pct)
    )
    return flagged.join(
        crosswalk.build_company_profiles(tables.vendors_with_company), "vendor_id"
    ).select(
        "vendor_id",
        "org_id",
        col("name_raw").alias("vendor_name"),
        "awards",
        col("single_bids").alias("n_single_bid"),
        col("disclosed_value").alias("total_value"),
        "sole_buyer",
        "match_state",
        "cin",
        "is_dead",
    )


def _with_buyer(ranked: DataFrame, tables: Tables, vendor_id: str | None) -> DataFrame:
    """Add the ``organisation`` column. One vendor has few rows, but across all vendors the join can skew by buyer."""
    if tables.is_served:
        return ranked.withColumnRenamed("org_name", "organisation")
    orgs, hot_orgs = (
        tables.org_directory if vendor_id is None else (tables.org_names, None)
    )
    return with_org_name(ranked, orgs, "organisation", hot_orgs, row_id="vendor_id")
