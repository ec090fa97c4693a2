"""Summary tables over the model that serve the overview reports without scanning the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    month,
    when,
    year,
)

from bidsift.functions import values
from bidsift.functions.labels import concentration_band
from bidsift.functions.numbers import percentage, rupee_label
from bidsift.operators import measures
from bidsift.operators.dimensions import with_org_name
from bidsift.operators.flags import SCORED_FLAGS
from bidsift.operators.tallies import union_by_name, count_conditions

HEADLINE_METRICS = (
    "total_awards",
    "total_tenders",
    "total_vendors",
    "total_orgs",
    "total_value",
    "n_single_bid",
)


def by_year(awards: DataFrame) -> DataFrame:
    """Aggregate awards, disclosed value and single bids per listing year."""
    return (
        awards.where(isnotnull("award_year"))
        .groupBy("award_year")
        .agg(
            count("*").alias("n_awards"),
            measures.disclosed_value().alias("total_value"),
            measures.single_bid_count().alias("n_single_bid"),
        )
    )


def by_month(awards: DataFrame) -> DataFrame:
    """Count awards per year and month of the contract date, which may differ from the listing year."""
    grouped = awards.groupBy(
        year("contract_at").alias("award_year"),
        month("contract_at").alias("award_month"),
    )
    return grouped.agg(count("contract_at").alias("n_awards")).where(
        col("n_awards") > 0
    )


def by_org_and_vendor(awards: DataFrame, *name_columns: str) -> DataFrame:
    """Compute additive totals grouped by buyer, vendor and any ``name_columns``, including null ids.

    This pre-aggregation turns downstream distinct counts into plain counts, and reduces skew by splitting
    a large buyer or vendor into one group per counterparty.
    """
    return awards.groupBy("org_id", "vendor_id", *name_columns).agg(
        count("*").alias("awards"),
        measures.single_bid_count().alias("single_bids"),
        measures.disclosed_count().alias("disclosed"),
        measures.disclosed_value().alias("disclosed_value"),
        measures.stated_value().alias("stated_value"),
    )


def by_vendor(awards: DataFrame, vendors: DataFrame | None) -> DataFrame:
    """Aggregate awards, disclosed value, single-bid share and number of buyers per vendor.

    ``vendors`` may be None for awards built directly from staging. Deduplication keeps every spelling of a winner's
    name, so the minimum here matches the name in the dimension as long as no award has been deleted.
    """
    totals = awards.groupBy("vendor_id").agg(
        F.min("winner_name_raw").alias("vendor_name"),
        count("vendor_id").alias("n_awards"),
        measures.disclosed_value().alias("total_value"),
        measures.single_bid_count().alias("n_single_bid"),
        measures.single_bid_pct().alias("single_bid_pct"),
        count_distinct("org_id").alias("n_orgs"),
    )
    if vendors is None:
        return totals.where(col("n_awards") > 0)
    vendor_names = vendors.select("vendor_id", col("name_raw").alias("vendor_name"))
    return vendor_names.join(totals.drop("vendor_name"), "vendor_id")


def org_totals(awards: DataFrame) -> DataFrame:
    """Aggregate awards, value, disclosure, competition and vendor concentration per ``org_id``."""
    has_vendor = isnotnull("vendor_id")
    return (
        by_org_and_vendor(awards.where(isnotnull("org_id")))
        .groupBy("org_id")
        .agg(
            F.sum("awards").alias("n_awards"),
            F.sum("disclosed_value").alias("total_value"),
            percentage(F.sum("disclosed"), F.sum("awards")).alias(
                "value_disclosed_pct"
            ),
            F.sum("single_bids").alias("n_single_bid"),
            percentage(F.sum("single_bids"), F.sum("awards")).alias("single_bid_pct"),
            count("vendor_id").alias("n_vendors"),
            measures.concentration_index(when(has_vendor, col("awards"))).alias(
                "hhi_count"
            ),
            measures.concentration_index(
                when(has_vendor, col("disclosed_value"))
            ).alias("hhi_value"),
        )
    )


def by_org(awards: DataFrame, orgs: DataFrame) -> DataFrame:
    """Return ``org_totals`` with each organisation's name and level of government."""
    org_attributes = orgs.select(
        "org_id", col("org_name_raw").alias("org_name"), "govt_level"
    )
    return org_attributes.join(org_totals(awards), "org_id")


def compute_concentration(totals: DataFrame) -> DataFrame:
    """Return both concentration indexes and their bands for the ``org_totals`` rows that have a vendor."""
    return totals.where(col("n_vendors") > 0).select(
        "org_id",
        "hhi_count",
        "hhi_value",
        concentration_band(col("hhi_count")).alias("band_count"),
        concentration_band(col("hhi_value")).alias("band_value"),
    )


def by_flag(flags: DataFrame) -> DataFrame:
    """Count awards per scored flag."""
    return count_conditions(
        flags, {flag.label: col(flag.column) for flag in SCORED_FLAGS}
    ).toDF("flag", "n")


def by_risk_score(flags: DataFrame) -> DataFrame:
    """Count awards per risk score."""
    return flags.groupBy("risk_score").agg(count("*").alias("n_awards"))


def build_overview(
    awards: DataFrame, notices: DataFrame, orgs: DataFrame, vendors: DataFrame | None
) -> DataFrame:
    """Return the headline metrics as one row. ``notices``, ``orgs`` and ``vendors`` are used only for row counts.

    ``vendors`` may be None for awards built directly from staging, as they reference every vendor in the dimension.
    """
    vendor_aggregates = (
        [count_distinct("vendor_id").alias("total_vendors")] if vendors is None else []
    )
    tables_by_metric = {
        "total_tenders": notices,
        "total_orgs": orgs,
        "total_vendors": vendors,
    }
    counts = (
        df.agg(count("*").alias(name))
        for name, df in tables_by_metric.items()
        if df is not None
    )
    partial_metrics = union_by_name(
        [awards.agg(*award_totals(), *vendor_aggregates), *counts]
    )
    return with_headline_labels(
        partial_metrics.agg(*(F.max(name).alias(name) for name in HEADLINE_METRICS))
    )


def award_totals() -> list[Column]:
    """Return aggregate expressions for the headline metrics that are additive over awards."""
    return [
        count("*").alias("total_awards"),
        measures.disclosed_value().alias("total_value"),
        measures.single_bid_count().alias("n_single_bid"),
    ]


def with_headline_labels(metrics: DataFrame) -> DataFrame:
    return metrics.withColumns(
        {
            "single_bid_pct": percentage(col("n_single_bid"), col("total_awards")),
            "total_value_label": rupee_label(col("total_value")),
        }
    )


def by_value_quality(awards: DataFrame) -> DataFrame:
    """Aggregate awards and stated value per quality tier. Junk values are included on purpose, to show their impact."""
    return awards.groupBy("value_quality").agg(
        count("*").alias("n"), measures.stated_value().alias("sum_value")
    )


def find_value_anomalies(
    awards: DataFrame, orgs: DataFrame, hot_orgs: DataFrame
) -> DataFrame:
    """Return awards whose value is implausible or looks like a placeholder, including the raw value."""
    return select_value_anomalies(with_org_name(awards, orgs, "org_name", hot_orgs))


def select_value_anomalies(
    awards_with_org_name: DataFrame, *extra_columns: str
) -> DataFrame:
    """Like ``find_value_anomalies``, for awards that already have ``org_name``. Also selects any ``extra_columns``."""
    return awards_with_org_name.where(
        col("value_quality").isin(*values.ANOMALY_TIERS)
    ).select(
        *extra_columns,
        "internal_id",
        "value_quality",
        "portal_id",
        "contract_value_raw",
        "contract_value_inr",
        "org_name",
        col("winner_name_raw").alias("winner"),
        "contract_at",
        "award_year",
        values.has_junk_sequence(col("contract_value_raw")).alias("seq_signature"),
    )
