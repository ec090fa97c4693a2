"""Denormalised serving tables for looking up awards by buyer, vendor and risk."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from bidsift.operators.dimensions import with_org_name
from bidsift.operators.flags import FLAG_COLUMNS
from bidsift.operators.skew import join_preserving_buckets
from bidsift.sources.layouts import SHARD

SERVING_FACT_COLUMNS = (
    "portal_type",
    "portal_id",
    "award_year",
    "title",
    "winner_name_raw",
    "contract_at",
    "contract_value_inr",
    "value_is_suspect",
    "bids_received",
)
SERVING_COLUMNS = (
    "internal_id",
    "org_id",
    "org_name",
    "vendor_id",
    "vendor_name",
    "state",
    "unit",
    "sub_unit",
    *SERVING_FACT_COLUMNS,
    *FLAG_COLUMNS,
    "risk_score",
)
EXPLORER_COLUMNS = (
    "internal_id",
    "org_name",
    "portal_id",
    "award_year",
    "title",
    "winner_name_raw",
    "contract_value_inr",
    "bids_received",
    *FLAG_COLUMNS,
    "risk_score",
)
# Contract value boundaries between the tiers within a risk score, in rupees.
VALUE_BANDS = (10**5, 10**6, 10**7, 10**8)
TIERS_PER_SCORE = len(VALUE_BANDS) + 1


def served_awards(
    model: Mapping[str, DataFrame], state_award: DataFrame, central_award: DataFrame
) -> DataFrame:
    """Join each award to its flags, buyer and vendor names, and state or central hierarchy columns."""
    awards = model["fact_award"].select(
        "internal_id", "org_id", "vendor_id", *SERVING_FACT_COLUMNS
    )
    return (
        with_party_names(awards, model["dim_org"], model["dim_vendor"])
        .join(
            model["flag_award"].select("internal_id", *FLAG_COLUMNS, "risk_score"),
            "internal_id",
            "left",
        )
        .join(state_award, "internal_id", "left")
        .join(central_award, "internal_id", "left")
        .select(*SERVING_COLUMNS)
    )


def with_party_names(
    bucketed_awards: DataFrame, orgs: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Add ``org_name`` and ``vendor_name`` (null if unmatched) to awards that are bucketed by id."""
    vendor_names = vendors.select("vendor_id", col("name_raw").alias("vendor_name"))
    org_names = orgs.select("org_id", col("org_name_raw").alias("org_name"))
    awards_with_org_name = join_preserving_buckets(
        bucketed_awards, org_names, "org_id", row_id="internal_id"
    )
    return join_preserving_buckets(
        awards_with_org_name,
        vendor_names,
        "vendor_id",
        row_id="internal_id",
        keys=bucketed_awards,
    )


def value_band() -> Column:
    """Return the number of ``VALUE_BANDS`` boundaries at or below the stated value, or 0 if the value is null."""
    return sum(
        when(col("contract_value_inr") >= bound, 1).otherwise(0)
        for bound in VALUE_BANDS
    )


def risk_tier() -> Column:
    """Return a tier number that orders awards by risk score, then by value band."""
    return col("risk_score") * TIERS_PER_SCORE + value_band()


def build_risk_index_rows(
    flagged_awards: DataFrame, orgs: DataFrame, hot_orgs: DataFrame
) -> DataFrame:
    """Select the explorer's filter and display columns for each award, with ``risk_tier`` as the shard key."""
    awards_with_org_name = with_org_name(flagged_awards, orgs, "org_name", hot_orgs)
    return awards_with_org_name.select(*EXPLORER_COLUMNS, risk_tier().alias(SHARD))
