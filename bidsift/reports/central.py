"""Reports on central-portal procurement, by organisation and organisation type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from bidsift.functions.numbers import crore, rupee_label, weighted_percentage
from bidsift.operators.ranking import rank_by_measures
from bidsift.plans.tables import Tables
from bidsift.reports.common import validate_options, filter_by_value

CENTRAL_RANKINGS = ("single_bid_pct", "awards", "total_value", "n_vendors")
UNKNOWN_TYPE = "Unknown"
# Many central organisations disclose few values. Totals are misleading unless the disclosure rate exceeds this.
MIN_DISCLOSED_PCT = 50


def central_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    rank_by: str | Sequence[str] = CENTRAL_RANKINGS,
    org_types: str | Sequence[str] | None = None,
    limit: int = 400,
) -> DataFrame:
    """Return the top central organisations by each measure. ``value_shown`` is true if enough values are disclosed."""
    measures = validate_options("ranking", rank_by, CENTRAL_RANKINGS)
    orgs = _load_central_orgs(spark, data_dir)
    if org_types is not None:
        orgs = orgs.where(
            col("org_type").isin(
                [org_types] if isinstance(org_types, str) else list(org_types)
            )
        )
    return rank_by_measures(orgs, measures, "org_id", limit).select(
        "rank_by",
        "rank_no",
        "org_id",
        "org_name",
        "org_type",
        "awards",
        "value_disclosed_pct",
        crore("total_value").alias("total_value_cr"),
        "value_shown",
        "single_bid_pct",
        "n_units",
        "n_vendors",
    )


def central_profile(
    spark: SparkSession, data_dir: str, *, org_id: str | None = None
) -> DataFrame:
    """Return a central organisation's profile. The value label shows the total only if enough values are disclosed."""
    label = when(col("value_shown"), rupee_label(col("total_value"))).otherwise(
        "not disclosed"
    )
    return filter_by_value(
        _load_central_orgs(spark, data_dir), "org_id", org_id
    ).withColumn("total_value_label", label)


def org_type_single_bid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the award count and single-bid share for each central organisation type in the data."""
    return (
        _load_central_orgs(spark, data_dir)
        .groupBy("org_type")
        .agg(
            F.sum("awards").alias("awards"),
            weighted_percentage("single_bid_pct", "awards").alias("single_bid_pct"),
        )
    )


def _load_central_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    orgs = Tables.open(spark, data_dir).sum_central.fillna({"org_type": UNKNOWN_TYPE})
    return orgs.withColumn(
        "value_shown", col("value_disclosed_pct") > MIN_DISCLOSED_PCT
    )
