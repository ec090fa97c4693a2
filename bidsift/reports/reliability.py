"""Data quality reports showing where data is too incomplete or inconsistent for metrics to be comparable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from bidsift.functions.numbers import percentage
from bidsift.operators import dedup
from bidsift.operators.dimensions import with_org_name
from bidsift.operators.flags import has_tender_id
from bidsift.plans.tables import Tables
from bidsift.reports.common import filter_by_value

# Detail page fields that may differ between duplicates of the same award.
UNCOMPARED_PAGE_FIELDS = (
    "description",
    "tender_type_raw",
    "winner_addr_raw",
    "org_name_detail",
    "published_at",
)


def org_data_quality(
    spark: SparkSession, data_dir: str, *, org_id: str | None = None
) -> DataFrame:
    """Return the completeness of each field and the notice match rate, as percentages of an organisation's awards.

    A buyer that publishes no bid counts or notices raises few flags. This distinguishes it from a low-risk buyer.
    """
    tables = Tables.open(spark, data_dir)
    completeness_checks = {
        "page": col("has_detail"),
        "bids": isnotnull("bids_received"),
        "value": ~col("value_is_suspect"),
        "vendor": isnotnull("vendor_id"),
        "date": isnotnull("contract_at"),
        "portal_id": isnotnull("portal_id"),
    }
    # Pre-aggregate to avoid join skew: a placeholder tender id has one row per buyer, however many awards share it.
    tenders = (
        filter_by_value(tables.fact_award, "org_id", org_id)
        .groupBy("org_id", "tender_id")
        .agg(
            count("*").alias("awards"),
            *(
                count_if(check).alias(field)
                for field, check in completeness_checks.items()
            ),
        )
    )
    notice_ids = (
        tables.notice_ids.where(has_tender_id())
        .distinct()
        .withColumn("has_notice", lit(True))
    )
    joined = tenders.join(notice_ids, "tender_id", "left")
    joined = joined.withColumn(
        "notice", when(col("has_notice"), col("awards")).otherwise(0)
    )

    shares = {
        f"{field}_pct": percentage(F.sum(field), F.sum("awards"))
        for field in (*completeness_checks, "notice")
    }
    totals = joined.groupBy("org_id").agg(
        F.sum("awards").alias("n_awards"),
        *(share.alias(name) for name, share in shares.items()),
    )
    return with_org_name(totals, tables.org_names, "org_name").select(
        "org_id", "org_name", "n_awards", *shares
    )


def changed_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return awards whose page changed between scrapes, with the changed fields. The fact table has only the latest."""
    changed_fields = [
        when(F.min(xxhash64(field)) != F.max(xxhash64(field)), field)
        for field in UNCOMPARED_PAGE_FIELDS
    ]
    pages = Tables.open(spark, data_dir).stg_award.where("has_detail")
    awards = pages.groupBy(dedup.award_key().alias("award_key")).agg(
        F.min(dedup.capture_sort_key())["internal_id"].alias("internal_id"),
        count("*").alias("n_pages"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
        concat_ws(", ", *changed_fields).alias("changed_fields"),
    )
    return awards.where(col("changed_fields") != "").drop("award_key")
