"""Structured Streaming job definitions.

The jobs reuse the batch build's expressions, and all their aggregations are commutative, so results do not
depend on micro-batch boundaries, arrival order or restarts. Static tables are joined and bucketed once at
job startup, so each micro-batch shuffles only its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    min_by,
    struct,
    to_date,
)

from bidsift.functions import keys, labels
from bidsift.operators import dedup, facts, flags, staging
from bidsift.operators.tallies import union_by_name
from bidsift.session import materialize_by
from bidsift.streaming.runner import StreamJob

CURRENT_AWARD_COLUMNS = (
    "internal_id",
    "portal_id",
    "org_id",
    "vendor_id",
    "contract_value_inr",
    "value_quality",
    "scraped_at",
)
MIN_ALERT_SCORE = 5


def award_dedup_job(
    pages: DataFrame, listings: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that deduplicates awards, keeping each award's top-ranked page and its page count.

    ``pages`` is a stream of raw award pages, and ``listings`` is the static table of raw listings.
    """
    listings = materialize_by(listings, "internal_id", "listings")
    captures = facts.with_award_facts(staging.stage_award_pages(pages, listings))
    awards = captures.groupBy(dedup.award_key().alias("award_key")).agg(
        min_by(struct(*CURRENT_AWARD_COLUMNS), dedup.capture_sort_key()).alias("best"),
        count("*").alias("n_pages"),
    )
    return StreamJob(
        awards.select("award_key", "best.*", "n_pages"), output_dir, key="award_key"
    )


def notice_staging_job(
    listings: DataFrame, pages: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that writes one typed row per notice listing and updates it when the detail page arrives.

    A stream-stream outer join would delay an unmatched listing until the watermark passed. Instead, both
    streams are unioned and aggregated by id, so the state retains whichever side arrives first.
    """
    listing = struct(
        "tender_id",
        "org_name_raw",
        *(f"listed_{column}" for column in staging.SHARED_TIMESTAMP_COLUMNS),
    )
    page = struct(
        "emd_inr",
        "tender_fee_inr",
        *(f"page_{column}" for column in staging.SHARED_TIMESTAMP_COLUMNS),
    )
    unioned = union_by_name(
        [
            staging.parse_notice_listings(listings).select(
                "internal_id", listing.alias("listing")
            ),
            staging.parse_notice_pages(pages).select("internal_id", page.alias("page")),
        ]
    )
    notices = (
        unioned.groupBy("internal_id")
        .agg(F.max("listing").alias("listing"), F.max("page").alias("page"))
        .where(isnotnull("listing"))
        .select(
            "internal_id", "listing.*", "page.*", isnotnull("page").alias("has_detail")
        )
        .withColumns(
            {
                column: staging.coalesce_notice_timestamp(column)
                for column in staging.SHARED_TIMESTAMP_COLUMNS
            }
        )
        .select(
            "internal_id",
            "tender_id",
            keys.org_id("org_name_raw").alias("org_id"),
            "has_detail",
            "emd_inr",
            "tender_fee_inr",
            "epublished_at",
            "bid_end_at",
            facts.bid_window_days().alias("bid_window_days"),
        )
    )
    return StreamJob(notices, output_dir, key="internal_id")


def risk_alert_job(
    pages: DataFrame,
    listings: DataFrame,
    collapsed_notices: DataFrame,
    output_dir: str,
    min_score: int = MIN_ALERT_SCORE,
) -> StreamJob:
    """Build a job that appends one alert per award, on its first page that scores at least ``min_score``."""
    listings = materialize_by(
        flags.with_notice_terms(listings, collapsed_notices),
        "internal_id",
        "alert-listings",
    )
    scored = flags.with_score(
        facts.with_value_tiers(
            staging.stage_award_pages(pages, listings, flags.NOTICE_TERM_COLUMNS)
        )
    )
    alerts = scored.where(col("risk_score") >= min_score).select(
        *dedup.AWARD_DEDUP_COLUMNS,
        "risk_score",
        "internal_id",
        dedup.award_key().alias("award_key"),
    )
    return StreamJob(alerts.dropDuplicates(["award_key"]).drop("award_key"), output_dir)


def daily_intake_job(pages: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that counts pages, invalid payloads, misaligned rows and suspect values per scrape day."""
    pages_by_day = facts.with_value_tiers(staging.parse_award_pages(pages)).groupBy(
        to_date("scraped_at").alias("scrape_day")
    )
    daily_metrics = pages_by_day.agg(
        count("*").alias("n_pages"),
        count_if(~col("is_valid")).alias("n_invalid"),
        count_if(labels.is_misaligned("tender_type_raw")).alias("n_misaligned"),
        count_if("value_is_suspect").alias("n_value_suspect"),
    )
    return StreamJob(daily_metrics, output_dir, key="scrape_day")
