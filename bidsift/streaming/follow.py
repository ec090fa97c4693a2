"""Path-based entry points to the streaming jobs, for the CLI and schedulers.

Each call resumes from the checkpoint in ``output_dir``, processes the available inbox files and returns the output
table. If ``every`` is set to a trigger interval, such as "10 minutes", the job runs until it is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidsift.plans.tables import Tables
from bidsift.sources.snapshot import Snapshot
from bidsift.streaming import jobs
from bidsift.streaming.runner import read_inbox


def follow_awards(
    spark: SparkSession,
    page_inbox: str,
    source_dir: str,
    output_dir: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain a deduplicated award table from incoming pages and the snapshot's listings."""
    pages = read_inbox(spark, "award_details", page_inbox)
    listings = Snapshot(spark, source_dir).read("award_listings")
    return (
        jobs.award_dedup_job(pages, listings, output_dir).run(every).drop("award_key")
    )


def follow_notices(
    spark: SparkSession,
    listing_inbox: str,
    page_inbox: str,
    output_dir: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain a typed notice table from listings and pages that may arrive in any order."""
    listings = read_inbox(spark, "notice_listings", listing_inbox)
    pages = read_inbox(spark, "notice_details", page_inbox)
    return jobs.notice_staging_job(listings, pages, output_dir).run(every)


def follow_risk_alerts(
    spark: SparkSession,
    page_inbox: str,
    source_dir: str,
    output_dir: str,
    *,
    min_score: int = jobs.MIN_ALERT_SCORE,
    every: str | None = None,
) -> DataFrame:
    """Emit one alert per high-risk award from incoming pages and the snapshot's listings and notices."""
    tables = Tables.open(spark, source_dir)
    pages = read_inbox(spark, "award_details", page_inbox)
    listings = tables.snapshot.read("award_listings")
    return jobs.risk_alert_job(
        pages, listings, tables.notice_collapse, output_dir, min_score
    ).run(every)


def follow_intake(
    spark: SparkSession, page_inbox: str, output_dir: str, *, every: str | None = None
) -> DataFrame:
    """Maintain daily counts of ingested award pages and their data quality issues."""
    return jobs.daily_intake_job(
        read_inbox(spark, "award_details", page_inbox), output_dir
    ).run(every)
