"""Award deduplication. The scraper captures many awards repeatedly, each time with a new ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, struct, timestamp_diff

from bidsift.functions.keys import digest
from bidsift.operators.ranking import first_per_group
from bidsift.operators.skew import is_unique_key, salted_join
from bidsift.session import materialize

# Captures that match on all of these columns (using null-safe equality) are duplicates of the same award.
AWARD_DEDUP_COLUMNS = (
    "org_name_raw",
    "tender_id",
    "ref_no",
    "title",
    "winner_name_raw",
    "contract_value_raw",
    "contract_at",
    "bids_received",
)


def award_key() -> Column:
    """Return the deduplication key that uniquely identifies an award across its captures."""
    return digest(*AWARD_DEDUP_COLUMNS)


def capture_sort_key() -> Column:
    """Return a sort key that prefers captures with a detail page, then the latest scrape, then the lowest ID."""
    age = timestamp_diff(
        "MICROSECOND", col("scraped_at"), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return struct(
        (~col("has_detail")).alias("lacks_page"),
        isnull("scraped_at").alias("lacks_time"),
        age.alias("age"),
        "internal_id",
    )


def deduplicate_captures(captures: DataFrame) -> DataFrame:
    """Add ``award_key`` and return the preferred capture for each award."""
    return deduplicate_by_award_key(captures.withColumn("award_key", award_key()))


def deduplicate_by_award_key(keyed_captures: DataFrame) -> DataFrame:
    """Return the preferred capture for each ``award_key``."""
    return first_per_group(keyed_captures, ["award_key"], [capture_sort_key()])


def deduplicate_bucketed_captures(keyed_captures: DataFrame) -> DataFrame:
    """Deduplicate captures bucketed by ID, with the same result as ``deduplicate_by_award_key``.

    If ``internal_id`` is unique, only keys and IDs are shuffled, and the wide rows stay in their buckets.
    """
    if not is_unique_key(keyed_captures, "internal_id"):
        return deduplicate_by_award_key(keyed_captures)
    survivors = deduplicate_by_award_key(
        keyed_captures.select("award_key", "internal_id", "has_detail", "scraped_at")
    )
    return keyed_captures.join(
        survivors.select("internal_id").hint("shuffle_hash"), "internal_id", "left_semi"
    )


def build_dedup_lineage(captures: DataFrame) -> DataFrame:
    """Map each capture to its surviving capture and the size of its duplicate group."""
    keyed = captures.select(
        "internal_id", award_key().alias("award_key"), "has_detail", "scraped_at"
    )
    keyed = materialize(keyed, "award-keys")
    awards = keyed.groupBy("award_key").agg(
        F.min(capture_sort_key())["internal_id"].alias("kept_id"),
        count("*").alias("n_copies"),
    )
    return salted_join(keyed, awards, "award_key", row_id="internal_id").select(
        "internal_id",
        "kept_id",
        (col("internal_id") == col("kept_id")).alias("is_kept"),
        "n_copies",
    )
