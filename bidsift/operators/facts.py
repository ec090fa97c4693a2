"""Award and notice fact columns. Invalid values are kept and flagged; only duplicate awards are dropped."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, isnotnull, when

from bidsift.functions import keys, labels, values
from bidsift.functions.parsing import amount
from bidsift.functions.text import trim_to_null

AWARD_FACT_COLUMNS = (
    "internal_id",
    "tender_id",
    "ref_no",
    "portal_id",
    "portal_id_kind",
    "source_url",
    "portal_type",
    "org_id",
    "vendor_id",
    "title",
    "description",
    "tender_type",
    "misaligned_scrape",
    "contract_value_raw",
    "contract_value_inr",
    "value_quality",
    "bids_received",
    "published_at",
    "contract_at",
    "closing_at",
    "award_year",
    "scraped_at",
    "has_detail",
    "value_is_suspect",
    "winner_name_raw",
    "winner_addr_raw",
)
NOTICE_FACT_COLUMNS = (
    "internal_id",
    "tender_id",
    "source_url",
    "status",
    "org_id",
    "title",
    "work_description",
    "tender_category",
    "tender_type",
    "product_category",
    "product_subcat",
    "location",
    "emd_inr",
    "tender_fee_inr",
    "epublished_at",
    "bid_open_at",
    "bid_start_at",
    "bid_end_at",
    "doc_dl_start_at",
    "doc_dl_end_at",
    "has_corrigendum",
    "scraped_at",
    "has_detail",
    "bid_window_days",
)


def with_value_tiers(df: DataFrame) -> DataFrame:
    """Add the amount parsed from ``contract_value_raw``, its quality tier, and whether it is excluded from totals."""
    for name, column in _value_columns():
        df = df.withColumn(name, column)
    return df


def with_portal_ids(df: DataFrame) -> DataFrame:
    """Add the id used to look up the award on its portal: a standard tender id, falling back to ``ref_no``."""
    is_standard = keys.is_standard_tender_id("tender_id")
    id_kind = (
        when(is_standard, "Tender ID")
        .when(isnotnull("ref_no"), "Reference Number")
        .otherwise("none")
    )
    portal_id = when(is_standard, col("tender_id")).otherwise(col("ref_no"))
    return df.withColumns({"portal_id": portal_id, "portal_id_kind": id_kind})


def with_award_facts(staged_awards: DataFrame) -> DataFrame:
    """Add the derived ``AWARD_FACT_COLUMNS`` to staged awards. Uses no joins, so it also works on streams."""
    return with_value_tiers(
        with_portal_ids(staged_awards.withColumns(_award_columns()))
    )


def bid_window_days() -> Column:
    """Return the calendar days from a notice's publication to the close of bidding. May be zero or negative."""
    return datediff("bid_end_at", "epublished_at")


def with_notice_facts(notices: DataFrame) -> DataFrame:
    """Add the derived ``NOTICE_FACT_COLUMNS`` to staged notices."""
    return notices.withColumns(
        {
            "org_id": keys.org_id("org_name_raw"),
            "tender_category": trim_to_null("tender_category"),
            "tender_type": labels.notice_tender_type("tender_type_raw"),
            "bid_window_days": bid_window_days(),
        }
    )


@cache
def _value_columns() -> list[tuple[str, Column]]:
    return [
        ("contract_value_inr", amount("contract_value_raw")),
        (
            "value_quality",
            values.value_quality(col("contract_value_raw"), col("contract_value_inr")),
        ),
        ("value_is_suspect", values.is_suspect_tier(col("value_quality"))),
    ]


@cache
def _award_columns() -> dict[str, Column]:
    return {
        "org_id": keys.org_id("org_name_raw"),
        "vendor_id": keys.vendor_id("winner_name_raw"),
        "tender_type": labels.award_tender_type("tender_type_raw"),
        "misaligned_scrape": labels.is_misaligned("tender_type_raw"),
    }
