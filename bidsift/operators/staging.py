"""Staging: every capture of an award or a notice as one flat, typed row. Nothing is dropped.

Pages are parsed before they meet their listings, so that only the fields a job needs are shuffled.
A job that stores all fields in buckets of the id gives ``n_buckets``, and listings and pages then meet in those.
The long lists of expressions are built once per process, as each one costs calls into the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from bidsift.functions.parsing import amount, portal_time, whole_number
from bidsift.functions.text import clean_text, repair_url, trim_to_null
from bidsift.operators.dealing import repartition_packed
from bidsift.operators.pages import parse_json_fields

# The labels of the fields on the portals' detail pages.
AWARD_PAGE_FIELDS = {
    "unit_text": "Organisation Name",
    "page_ref_no": "Tender Ref. No.",
    "description_text": "Tender Description",
    "tender_type_raw": "Tender Type",
    "bids_text": "Number of bids received",
    "winner_text": "Name of the selected bidder(s)",
    "address_text": "Address of the selected bidder(s)",
    "value_text": "Contract Value",
    "published_text": "Published Date",
    "contract_date_text": "Contract Date",
}
NOTICE_PAGE_FIELDS = {
    "org_type_raw": "Organisation Type",
    "tender_type_raw": "Tender Type",
    "tender_category": "Tender Category",
    "product_text": "Product Category",
    "subcategory_text": "Product Sub-Category",
    "description_text": "Work Description",
    "location_text": "Location",
    "emd_text": "EMD",
    "fee_text": "Tender Fee",
    "published_text": "ePublished Date",
    "download_start_text": "Document Download Start Date",
    "download_end_text": "Document Download End Date",
    "bid_start_text": "Bid Submission Start Date",
    "bid_end_text": "Bid Submission End Date",
    "bid_open_text": "Bid Opening Date",
}

STAGED_AWARD_COLUMNS = (
    "internal_id",
    "tender_id",
    "source_url",
    "portal_type",
    "award_year",
    "title",
    "org_name_raw",
    "description",
    "tender_type_raw",
    "contract_value_raw",
    "bids_received",
    "winner_name_raw",
    "winner_addr_raw",
    "org_name_detail",
    "ref_no",
    "published_at",
    "contract_at",
    "closing_at",
    "scraped_at",
    "has_detail",
    "raw_json",
)
# The buyer's name in the listing and on the page before cleaning, from which the hierarchies are built.
UNCLEANED_NAME_COLUMNS = ("org_name_listed", "unit_text")
STAGED_NOTICE_COLUMNS = (
    "internal_id",
    "tender_id",
    "source_url",
    "status",
    "portal_type",
    "title",
    "org_name_raw",
    "has_corrigendum",
    "work_description",
    "tender_category",
    "tender_type_raw",
    "org_type_raw",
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
    "scraped_at",
    "has_detail",
    "raw_json",
)
# Times that both a notice's listing and its page state. The page's is preferred where it is readable.
SHARED_TIMESTAMP_COLUMNS = ("epublished_at", "bid_open_at", "bid_end_at")


def parse_award_listings(listings: DataFrame) -> DataFrame:
    """Raw award listings with cleaned text, repaired links and a typed closing time."""
    return listings.withColumns(_award_listing_columns())


def parse_notice_listings(listings: DataFrame) -> DataFrame:
    """Raw notice listings with cleaned text, repaired links and typed ``listed_*`` times."""
    return listings.withColumns(_notice_listing_columns())


def parse_award_pages(details: DataFrame, n_buckets: int = 0) -> DataFrame:
    """Raw award pages with ``is_valid``, the text of each field, and its cleaned or typed value."""
    return _extract_page_fields(details, AWARD_PAGE_FIELDS, n_buckets).withColumns(
        _award_page_columns()
    )


def parse_notice_pages(details: DataFrame, n_buckets: int = 0) -> DataFrame:
    """Raw notice pages with ``is_valid``, the text of each field, and its cleaned or typed value."""
    return _extract_page_fields(details, NOTICE_PAGE_FIELDS, n_buckets).withColumns(
        _notice_page_columns()
    )


def stage_awards(
    listings: DataFrame, details: DataFrame, n_buckets: int = 0
) -> DataFrame:
    """One row per raw award listing, completed from its page if it has one."""
    return _finalize_staged_awards(
        _join_pages(listings, parse_award_pages(details, n_buckets), n_buckets)
    )


def stage_award_pages(
    details: DataFrame, listings: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """One row per raw award page that has a listing, as in ``stage_awards``, with any ``carried`` listing columns.

    The pages may be a stream. They are the hashed side of the join, so listings in buckets are only scanned.
    """
    pages = parse_award_pages(details).withColumn("has_detail", lit(True))
    return _finalize_staged_awards(
        pages.hint("shuffle_hash").join(listings, "internal_id"), carried
    )


def stage_notices(
    listings: DataFrame, details: DataFrame, n_buckets: int = 0
) -> DataFrame:
    """One row per raw notice listing, completed from its page if it has one."""
    captures = parse_notice_listings(
        _join_pages(listings, parse_notice_pages(details, n_buckets), n_buckets)
    )
    times = {name: coalesce_notice_timestamp(name) for name in SHARED_TIMESTAMP_COLUMNS}
    return captures.withColumns(times).selectExpr(*STAGED_NOTICE_COLUMNS)


def coalesce_notice_timestamp(name: str) -> Column:
    """One of a notice's ``TWICE_STATED_TIMES``: the page's, or failing that the listing's."""
    return coalesce(f"page_{name}", f"listed_{name}")


def _extract_page_fields(
    details: DataFrame, fields: dict[str, str], n_buckets: int
) -> DataFrame:
    pages = parse_json_fields(details, fields)
    return (
        repartition_packed(pages, n_buckets, "internal_id", list(fields))
        if n_buckets
        else pages
    )


def _join_pages(listings: DataFrame, pages: DataFrame, n_buckets: int) -> DataFrame:
    if n_buckets:
        texts = [name for name, kind in listings.dtypes if kind == "string"]
        listings = repartition_packed(listings, n_buckets, "internal_id", texts)
    # Both sides grow with the data, and compressed blobs look far smaller than they are: never broadcast.
    pages = pages.withColumn("has_detail", lit(True)).hint("merge")
    return listings.join(pages, "internal_id", "left").withColumn(
        "has_detail", isnotnull("has_detail")
    )


def _finalize_staged_awards(
    captures: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    typed = parse_award_listings(captures).withColumn(
        "ref_no", trim_to_null(coalesce("page_ref_no", "ref_no"))
    )
    return typed.selectExpr(*STAGED_AWARD_COLUMNS, *UNCLEANED_NAME_COLUMNS, *carried)


@cache
def _award_listing_columns() -> dict[str, Column]:
    return {
        "source_url": repair_url("detail_url"),
        "award_year": col("listing_year"),
        "title": clean_text("title"),
        "org_name_raw": clean_text("org_name"),
        "org_name_listed": col("org_name"),
        "closing_at": portal_time("closing_date"),
    }


@cache
def _notice_listing_columns() -> dict[str, Column]:
    return {
        "source_url": repair_url("detail_url"),
        "title": clean_text("title"),
        "org_name_raw": clean_text("organisation_name"),
        "has_corrigendum": clean_text("corrigendum_url").isNotNull(),
        "listed_epublished_at": portal_time("e_published_date"),
        "listed_bid_open_at": portal_time("tender_opening_date"),
        "listed_bid_end_at": portal_time("bid_submission_closing_date"),
    }


@cache
def _award_page_columns() -> dict[str, Column]:
    return {
        "org_name_detail": clean_text("unit_text"),
        "description": clean_text("description_text"),
        "bids_received": whole_number("bids_text"),
        "winner_name_raw": clean_text("winner_text"),
        "winner_addr_raw": clean_text("address_text"),
        "contract_value_raw": col("value_text"),
        "published_at": portal_time("published_text"),
        "contract_at": portal_time("contract_date_text"),
        "raw_json": col("details_json"),
    }


@cache
def _notice_page_columns() -> dict[str, Column]:
    return {
        "product_category": clean_text("product_text"),
        "product_subcat": clean_text("subcategory_text"),
        "work_description": clean_text("description_text"),
        "location": clean_text("location_text"),
        "emd_inr": amount("emd_text"),
        "tender_fee_inr": amount("fee_text"),
        "page_epublished_at": portal_time("published_text"),
        "doc_dl_start_at": portal_time("download_start_text"),
        "doc_dl_end_at": portal_time("download_end_text"),
        "bid_start_at": portal_time("bid_start_text"),
        "page_bid_end_at": portal_time("bid_end_text"),
        "page_bid_open_at": portal_time("bid_open_text"),
        "raw_json": col("details_json"),
    }
