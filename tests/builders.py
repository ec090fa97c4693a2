"""Builders for raw test rows. All names, addresses and email addresses are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from bidsift.sources.schemas import RAW_SCHEMAS

NO_PAGE = object()
FROM_FIELDS = object()
SCRAPED = datetime(2026, 5, 1, 12)
EMAIL = "made-up@mail.example"


@dataclass(frozen=True)
class ScrapedRecord:
    """A listing and its detail page. Either may be missing."""

    listing: dict | None
    page: dict | None


def award(
    internal_id: int,
    *,
    winner="Alpha Builders",
    address="1 Mill Road",
    value="500000",
    bids="3",
    dated="15-Mar-2021 10:00 AM",
    kind="Works",
    unit="Roads Division",
    description="Relaying",
    page_ref=None,
    scraped_at=SCRAPED,
    blob=FROM_FIELDS,
    **listed,
) -> ScrapedRecord:
    """Build an award record with valid defaults. Each id is a distinct award unless ``tender_id`` is overridden."""
    fields = {
        "Organisation Name": unit,
        "Tender Ref. No.": page_ref,
        "Tender Description": description,
        "Tender Type": kind,
        "Number of bids received": bids,
        "Name of the selected bidder(s)": winner,
        "Address of the selected bidder(s)": address,
        "Contract Value": value,
        "Published Date": "01-Feb-2021 09:00 AM",
        "Contract Date": dated,
    }
    listing = {
        "internal_id": internal_id,
        "tender_id": f"2021_PWD_{internal_id}_1",
        "detail_url": "https://portal.exampleA13h1award",
        "portal_type": "state",
        "listing_year": 2021,
        "title": "Road repair",
        "org_name": "Odisha",
        "ref_no": "PWD/1",
        "closing_date": "20-Feb-2021 05:00 PM",
        **listed,
    }
    return ScrapedRecord(
        listing, _build_page(internal_id, fields, blob, scraped_at=scraped_at)
    )


def notice(
    internal_id: int,
    *,
    org_type="State Government",
    kind="Open",
    emd="10000",
    fee="500",
    published="01-Feb-2021 09:00 AM",
    closes="20-Feb-2021 05:00 PM",
    blob=FROM_FIELDS,
    **listed,
) -> ScrapedRecord:
    """Build a notice record with valid defaults. Its ``tender_id`` matches the award with the same ``internal_id``."""
    fields = {
        "Organisation Type": org_type,
        "Tender Type": kind,
        "Tender Category": " Works ",
        "Work Description": "Repair &amp; upkeep",
        "EMD": emd,
        "Tender Fee": fee,
        "ePublished Date": published,
        "Bid Submission End Date": closes,
    }
    listing = {
        "internal_id": internal_id,
        "tender_id": f"2021_PWD_{internal_id}_1",
        "detail_url": "https://portal.exampleA13h1notice",
        "status": "archived",
        "portal_type": "state",
        "title": "Road works",
        "organisation_name": "Odisha",
        "corrigendum_url": "",
        "e_published_date": "31-Jan-2021 09:00 AM",
        "tender_opening_date": "22-Feb-2021 11:00 AM",
        "bid_submission_closing_date": "21-Feb-2021 05:00 PM",
        "scraped_at": SCRAPED,
        **listed,
    }
    return ScrapedRecord(listing, _build_page(internal_id, fields, blob))


def company(
    cin: str | None,
    name: str | None,
    *,
    status="ACTV",
    registered="18-08-2004",
    **overrides,
) -> dict:
    """Build a company register row."""
    return {
        "corporate_identification_number": cin,
        "company_name": name,
        "company_status": status,
        "date_of_registration": registered,
        "registered_state": "Odisha",
        "paidup_capital": "100000.0",
        "email_addr": EMAIL,
        **overrides,
    }


def _build_page(internal_id: int, fields: dict, blob, **columns) -> dict | None:
    if blob is NO_PAGE:
        return None
    return {
        "internal_id": internal_id,
        "details_json": json.dumps(fields) if blob is FROM_FIELDS else blob,
        **columns,
    }


def write_rows(path: Path, table: str, rows: Iterable[dict | None]) -> None:
    """Write rows to a single Parquet file using the raw table's declared schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [row for row in rows if row], to_arrow_schema(RAW_SCHEMAS[table])
        ),
        path,
    )


def write_snapshot(
    snapshot_dir: Path,
    *,
    awards: Sequence[ScrapedRecord] = (),
    notices: Sequence[ScrapedRecord] = (),
    companies: Sequence[dict] | None = (),
    regions: Sequence[str | None] | None = (),
) -> str:
    """Write a raw snapshot and return its path. Pass ``None`` for ``companies`` or ``regions`` to omit that table."""
    tables = {
        "award_listings": [record.listing for record in awards],
        "award_details": [record.page for record in awards],
        "notice_listings": [record.listing for record in notices],
        "notice_details": [record.page for record in notices],
        "company_register": companies,
        "map_regions": regions
        and [
            {
                "feature_id": feature_id,
                "feature_json": json.dumps({"properties": {"ST_NM": name}}),
            }
            for feature_id, name in enumerate(regions)
        ],
    }
    for table, rows in tables.items():
        if rows is not None:
            write_rows(Path(snapshot_dir) / f"{table}.parquet", table, rows)
    return str(snapshot_dir)
