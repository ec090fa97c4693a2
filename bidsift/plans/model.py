"""Entry points that return each table of the dataset.

``data_dir`` is either a raw snapshot, from which the table is derived, or a published release, from which it is
read. ``source_dir`` is always a raw snapshot. See ``bidsift.plans.tables`` for table dependencies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from bidsift.operators import dedup, facts, marts, staging
from bidsift.operators.tallies import union_with_labels
from bidsift.plans.tables import Tables
from bidsift.sources.schemas import AWARD_TABLES, NOTICE_TABLES
from bidsift.sources.snapshot import Snapshot


def clean_listing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, buyer name and URL of every award and notice listing, with scraping artifacts removed."""
    tables = Tables.open(spark, data_dir)
    feeds = {"award": tables.award_listings, "notice": tables.notice_listings}
    columns = ["internal_id", "title", "org_name_raw", "source_url"]
    return union_with_labels(
        "feed", {feed: listings.select(columns) for feed, listings in feeds.items()}
    )


def parse_award_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each raw award page's payload into a JSON validity flag, a bid count and timestamps."""
    pages = staging.parse_award_pages(
        Snapshot(spark, source_dir).read_for_parsing("award_details")
    )
    return pages.select(
        "internal_id", "is_valid", "bids_received", "published_at", "contract_at"
    )


def contract_value_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the raw contract value, parsed amount and value-quality tier of each raw award page."""
    pages = staging.parse_award_pages(
        Snapshot(spark, source_dir).read_for_parsing("award_details")
    )
    return facts.with_value_tiers(pages).select(
        "internal_id",
        "contract_value_raw",
        "contract_value_inr",
        "value_quality",
        "value_is_suspect",
    )


def stg_award(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every award capture with typed columns and its raw JSON. Re-scrapes are not deduplicated."""
    listings, details = Snapshot(spark, source_dir).read_feed(AWARD_TABLES)
    return staging.stage_awards(listings, details).drop(*staging.UNCLEANED_NAME_COLUMNS)


def stg_tender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every tender notice capture with typed columns and its raw JSON."""
    return staging.stage_notices(*Snapshot(spark, source_dir).read_feed(NOTICE_TABLES))


def org_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every buyer name in the award and notice feeds to its top-level organisation."""
    return Tables.open(spark, data_dir).org_name_keys


def dim_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per top-level buyer, with its type and level of government."""
    return Tables.open(spark, data_dir).dim_org


def dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per winning vendor after merging name variants, with one address and its hash."""
    return Tables.open(spark, data_dir).dim_vendor


def award_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplication lineage: the surviving record and duplicate group size for each capture."""
    return dedup.build_dedup_lineage(Tables.open(spark, data_dir).stg_award)


def fact_award(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct award, with buyer, vendor, searchable identifier and value quality."""
    return Tables.open(spark, data_dir).fact_award


def fact_tender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per captured notice, with buyer, tender type and bid window length."""
    return Tables.open(spark, data_dir).fact_tender


def notice_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one notice per tender id, used to compute award flags."""
    return Tables.open(spark, data_dir).notice_collapse


def flag_award(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven red flags and a risk score from 0 to 9 for each award."""
    return Tables.open(spark, data_dir).flag_award


def sum_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the award count, disclosed value and single-bid count per listing year."""
    return Tables.open(spark, data_dir).sum_year


def sum_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the award count per contract year and month."""
    return Tables.open(spark, data_dir).sum_month


def sum_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the award count, disclosed value, single-bid share and buyer count per vendor."""
    return Tables.open(spark, data_dir).sum_vendor


def sum_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return award, value, disclosure, competition and vendor concentration metrics per organisation."""
    return Tables.open(spark, data_dir).sum_org


def org_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's vendor concentration by award count and by value, with concentration bands."""
    return marts.compute_concentration(Tables.open(spark, data_dir).org_totals)


def sum_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the award count per scored flag, most frequent first."""
    return Tables.open(spark, data_dir).sum_flag.orderBy(desc("n"), "flag")


def sum_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the award count per risk score, lowest score first."""
    return Tables.open(spark, data_dir).sum_risk.orderBy("risk_score")


def sum_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics for the whole dataset as a single row."""
    return Tables.open(spark, data_dir).sum_overview


def sum_value_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the award count and stated value per value-quality tier."""
    return Tables.open(spark, data_dir).sum_value_quality


def sum_value_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the awards whose contract value is implausible or looks like a placeholder."""
    return Tables.open(spark, data_dir).sum_value_anomaly


def state_award(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state and procuring unit of each state-portal capture that has a detail page."""
    return Tables.open(spark, data_dir).state_award


def sum_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return award, disclosure, value, competition, procuring unit and vendor metrics per state."""
    return Tables.open(spark, data_dir).sum_state


def sum_state_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return award, value, competition and vendor metrics per state and procuring unit."""
    return Tables.open(spark, data_dir).sum_state_unit


def central_award(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sub-unit path below the buyer for each central-portal capture."""
    return Tables.open(spark, data_dir).central_award


def sum_central(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return award, disclosure, value, competition, sub-unit and vendor metrics per central organisation."""
    return Tables.open(spark, data_dir).sum_central


def sum_central_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return award, value, competition and vendor metrics per central organisation and sub-unit."""
    return Tables.open(spark, data_dir).sum_central_unit


def company_match_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate the raw company register by normalised name, with a count of companies sharing each name."""
    return Tables.open(spark, source_dir).company_match_keys


def vendor_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendors that exactly match a registered company on normalised name."""
    return Tables.open(spark, data_dir).vendor_company
