"""Mappings from raw portal and company register values to published labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, trim, when

from bidsift.functions.text import look_up, trim_to_null

# Maps former or misspelt state names (lowercase) to current names.
STATE_SPELLINGS = {
    "telegana": "Telangana",
    "telengana": "Telangana",
    "orissa": "Odisha",
    "pondicherry": "Puducherry",
    "uttaranchal": "Uttarakhand",
    "chattisgarh": "Chhattisgarh",
}

# States whose region has a different name in the boundary file. Two of them share a region.
STATE_REGIONS = {
    "Andaman and Nicobar Island": "Andaman & Nicobar",
    "Chandigarh UT": "Chandigarh",
    "Dadra and Nagar Haveli (UT)": "Dadra and Nagar Haveli and Daman and Diu",
    "Daman and Diu": "Dadra and Nagar Haveli and Daman and Diu",
    "Jammu and Kashmir": "Jammu & Kashmir",
    "Ladakh UT": "Ladakh",
    "Lakshadweep UT": "Lakshadweep",
    "NCT of Delhi": "Delhi",
    "Puducherry UT": "Puducherry",
}

# Maps raw buyer types in notices (lowercase) to labels.
ORG_TYPES = {
    "central govt. ministry/department": "Central",
    "public sector undertakings": "PSU",
    "public sector banks": "Bank",
    "state govt. and ut": "State",
    "state government": "State",
    "autonomous bos": "Autonomous Body",
    "autonomous bodies": "Autonomous Body",
    "statutory bos": "Statutory Body",
    "statutory bodies": "Statutory Body",
    "other govt. organization": "Other",
}

# Maps raw tender types in each feed (lowercase) to labels.
AWARD_TENDER_TYPES = {
    "works": "Works",
    "goods": "Goods",
    "services": "Services",
    "limited": "Limited",
    "open": "Open",
}
NOTICE_TENDER_TYPES = {**AWARD_TENDER_TYPES, "open/advertised": "Open"}

# Company register status codes. Defunct statuses cover companies that have ceased or are ceasing to exist.
COMPANY_STATUSES = {
    "ACTV": "Active",
    "STOF": "Struck Off",
    "UPSO": "Under process of striking off",
    "AMAL": "Amalgamated",
    "ULQD": "Under Liquidation",
    "DISD": "Dissolved",
    "CLLP": "Converted to LLP",
    "CLLD": "Converted to LLP & Dissolved",
    "NAEF": "Not available for e-filing",
    "D455": "Dormant (u/s 455)",
}
ACTIVE_STATUS = "ACTV"
DEFUNCT_STATUSES = ("STOF", "UPSO", "ULQD", "AMAL", "DISD", "CLLD")

# Concentration band thresholds on the Herfindahl-Hirschman index (HHI), which ranges from 0 to 10,000.
HIGH_CONCENTRATION_THRESHOLD = 2500
MODERATE_CONCENTRATION_THRESHOLD = 1500


def _normalize_label(text: Column | str, labels: dict[str, str]) -> Column:
    return coalesce(look_up(lower(trim(text)), labels), trim_to_null(text))


def state_name(listed_name: Column | str) -> Column:
    """Map a former or misspelt state name to its current name. Other names pass through unchanged."""
    return coalesce(look_up(lower(trim(listed_name)), STATE_SPELLINGS), listed_name)


def region_name(state: Column | str) -> Column:
    """Return the map region name for a state."""
    return coalesce(look_up(state, STATE_REGIONS), state)


def org_type(text: Column | str) -> Column:
    """Normalise the buyer type. Unmapped values are only trimmed, and blanks become null."""
    return _normalize_label(text, ORG_TYPES)


def is_misaligned(tender_type: Column | str) -> Column:
    """Check for a numeric tender type, which means the scraped fields are shifted by one cell. Never null."""
    return coalesce(trim(tender_type).rlike(r"\A[0-9]+\z"), lit(False))


def award_tender_type(text: Column | str) -> Column:
    """Normalise an award's tender type. Blanks and numeric values from misaligned pages become null."""
    return when(~is_misaligned(text), _normalize_label(text, AWARD_TENDER_TYPES))


def notice_tender_type(text: Column | str) -> Column:
    """Normalise a notice's tender type. Blanks become null."""
    return _normalize_label(text, NOTICE_TENDER_TYPES)


def company_status(code: Column | str) -> Column:
    """Map a company status code to its label. Unknown codes pass through unchanged."""
    return coalesce(look_up(code, COMPANY_STATUSES), code)


def is_defunct_company(code: Column) -> Column:
    """Check whether the status code marks a company as closed or closing. Never null."""
    return coalesce(code.isin(*DEFUNCT_STATUSES), lit(False))


def concentration_band(index: Column) -> Column:
    """Classify a concentration index as High, Moderate or Low. Return null for null input."""
    return (
        when(index > HIGH_CONCENTRATION_THRESHOLD, "High")
        .when(index >= MODERATE_CONCENTRATION_THRESHOLD, "Moderate")
        .when(index.isNotNull(), "Low")
    )
