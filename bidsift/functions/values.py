"""Data quality tiers for contract values. They indicate errors in the source data, not wrongdoing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from bidsift.functions.parsing import strip_non_numeric

# Tier thresholds in rupees. All three are exclusive.
TOO_SMALL_THRESHOLD = 100
REVIEW_THRESHOLD = 10**10
JUNK_THRESHOLD = 10**11
# Dummy values entered to fill a required field: sequential or repeated digits.
JUNK_SEQUENCE = "1234567"
PLACEHOLDER_AMOUNT_PATTERN = r"\A(?:123456|1123456|([0-9])\1{5,}+)(?:\.|\z)"

JUNK_TIERS = ("junk_magnitude", "junk_sequence")
SUSPECT_TIERS = ("missing", "too_small", *JUNK_TIERS)
ANOMALY_TIERS = (*JUNK_TIERS, "review", "suspect_placeholder")

ANOMALY_EXPLANATIONS = {
    "junk_magnitude": "Above ₹10,000 crore, which no single contract reaches; left out of totals",
    "junk_sequence": "Holds the keyboard run 1234567; left out of totals",
    "review": "Between ₹1,000 and ₹10,000 crore, rare but possible; counted in totals",
    "suspect_placeholder": "A possible amount that looks like a filler entry; counted in totals",
}

# Raw values and their expected tiers, used by every release audit to validate the classification rule.
TIER_TRUTH_TABLE = (
    ("170000012345678", "junk_magnitude"),
    ("150000157000163", "junk_magnitude"),
    ("12345678", "junk_sequence"),
    ("19879212345678", "junk_magnitude"),
    ("15000000000", "review"),
    ("123456", "suspect_placeholder"),
    ("1123456", "suspect_placeholder"),
    ("1111111", "suspect_placeholder"),
    ("9123456.78", "clean"),
    ("500000", "clean"),
    ("50", "too_small"),
    ("", "missing"),
    (None, "missing"),
)


def has_junk_sequence(raw_value: Column) -> Column:
    """Check whether the raw value contains ``JUNK_SEQUENCE``. A sequence split by commas does not match."""
    return raw_value.contains(JUNK_SEQUENCE)


def value_quality(raw_value: Column, rupees: Column) -> Column:
    """Assign a quality tier to a contract value from its raw string and parsed amount. Never null."""
    return (
        when(rupees.isNull(), "missing")
        .when(rupees < TOO_SMALL_THRESHOLD, "too_small")
        .when(rupees > JUNK_THRESHOLD, "junk_magnitude")
        .when(has_junk_sequence(raw_value), "junk_sequence")
        .when(rupees > REVIEW_THRESHOLD, "review")
        .when(
            strip_non_numeric(raw_value).rlike(PLACEHOLDER_AMOUNT_PATTERN),
            "suspect_placeholder",
        )
        .otherwise("clean")
    )


def is_suspect_tier(tier: Column) -> Column:
    """Check whether values in this tier are excluded from monetary totals."""
    return tier.isin(*SUSPECT_TIERS)
