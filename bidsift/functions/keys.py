"""Normalised keys for matching spelling variants of the same buyer, vendor or company.

IDs are hashes of these keys, so fact tables can derive them without a dimension join and they are
stable across releases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    md5,
    regexp_replace,
    rlike,
    sha2,
    struct,
    substring_index,
    to_json,
    trim,
    unhex,
)

from bidsift.functions.labels import STATE_SPELLINGS
from bidsift.functions.text import WHITE_SPACE, look_up, trim_to_null

# Honorifics, legal forms and generic words that do not distinguish vendors.
VENDOR_NOISE_WORDS = (
    "m s",
    "messrs",
    "pvt",
    "private",
    "ltd",
    "limited",
    "llp",
    "inc",
    "co",
    "company",
    "and co",
    "enterprises",
    "enterprise",
    "constructions",
    "construction",
    "industries",
    "india",
    "the",
)
# Legal forms only. The register is so large that descriptive words are needed to distinguish companies.
LEGAL_FORM_WORDS = (
    "p ltd",
    "private",
    "pvt",
    "limited",
    "ltd",
    "opc",
    "llp",
    "company",
    "co",
    "corporation",
    "corp",
    "incorporated",
    "inc",
)
# Matches common spellings of a leading "M/s" (Messrs).
MESSRS_PREFIX = r"^\s*m\s*[/.]?\s*s[.,]?\s+".replace(r"\s", WHITE_SPACE)
# Matches the prefix of a tender ID that is searchable on the portals, e.g. "2021_XDMGT_1002776_1".
STANDARD_TENDER_ID = r"^(19|20)[0-9]{2}_[A-Za-z]"
# Delimits the hierarchy levels (body, zone, office) in a buyer name.
CHAIN_SEPARATOR = "||"


def remove_words(text: Column, words: Sequence[str]) -> Column:
    """Remove the given words and extra spaces from space-separated text. Return null if the result is empty."""
    padded = concat(lit(" "), text, lit(" "))
    return trim_to_null(regexp_replace(padded, f" (?:{'|'.join(words)})?(?= )", ""))


def digest(*columns: str) -> Column:
    """Hash columns to a 32-byte SHA-256 that is cheap to shuffle, sort and store. Null and "" hash differently."""
    return unhex(sha2(to_json(struct(*columns), {"ignoreNullFields": "true"}), 256))


def top_org_name(name: Column | str) -> Column:
    """Extract the top-level organisation from a "Body||Zone||Office" hierarchy."""
    return trim(substring_index(name, CHAIN_SEPARATOR, 1))


def org_key(name: Column | str) -> Column:
    """Build the key for a cleaned buyer name: its lowercase top-level organisation, with state names standardised."""
    lower_name = lower(top_org_name(name))
    return coalesce(lower(look_up(lower_name, STATE_SPELLINGS)), lower_name)


def vendor_key(name: Column | str) -> Column:
    """Build the key for a winner name. Return null if it has no Latin letters or digits outside noise words."""
    return remove_words(
        regexp_replace(lower(name), "[^a-z0-9 ]", " "), VENDOR_NOISE_WORDS
    )


def company_key(name: Column | str) -> Column:
    """Build the join key for matching a firm name to the company register. Return null if it is empty."""
    unprefixed = regexp_replace(lower(name), MESSRS_PREFIX, "")
    return remove_words(regexp_replace(unprefixed, "[^a-z0-9]+", " "), LEGAL_FORM_WORDS)


def org_id(name: Column | str) -> Column:
    """Return the organisation ID for a cleaned buyer name."""
    return md5(org_key(name))


def vendor_id(name: Column | str) -> Column:
    """Return the vendor ID for a winner name, or null if its key is null."""
    return md5(vendor_key(name))


def is_standard_tender_id(tender_id: Column | str) -> Column:
    """Check whether a tender ID is a real portal ID rather than a scrape counter or a blank. Never null."""
    return coalesce(rlike(tender_id, lit(STANDARD_TENDER_ID)), lit(False))
