"""Cleaning and keyword search for scraped text."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    create_map,
    like,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    rlike,
    trim,
    try_element_at,
    when,
)

# Listed explicitly because Java's \s also matches the vertical tab.
WHITE_SPACE = r"[ \t\n\f\r]"
# Matches artefacts of repeated HTML escaping, such as "&amp;" and "&ampamp#x0d".
MALFORMED_ENTITY_PATTERN = r"&[a-z]*amp[a-z]*#?x?[0-9a-fA-F]*;?"
# Token that replaces a slash in the portals' signed URLs.
MANGLED_SLASH = "A13h1"


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces. Return null if the result is empty."""
    return nullif(trim(text), lit(""))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim. Return null if the result is empty."""
    return trim_to_null(regexp_replace(text, f"{WHITE_SPACE}+", " "))


def clean_text(text: Column | str) -> Column:
    """Remove malformed HTML entities and normalise whitespace. Return null if the result is empty."""
    # Most values are already clean, and checking is much cheaper than replacing.
    needs_repair = contains(text, lit("  ")) | rlike(text, lit(r"[&\t\n\f\r]"))
    repaired = regexp_replace(
        text, f"(?:{MALFORMED_ENTITY_PATTERN}|{WHITE_SPACE})++", " "
    )
    return trim_to_null(coalesce(when(needs_repair, repaired), text))


def repair_url(url: Column | str) -> Column:
    """Restore the slashes in a portal URL."""
    return replace(url, lit(MANGLED_SLASH), lit("/"))


def look_up(key: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up a key in a small static mapping. Return null if the key is missing."""
    return try_element_at(
        create_map(*(lit(text) for pair in mapping.items() for text in pair)), key
    )


def contains_keyword(
    text: Column | str, keyword: str, *, wildcards: bool = False
) -> Column:
    """Check whether the text contains the keyword, ignoring case. ``%`` and ``_`` are literal unless ``wildcards``."""
    lower_text = lower(text)
    lower_keyword = lower(lit(keyword))
    if wildcards:
        escaped = replace(lower_keyword, lit("\\"), lit("\\\\"))
        return like(lower_text, concat(lit("%"), escaped, lit("%")))
    return contains(lower_text, lower_keyword)


def search_terms(keywords: str) -> list[str]:
    """Split on whitespace and deduplicate the terms. Raise ``ValueError`` if there are none."""
    terms = list(dict.fromkeys(keywords.split()))
    if not terms:
        raise ValueError("a search needs at least one keyword")
    return terms


def contains_all_terms(
    columns: Sequence[str], keywords: str, *, wildcards: bool = False
) -> Column:
    """Check whether every search term appears in at least one of the columns."""

    def matches_any_column(term: str) -> Column:
        return reduce(
            operator.or_,
            (contains_keyword(column, term, wildcards=wildcards) for column in columns),
        )

    return reduce(operator.and_, map(matches_any_column, search_terms(keywords)))
