"""Normalise firm names to keys and split winner strings that list multiple firms.

Separators are ambiguous: commas also precede locations and separate a firm's partners, and many names contain "and".
Strings are therefore split at every candidate separator, and each segment is checked for evidence that it is a firm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from bidsift.functions.evaluation import with_pushdown_barrier
from bidsift.functions.keys import LEGAL_FORM_WORDS, remove_words
from bidsift.operators.skew import salted_join
from bidsift.session import materialize

FIRM_NOISE_WORDS = ("m s", "messrs", "the", "and", *LEGAL_FORM_WORDS)
# Business and partnership terms that do not occur in place names. Plural forms also match.
TRADE_WORDS = (
    "agencies",
    "agency",
    "associate",
    "brother",
    "builder",
    "construction",
    "consultant",
    "contractor",
    "developer",
    "electrical",
    "engineer",
    "engineering",
    "enterprise",
    "industries",
    "infra",
    "infrastructure",
    "logistic",
    "project",
    "service",
    "solution",
    "son",
    "supplier",
    "system",
    "technologies",
    "trader",
    "trading",
    "work",
)
ACCENTED_LETTERS = "àáâäãåçèéêëìíîïñòóôöõùúûüý"
PLAIN_LETTERS = "aaaaaaceeeeiiiinooooouuuuy"
_NOISE_PATTERNS = tuple(phrase.replace(" ", " +") for phrase in FIRM_NOISE_WORDS)

_HONORIFIC = r"(?:m ?[/.] ?s|messrs)\b"
_CONJUNCTION = "(?: and | ?[&+/-] ?)"
_SEPARATOR = (
    "(?i) ?[,;] ?| (?:in )?(?:jv|joint venture|consortium) with "
    rf"|(?<=\b(?:ltd|limited|llp|inc)\.?){_CONJUNCTION}|{_CONJUNCTION}(?={_HONORIFIC})"
)
_JOINT_VENTURE_SUFFIX = r"(?i) \(?(?:j\.?v\.?|joint venture|consortium)\)?$"
_FIRM_NAME_PATTERN = (
    rf"(?i)^{_HONORIFIC}|\w\W+(?:{'|'.join(LEGAL_FORM_WORDS + TRADE_WORDS)})s?\b"
)
_PARTNER_SEPARATOR = "(?i) and |&"


def firm_key(name: Column | str) -> Column:
    """Reduce a firm name to letters and digits of any script, without noise words. Return null if it is empty."""
    return replace(_normalize_firm_name(name), lit(" "), lit(""))


def initials_and_numbers(name: Column | str) -> Column:
    """Concatenate tokens that have at most two letters or contain digits. A mismatch means another firm, not a typo."""
    return array_join(
        regexp_extract_all(
            _normalize_firm_name(name), lit(r"(?<!\S)(\S{1,2}|\S*\d\S*)(?!\S)")
        ),
        "",
    )


def split_winner_firms(winners: DataFrame, registered_keys: DataFrame) -> DataFrame:
    """Split each multi-part ``winner`` string in the materialised input into an ordered ``firms`` array.

    A segment is a firm if it has an honorific, legal form or trade word, is registered, or is an award's sole winner.
    If any segment qualifies, the first is also kept, and other non-firm segments are dropped as locations or branches.
    A single unknown word before "... & Co" is treated as a partner's surname, so such strings are not split.
    """
    winner_names = winners.select("winner").distinct()
    has_separator = col("winner").rlike(_SEPARATOR)
    known_keys = (
        winner_names.where(~has_separator)
        .select(firm_key("winner").alias("firm_key"))
        .union(registered_keys)
        .distinct()
    )
    segments = (
        winner_names.where(has_separator)
        .select(
            "winner", posexplode(split("winner", _SEPARATOR)).alias("position", "name")
        )
        .withColumn("name", regexp_replace("name", _JOINT_VENTURE_SUFFIX, ""))
        .withColumn("firm_key", with_pushdown_barrier(firm_key("name")))
        .where(isnotnull("firm_key"))
    )
    known_keys = known_keys.withColumn("is_known", lit(True))
    segments = salted_join(
        materialize(segments, "winner-pieces"),
        known_keys,
        "firm_key",
        row_id="winner",
        how="left",
    )
    is_firm = isnotnull("is_known") | col("name").rlike(_FIRM_NAME_PATTERN)
    is_surname = isnull("is_known") & ~_normalize_firm_name("name").contains(" ")
    segment_struct = struct(
        "position", "name", is_firm.alias("is_firm"), is_surname.alias("is_surname")
    )
    segment_lists = segments.groupBy("winner").agg(
        sort_array(collect_list(segment_struct)).alias("pieces"),
        bool_or(is_firm).alias("names_a_firm"),
        bool_or(col("name").rlike(_PARTNER_SEPARATOR)).alias("names_partners"),
    )
    is_partnership = col("names_partners") & get("pieces", 0)["is_surname"]
    firms = F.filter(
        "pieces", lambda segment, index: segment["is_firm"] | (index == 0)
    )["name"]
    is_firm_list = (size("pieces") > 1) & col("names_a_firm") & ~is_partnership
    return segment_lists.where(is_firm_list).select("winner", firms.alias("firms"))


def _normalize_firm_name(name: Column | str) -> Column:
    lower = F.lower(name)
    unaccented = when(
        octet_length(name) > length(name),
        translate(lower, ACCENTED_LETTERS, PLAIN_LETTERS),
    )
    return remove_words(
        regexp_replace(unaccented.otherwise(lower), r"[^ \p{L}\p{M}\p{N}]+", " "),
        _NOISE_PATTERNS,
    )
