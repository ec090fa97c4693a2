"""Organisation and vendor dimension tables.

Captures are first reduced to distinct name variants, so keys are computed once per variant and
skewed buyers or vendors are partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    ifnull,
    isnotnull,
    lit,
    lower,
    md5,
    min_by,
    negative,
    struct,
    when,
)

from bidsift.functions import keys, labels
from bidsift.functions.evaluation import with_pushdown_barrier
from bidsift.operators.skew import salted_join

GOVT_LEVEL_ORG_TYPES = ("Central", "State", "PSU", "Bank")
GOVT_LEVEL_PORTALS = ("central", "state")
GOVT_LEVELS = ("central", "state", "psu", "bank", "other")
WINNER_COLUMNS = ("winner_name_raw", "winner_addr_raw")


def org_name_keys(award_listings: DataFrame, notice_listings: DataFrame) -> DataFrame:
    """Return each distinct cleaned buyer name across both feeds with its top-level name, key, ID and listing count."""
    names = award_listings.select("org_name_raw").union(
        notice_listings.select("org_name_raw")
    )
    return _with_key(
        names.groupBy("org_name_raw").count(), keys.org_key("org_name_raw")
    ).select(
        "org_name_raw",
        keys.top_org_name("org_name_raw").alias("top_name"),
        "name_norm",
        md5("name_norm").alias("org_id"),
        col("count").alias("n_listings"),
    )


def get_org_display_names(name_keys: DataFrame) -> DataFrame:
    """Return the dimension's ``org_id`` and ``org_name_raw``, plus ``n_listings``, without reading notice pages."""
    return name_keys.groupBy("org_id").agg(
        F.min("top_name").alias("org_name_raw"), F.sum("n_listings").alias("n_listings")
    )


def build_org_dimension(award_listings: DataFrame, notices: DataFrame) -> DataFrame:
    """Build a dimension with one row per top-level buyer from typed award listings and staged notices."""
    return build_org_dimension_by_key(
        award_listings,
        notices,
        keys.org_key("org_name_raw"),
        keys.top_org_name("org_name_raw"),
    )


def build_org_dimension_by_key(
    award_listings: DataFrame, notices: DataFrame, key: Column, display_name: Column
) -> DataFrame:
    """Build an organisation dimension for any ``key`` and ``display_name`` derived from ``org_name_raw``.

    The type is the most frequent one in the notices, with ties broken lexicographically. The government level is
    derived from the type, falling back to the portal; an organisation on both portal types is classified as state.
    """
    mentions = notices.select(
        "org_name_raw", "portal_type", "org_type_raw"
    ).unionByName(
        award_listings.select("org_name_raw", "portal_type"), allowMissingColumns=True
    )
    name_variants = _with_key(
        mentions.groupBy("org_name_raw", "portal_type", "org_type_raw").count(), key
    )
    type_counts = name_variants.groupBy(
        "name_norm", labels.org_type("org_type_raw").alias("org_type")
    ).agg(
        F.sum("count").alias("votes"),
        F.min(display_name).alias("name"),
        F.max("portal_type").alias("portal"),
    )
    sort_key = when(isnotnull("org_type"), struct(negative("votes"), "org_type"))
    orgs = type_counts.groupBy("name_norm").agg(
        F.min("name").alias("org_name_raw"),
        min_by("org_type", sort_key).alias("org_type"),
        F.max("portal").alias("portal"),
    )
    govt_level = (
        when(col("org_type").isin(*GOVT_LEVEL_ORG_TYPES), lower("org_type"))
        .when(col("portal").isin(*GOVT_LEVEL_PORTALS), col("portal"))
        .otherwise("other")
    )
    return orgs.select(
        md5("name_norm").alias("org_id"),
        "org_name_raw",
        "name_norm",
        "org_type",
        govt_level.alias("govt_level"),
    )


def with_vendor_key(name_variants: DataFrame) -> DataFrame:
    """Add the vendor key for ``winner_name_raw`` as ``name_norm``, dropping rows where it is null."""
    return _with_key(name_variants, keys.vendor_key("winner_name_raw"))


def get_winner_variants(captures: DataFrame) -> DataFrame:
    """Return distinct winner name and address pairs that have a vendor key, with the key as ``name_norm``."""
    return with_vendor_key(captures.select(*WINNER_COLUMNS).distinct())


def build_vendor_dimension(captures: DataFrame) -> DataFrame:
    """Build one row per vendor key from staged awards, taking the minimum name and the minimum address."""
    vendors = (
        get_winner_variants(captures)
        .groupBy("name_norm")
        .agg(
            F.min("winner_name_raw").alias("name_raw"),
            F.min("winner_addr_raw").alias("address_raw"),
        )
    )
    address_hash = md5(lower(ifnull("address_raw", lit("")))).alias("address_hash")
    return vendors.select(
        md5("name_norm").alias("vendor_id"),
        "name_raw",
        "name_norm",
        "address_raw",
        address_hash,
    )


def with_org_name(
    df: DataFrame,
    orgs: DataFrame,
    alias: str,
    hot_orgs: DataFrame | None = None,
    row_id: str = "internal_id",
) -> DataFrame:
    """Add the organisation name for each row's ``org_id``, or null if there is no match.

    If the data is skewed by buyer, pass ``hot_orgs`` to salt those join keys by ``row_id``.
    """
    names = orgs.select("org_id", col("org_name_raw").alias(alias))
    if hot_orgs is None:
        return df.join(names, "org_id", "left")
    return salted_join(df, names, "org_id", row_id=row_id, how="left", hot=hot_orgs)


def _with_key(name_variants: DataFrame, key: Column) -> DataFrame:
    return name_variants.withColumn("name_norm", with_pushdown_barrier(key)).where(
        isnotnull("name_norm")
    )
