"""Merge duplicate organisations in an older release, using only that release's data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, md5, mode

from bidsift.functions import keys
from bidsift.operators.skew import join_preserving_buckets


def build_org_crosswalk(old_orgs: DataFrame) -> DataFrame:
    """Map each old ``org_id`` to the ``new_org_id`` derived from its name with the current key logic."""
    return old_orgs.select("org_id", keys.org_id("org_name_raw").alias("new_org_id"))


def merge_orgs(old_orgs: DataFrame) -> DataFrame:
    """Regroup the dimension by the current key and add ``n_old_orgs``. Type and level take the mode of the old rows."""
    merged = old_orgs.groupBy(keys.org_key("org_name_raw").alias("name_norm")).agg(
        F.min(keys.top_org_name("org_name_raw")).alias("org_name_raw"),
        mode("org_type", deterministic=True).alias("org_type"),
        mode("govt_level", deterministic=True).alias("govt_level"),
        count("*").alias("n_old_orgs"),
    )
    return merged.select(
        md5("name_norm").alias("org_id"),
        "org_name_raw",
        "name_norm",
        "org_type",
        "govt_level",
        "n_old_orgs",
    )


def remap_org_ids(bucketed_df: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Replace each ``org_id`` in a bucketed table with its new id. Ids missing from the crosswalk are unchanged."""
    joined_df = join_preserving_buckets(
        bucketed_df, crosswalk, "org_id", row_id="internal_id"
    )
    return joined_df.withColumn("org_id", coalesce("new_org_id", "org_id")).select(
        bucketed_df.columns
    )
