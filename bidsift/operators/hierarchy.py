"""The buyer hierarchy below the top-level organisation.

State portals list the state as the buyer and name the procuring unit on the detail page. The central portal
lists a "Body||Zone||Office" chain.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    split,
    when,
)

from bidsift.functions.evaluation import with_pushdown_barrier
from bidsift.functions.keys import CHAIN_SEPARATOR
from bidsift.functions.labels import state_name
from bidsift.functions.numbers import percentage
from bidsift.functions.text import normalize_whitespace
from bidsift.operators import measures
from bidsift.operators.tallies import union_with_labels


def is_central() -> Column:
    """Check whether a row comes from the central portal."""
    return col("portal_type") == "central"


def is_in_state() -> Column:
    """Check whether a staged award comes from a state portal and has the detail page that names its unit."""
    return (col("portal_type") == "state") & col("has_detail")


def with_state(staged_awards: DataFrame) -> DataFrame:
    """Add the ``state`` and procuring ``unit``. Both are valid only where ``is_in_state`` is true."""
    return staged_awards.withColumns(
        {
            "state": state_name("org_name_listed"),
            "unit": normalize_whitespace("unit_text"),
        }
    )


def get_state_awards(staged_awards: DataFrame) -> DataFrame:
    """Return the staged state-portal awards that have a detail page, with their ``state`` and procuring ``unit``."""
    return with_state(staged_awards.where(is_in_state()))


def with_sub_unit(listings: DataFrame) -> DataFrame:
    """Add ``sub_unit``: the chain below the top-level body, as "Zone / Office". Null for non-central listings."""
    chain = split("org_name_listed", re.escape(CHAIN_SEPARATOR))
    sub_unit_path = array_join(F.slice(chain, 2, array_size(chain)), " / ")
    return listings.withColumn(
        "sub_unit", when(is_central(), normalize_whitespace(sub_unit_path))
    )


def with_hierarchy_columns(
    awards: DataFrame, state_award: DataFrame | None, central_award: DataFrame | None
) -> DataFrame:
    """Add ``state``, ``unit`` and ``sub_unit`` from the mapping tables. ``in_state`` and ``in_centre`` mark matches."""
    mappings = (
        ("in_state", state_award, ("state", "unit")),
        ("in_centre", central_award, ("sub_unit",)),
    )
    for indicator_column, mapping_df, columns in mappings:
        if mapping_df is None:
            awards = awards.withColumns(
                {
                    **dict.fromkeys(columns, lit(None).cast("string")),
                    indicator_column: lit(False),
                }
            )
        else:
            awards = awards.join(
                mapping_df.withColumn(indicator_column, lit(True)),
                "internal_id",
                "left",
            )
    return awards


def build_award_maps(awards: DataFrame) -> list[DataFrame]:
    """Build the ``state_award`` and ``central_award`` mappings from awards that already have hierarchy columns."""
    return [
        awards.where(is_in_state()).select("internal_id", "state", "unit"),
        awards.where(is_central()).select("internal_id", "sub_unit"),
    ]


def by_state(state_awards: DataFrame) -> DataFrame:
    """Aggregate awards, disclosure, value, competition, units and vendors per state."""
    return state_awards.groupBy("state").agg(*_parent_aggregates("unit"))


def by_state_unit(state_awards: DataFrame) -> DataFrame:
    """Aggregate awards, value, competition and vendors per procuring unit of each state."""
    return (
        state_awards.where(isnotnull("unit"))
        .groupBy("state", "unit")
        .agg(*_unit_aggregates())
    )


def by_central_org(awards_with_sub_unit: DataFrame, orgs: DataFrame) -> DataFrame:
    """Aggregate awards, disclosure, value, competition, sub-units and vendors per central-portal organisation."""
    totals = (
        awards_with_sub_unit.where(is_central())
        .groupBy("org_id")
        .agg(*_parent_aggregates("sub_unit"))
    )
    return orgs.select(
        "org_id", col("org_name_raw").alias("org_name"), "org_type"
    ).join(totals, "org_id")


def by_central_unit(awards_with_sub_unit: DataFrame, orgs: DataFrame) -> DataFrame:
    """Aggregate awards, value, competition and vendors per sub-unit, without rolling children up into parents."""
    totals = (
        awards_with_sub_unit.where(isnotnull("sub_unit"))
        .groupBy("org_id", "sub_unit")
        .agg(*_unit_aggregates())
    )
    return orgs.select("org_id", col("org_name_raw").alias("org_name")).join(
        totals, "org_id"
    )


def union_unit_summaries(state_units: DataFrame, central_units: DataFrame) -> DataFrame:
    """Union both unit summaries, keyed by ``portal``, ``parent`` (a state or an ``org_id``) and ``unit``."""
    return union_with_labels(
        "portal",
        {
            "state": state_units.withColumnRenamed("state", "parent"),
            "central": central_units.withColumnsRenamed(
                {"org_id": "parent", "sub_unit": "unit"}
            ).drop("org_name"),
        },
    )


def by_unit(deduped_awards: DataFrame) -> DataFrame:
    """Compute the same result as ``union_unit_summaries`` in a single pass over deduplicated staged awards."""
    parent = when(is_in_state(), col("state")).otherwise(col("org_id"))
    unit = when(is_in_state(), col("unit")).otherwise(col("sub_unit"))
    return (
        with_state(with_sub_unit(deduped_awards))
        .withColumn("unit", with_pushdown_barrier(unit))
        .where(isnotnull("unit"))
        .withColumn("parent", with_pushdown_barrier(parent))
        .groupBy(col("portal_type").alias("portal"), "parent", "unit")
        .agg(*_unit_aggregates())
    )


def _parent_aggregates(unit_column: str) -> list[Column]:
    return [
        count("*").alias("awards"),
        percentage(measures.disclosed_count(), count("*")).alias("value_disclosed_pct"),
        measures.disclosed_value().alias("total_value"),
        measures.single_bid_count().alias("n_single_bid"),
        measures.single_bid_pct().alias("single_bid_pct"),
        count_distinct(unit_column).alias("n_units"),
        count_distinct("vendor_id").alias("n_vendors"),
    ]


def _unit_aggregates() -> list[Column]:
    return [
        count("*").alias("awards"),
        measures.disclosed_value().alias("total_value"),
        measures.single_bid_pct().alias("single_bid_pct"),
        count_distinct("vendor_id").alias("n_vendors"),
    ]
