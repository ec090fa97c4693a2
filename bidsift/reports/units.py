"""Reports on procuring units within states and central bodies, and their largest awards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from bidsift.functions import keys
from bidsift.functions.numbers import crore
from bidsift.functions.text import clean_text
from bidsift.operators.hierarchy import is_central
from bidsift.operators.ranking import top_n, top_n_per_group
from bidsift.operators.skew import salted_join
from bidsift.plans.tables import Tables
from bidsift.reports.common import (
    with_display_columns,
    largest_first,
    matching,
    filter_by_value,
)
from bidsift.session import materialize

# Output columns for award lists, and the fact columns they derive from, which are passed through when present.
DISPLAY_COLUMNS = (
    "award_year",
    "title",
    "winner",
    "value_cr",
    "bids",
    "risk_score",
    "portal_id",
)
PASSTHROUGH_FACT_COLUMNS = (
    "internal_id",
    "tender_id",
    "award_year",
    "title",
    "winner_name_raw",
    "contract_value_inr",
    "value_is_suspect",
    "bids_received",
    "portal_id",
    "risk_score",
)


def top_procuring_units(
    spark: SparkSession,
    data_dir: str,
    *,
    parent: str | None = None,
    keyword: str | None = None,
    limit: int = 500,
) -> DataFrame:
    """Return the top units by award count for each ``parent`` (a state name or a central body's ``org_id``)."""
    units = matching(
        filter_by_value(Tables.open(spark, data_dir).unit_totals, "parent", parent),
        "unit",
        keyword,
    )
    return top_n_per_group(
        units, ["portal", "parent"], [desc("awards"), "unit"], limit
    ).select(
        "portal",
        "parent",
        "rank_no",
        "unit",
        "awards",
        crore("total_value").alias("value_cr"),
        "single_bid_pct",
        "n_vendors",
    )


def state_top_awards(
    spark: SparkSession, data_dir: str, *, state: str | None = None, limit: int = 300
) -> DataFrame:
    """Return the largest awards of a state and of each of its procuring units. Ranks beyond ``limit`` are null."""
    tables = Tables.open(spark, data_dir)
    org_id = None if state is None else _get_state_org_id(spark, state)
    awards = (
        tables.awards_of("org_id", org_id)
        if tables.is_served
        else tables.awards_in_states
    )
    if org_id is not None:
        awards = awards.where(col("org_id") == org_id)
    top_awards = _top_awards_by_parent_and_unit(
        filter_by_value(awards, "state", state), "state", "unit", limit
    )
    return with_display_columns(tables.with_flags(top_awards, org_id)).select(
        "internal_id",
        "state",
        "unit",
        col("rank_in_parent").alias("rank_in_state"),
        "rank_in_unit",
        *DISPLAY_COLUMNS,
    )


def central_top_awards(
    spark: SparkSession, data_dir: str, *, org_id: str | None = None, limit: int = 300
) -> DataFrame:
    """Return the largest awards of a central body, across all portals, and of each of its sub-units."""
    tables = Tables.open(spark, data_dir)
    # Group central awards without a sub-unit as one office, so every central body has a top award in some office.
    office = when(is_central(), coalesce("sub_unit", lit("")))
    awards = (
        tables.awards_of("org_id", org_id)
        if tables.is_served
        else tables.awards_with_sub_unit
    )
    awards = filter_by_value(awards, "org_id", org_id).withColumn("office", office)
    top_awards = _top_awards_by_parent_and_unit(awards, "org_id", "office", limit)
    if org_id is not None and tables.is_served:
        top_awards = top_awards.where(awards.where(is_central()).exists())
    else:
        top_awards = materialize(top_awards, "largest-awards")
        central_bodies = (
            top_awards.where(isnotnull("office")).select("org_id").distinct()
        )
        top_awards = salted_join(
            top_awards, central_bodies, "org_id", row_id="internal_id"
        )

    in_sub_unit = col("office") != ""
    ranked = top_awards.where(in_sub_unit | isnotnull("rank_in_parent")).withColumns(
        {
            "sub_unit": when(in_sub_unit, col("office")),
            "rank_in_unit": when(in_sub_unit, col("rank_in_unit")),
        }
    )
    return with_display_columns(tables.with_flags(ranked, org_id)).select(
        "internal_id",
        "org_id",
        "sub_unit",
        col("rank_in_parent").alias("rank_in_org"),
        "rank_in_unit",
        *DISPLAY_COLUMNS,
    )


def largest_awards(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str | None = None,
    org_id: str | None = None,
    unit: str | None = None,
    limit: int = 300,
) -> DataFrame:
    """Return the largest awards overall, for a state or organisation, or for one ``unit`` within it.

    No other unit is ranked, so on a drill-down store this takes one pass over one shard, without a shuffle.
    Raises ``ValueError`` if ``unit`` is given without ``state`` or ``org_id``.
    """
    if unit is not None and state is None and org_id is None:
        raise ValueError("a unit needs its state or its organisation")
    tables = Tables.open(spark, data_dir)
    buyer_id = org_id if state is None else _get_state_org_id(spark, state)
    if tables.is_served or (state is None and unit is None):
        awards = tables.awards_of("org_id", buyer_id)
    else:
        awards = (
            tables.awards_with_sub_unit if state is None else tables.awards_in_states
        )
    for column, value in {
        "state": state,
        "org_id": org_id,
        "sub_unit" if state is None else "unit": unit,
    }.items():
        if value is not None:
            awards = awards.where(col(column) == value)
    top_awards = tables.with_flags(top_n(awards, largest_first(), limit), buyer_id)
    return with_display_columns(top_awards).select(
        "rank_no", "internal_id", *DISPLAY_COLUMNS
    )


def _get_state_org_id(spark: SparkSession, state: str) -> str:
    """Return a state's ``org_id``. A state is the buyer of its awards, and published awards are stored by buyer."""
    return spark.range(1).select(keys.org_id(clean_text(lit(state)))).first()[0]


def _top_awards_by_parent_and_unit(
    awards: DataFrame, parent: str, unit: str, limit: int
) -> DataFrame:
    """Rank each award within its parent and its unit in one pass, by exploding it into one row per ranking group."""
    parent_group = lit(None).cast("string")
    ranking_groups = explode(array_distinct(array(parent_group, unit))).alias("contest")
    passthrough_columns = [
        column for column in PASSTHROUGH_FACT_COLUMNS if column in awards.columns
    ]
    exploded = awards.select(parent, unit, *passthrough_columns, ranking_groups)
    top_awards = top_n_per_group(exploded, [parent, "contest"], largest_first(), limit)
    return top_awards.groupBy(parent, unit, *passthrough_columns).agg(
        F.min(when(isnull("contest"), col("rank_no"))).alias("rank_in_parent"),
        F.min(when(isnotnull("contest"), col("rank_no"))).alias("rank_in_unit"),
    )
