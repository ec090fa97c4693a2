"""Reports on state portal procurement, by state and by map region."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from bidsift.functions.labels import region_name
from bidsift.functions.numbers import (
    crore,
    exact_crore,
    rupee_label,
    weighted_percentage,
)
from bidsift.operators.ranking import rank_by_measures
from bidsift.operators.tallies import union_by_name
from bidsift.plans.tables import Tables
from bidsift.reports.common import validate_options, filter_by_value
from bidsift.sources.regions import regions_in_geojson

STATE_RANKINGS = ("single_bid_pct", "awards", "total_value", "n_vendors")
MAX_CHART_STATES = 15
# 2**16 buckets give a standard error of 0.4% in at most 64 KB per state.
VENDOR_SKETCH_BITS = 16


def state_ranking(
    spark: SparkSession, data_dir: str, *, rank_by: str | Sequence[str] = STATE_RANKINGS
) -> DataFrame:
    """Rank all states by each measure, marking the top 15 with a non-null value."""
    rankings = validate_options("ranking", rank_by, STATE_RANKINGS)
    in_top = (col("rank_no") <= MAX_CHART_STATES) & isnotnull("ranked_value")
    return rank_by_measures(
        Tables.open(spark, data_dir).sum_state, rankings, "state", limit=None
    ).select(
        "rank_by",
        "rank_no",
        "state",
        "awards",
        "value_disclosed_pct",
        crore("total_value").alias("total_value_cr"),
        "single_bid_pct",
        "n_units",
        "n_vendors",
        in_top.alias("in_top_15"),
    )


def state_profile(
    spark: SparkSession, data_dir: str, *, state: str | None = None
) -> DataFrame:
    """Return a state's summary metrics, with its map region and a formatted total value."""
    states = filter_by_value(Tables.open(spark, data_dir).sum_state, "state", state)
    return states.withColumns(
        {
            "region": region_name("state"),
            "total_value_label": rupee_label(col("total_value")),
        }
    )


def region_rollup(
    spark: SparkSession, data_dir: str, *, boundary_file: str | None = None
) -> DataFrame:
    """Aggregate state metrics by map region for a choropleth.

    Regions come from the GeoJSON ``boundary_file`` if given, otherwise from the release or snapshot. Regions
    without awards are kept with null metrics, and states missing from the map have ``on_map`` false. Vendor
    counts are not additive across states: see ``approx_region_vendors``.
    """
    tables = Tables.open(spark, data_dir)
    regions = (
        regions_in_geojson(spark, boundary_file) if boundary_file else tables.regions
    )
    states = tables.sum_state.where(isnotnull("state")).withColumn(
        "region", region_name("state")
    )
    return (
        union_by_name([states, regions.withColumn("on_map", lit(True))])
        .groupBy("region")
        .agg(
            (count("on_map") > 0).alias("on_map"),
            F.sum("awards").alias("awards"),
            when(
                count("state") > 0,
                zeroifnull(F.sum(exact_crore("total_value")).cast("double")),
            ).alias("total_value_cr"),
            weighted_percentage("single_bid_pct", "awards").alias("single_bid_pct"),
            weighted_percentage("value_disclosed_pct", "awards").alias(
                "value_disclosed_pct"
            ),
        )
    )


def approx_region_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return award counts and approximate distinct vendor counts per state, per region and across all states.

    The awards are read once into a HyperLogLog sketch per state. Merging sketches avoids double-counting
    vendors that operate in several states.
    """
    awards = Tables.open(spark, data_dir).awards_in_states.where(isnotnull("state"))
    states = awards.groupBy("state").agg(
        count("*").alias("awards"),
        hll_sketch_agg("vendor_id", VENDOR_SKETCH_BITS).alias("vendors"),
    )
    areas = states.withColumns(
        {"region": region_name("state"), "all": lit("all")}
    ).unpivot(["awards", "vendors"], ["state", "region", "all"], "area_kind", "area")
    default_total_row = spark.sql(
        "SELECT 'all' AS area_kind, 'all' AS area, 0L AS awards"
    )
    return (
        union_by_name([areas, default_total_row])
        .groupBy("area_kind", "area")
        .agg(
            F.sum("awards").alias("awards"),
            hll_sketch_estimate(hll_union_agg("vendors")).alias("approx_vendors"),
        )
    )
