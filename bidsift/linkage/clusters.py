"""Cluster vendors that are linked, directly or transitively, by a shared address or a name typo.

Vendors that share a key are each linked to the smallest vendor ID in the group. This yields the same
connected components as linking all pairs, with only one edge per vendor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    lower,
    md5,
    min_by,
    negative,
    sequence,
    shiftright,
    struct,
    substr,
    unhex,
    when,
)

from bidsift.linkage.components import with_component
from bidsift.operators import dimensions
from bidsift.operators.skew import salted_join
from bidsift.plans.tables import Tables, VendorTables
from bidsift.session import materialize, materialize_all, spread

# Anything shorter is a placeholder such as "NA" or "-".
MIN_ADDRESS_LENGTH = 5
# Shorter names produce too many false matches at edit distance 1.
MIN_NAME_LENGTH = 10


def normalize_address(address: str) -> Column:
    """Lowercase the given address column. Return null for placeholders."""
    return when(length(address) >= MIN_ADDRESS_LENGTH, lower(address))


def vendor_address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vendors that have ever shared an address, using the smallest vendor ID as the cluster ID."""
    tables = VendorTables.open(spark, data_dir)
    addresses = dimensions.get_winner_variants(tables.stg_award).select(
        md5("name_norm").alias("vendor_id"),
        normalize_address("winner_addr_raw").alias("address"),
    )
    vendors, addresses = materialize_all(
        {"vendors": _vendors(tables), "addresses": addresses.dropna().distinct()}
    )
    anchors = addresses.groupBy("address").agg(
        F.min("vendor_id").alias("anchor"), count("*").alias("n_rows")
    )
    edges = salted_join(
        addresses, anchors.where(col("n_rows") > 1), "address", row_id="vendor_id"
    )
    return _build_clusters(
        vendors, edges.select("vendor_id", "anchor"), cluster_id=F.min("vendor_id")
    )


def vendor_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vendors whose names are one edit apart, using the vendor with the most awards as the cluster ID.

    Shows how much typos fragment a single winner's awards across vendor IDs.
    """
    vendors = materialize(_vendors(Tables.open(spark, data_dir)), "vendors")
    edges = one_edit_links(
        spread(vendors, "vendor_id").where(length("name_norm") >= MIN_NAME_LENGTH)
    )
    return _build_clusters(
        vendors,
        edges,
        cluster_id=min_by("vendor_id", struct(negative("n_awards"), "vendor_id")),
    )


def one_edit_links(vendors: DataFrame) -> DataFrame:
    """Build edges that connect exactly the vendors whose ``name_norm`` values are linked by a chain of single edits.

    Each name is expanded into all patterns formed by substituting or inserting one wildcard.
    Two names are one edit apart if and only if they share a pattern. Keys use a 37-character alphabet,
    so at most 38 names share a pattern, regardless of the number of vendors.
    """
    name, slot = col("name_norm"), col("slot")
    prefix_length = shiftright(slot, 1)
    n_replaced = slot % 2
    pattern = concat(
        left(name, prefix_length),
        lit("?"),
        substr(name, prefix_length + n_replaced + 1),
    )
    patterns = vendors.withColumn(
        "slot", explode(sequence(lit(0), 2 * length(name)))
    ).select("vendor_id", unhex(md5(pattern)).alias("pattern"))
    return patterns.select(
        "vendor_id",
        F.min("vendor_id").over(Window.partitionBy("pattern")).alias("anchor"),
    )


def _vendors(tables: Tables) -> DataFrame:
    """Return ``vendor_id``, ``name_norm`` and ``n_awards`` for every vendor. Deduplication drops no name variant."""
    name_counts = tables.fact_award.groupBy("winner_name_raw").count()
    return (
        dimensions.with_vendor_key(name_counts)
        .groupBy("name_norm")
        .agg(F.sum("count").alias("n_awards"))
        .withColumn("vendor_id", md5("name_norm"))
    )


def _build_clusters(
    vendors: DataFrame, edges: DataFrame, cluster_id: Column
) -> DataFrame:
    members = with_component(vendors, "vendor_id", edges)
    clusters = members.groupBy("component").agg(
        cluster_id.alias("cluster_id"),
        count("*").alias("cluster_size"),
        F.sum("n_awards").alias("cluster_awards"),
    )
    return salted_join(members, clusters, "component", row_id="vendor_id").select(
        "vendor_id", "cluster_id", "cluster_size", "cluster_awards"
    )
