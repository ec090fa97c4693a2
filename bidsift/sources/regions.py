"""Extract region names from map boundary features. A missing map gives an empty result rather than an error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json

from bidsift.sources.snapshot import Snapshot
from bidsift.sources.storage import Location

FEATURE_TYPE = "struct<properties: struct<ST_NM: string>>"


def _extract_region_names(features_df: DataFrame, feature_col: Column) -> DataFrame:
    return (
        features_df.select(feature_col["properties"]["ST_NM"].alias("region"))
        .dropna()
        .distinct()
    )


def _empty_regions(spark: SparkSession) -> DataFrame:
    return spark.range(0).select(col("id").cast("string").alias("region"))


def regions_in_snapshot(snapshot: Snapshot) -> DataFrame:
    """Return the distinct ``region`` names in a snapshot's ``map_regions`` table."""
    if not snapshot.has("map_regions"):
        return _empty_regions(snapshot.spark)
    return _extract_region_names(
        snapshot.read("map_regions"), from_json("feature_json", FEATURE_TYPE)
    )


def regions_in_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Return the distinct ``region`` names in a GeoJSON feature collection."""
    if not Location(spark, path).exists():
        return _empty_regions(spark)
    collection = spark.read.json(
        path, f"features array<{FEATURE_TYPE}>", multiLine=True
    )
    return _extract_region_names(
        collection.select(explode("features").alias("feature")), col("feature")
    )
