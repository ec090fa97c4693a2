"""Jobs that build the serving layer from a published release without modifying its source tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    get,
    lit,
    max_by,
    min_by,
    size,
    struct,
)

from bidsift.operators.serving import VALUE_BANDS, value_band
from bidsift.operators.tallies import union_with_labels
from bidsift.plans.build import CORE, DRILLDOWN, MARTS, RISK, SEARCH, Stage, building
from bidsift.plans.tables import Tables
from bidsift.session import run_concurrently
from bidsift.sources.layouts import LAYOUTS, Layout
from bidsift.sources.release import Draft, Release

BUNDLED_SUMMARIES = (
    *MARTS.tables,
    "sum_state",
    "sum_state_unit",
    "sum_central",
    "sum_central_unit",
    "dq_report",
)


def build_drilldown_store(
    spark: SparkSession, release_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write and return awards denormalised with flags, names and units, sharded once by buyer and once by vendor.

    A buyer or vendor drill-down then reads a single shard with no joins. Overwrites the release's own store unless
    ``store_dir`` is given. The explorer, buyer, vendor and state award lists can run on that directory alone.
    """
    if store_dir is None:
        return _publish_stage(spark, DRILLDOWN, release_dir).read("awards_by_org")
    with _open_export_draft(spark, release_dir, store_dir, DRILLDOWN.needs) as (
        tables,
        store,
    ):
        store.write("awards_by_org", tables.derive("awards_by_org"))
        store.write("awards_by_vendor", store.read("awards_by_org"))
    return store.read("awards_by_org")


def build_risk_index(spark: SparkSession, release_dir: str) -> DataFrame:
    """Write awards in tiers by risk score and value band, each sorted by year, and return a summary per tier.

    The red-flag explorer then scans tiers from highest to lowest and stops at its row limit. Later builds and
    incremental updates maintain the index.
    """
    band_lower_bound = (
        get(lit([0, *VALUE_BANDS]), value_band()).cast("long").alias("least_value")
    )
    return (
        _publish_stage(spark, RISK, release_dir)
        .read("awards_by_risk")
        .groupBy("risk_score", band_lower_bound)
        .agg(
            count("*").alias("n_awards"),
            F.min("award_year").alias("first_year"),
            F.max("award_year").alias("last_year"),
        )
    )


def build_search_index(spark: SparkSession, release_dir: str) -> DataFrame:
    """Build an inverted index of awards and notices, and return the record count and id range per feed and word.

    Keyword searches on the release then read only the shards containing matching words and records. Later builds and
    incremental updates maintain the index.
    """
    ids = col("internal_ids")
    return (
        _publish_stage(spark, SEARCH, release_dir)
        .read("word_index")
        .groupBy("feed", "word")
        .agg(
            F.sum(size(ids)).alias("n_records"),
            F.min(array_min(ids)).alias("first_id"),
            F.max(array_max(ids)).alias("last_id"),
        )
    )


def publish_summary_bundle(
    spark: SparkSession, release_dir: str, bundle_dir: str
) -> DataFrame:
    """Export the summary tables, data quality report and map region names as a small standalone bundle.

    The bundle supports the rankings and the map without fact tables or company register data. Returns each table's
    row count and, for ranked tables, the leading sort column's value in the first and last stored rows.
    """
    names = (*BUNDLED_SUMMARIES, "regions")
    with _open_export_draft(spark, release_dir, bundle_dir, BUNDLED_SUMMARIES) as (
        tables,
        bundle,
    ):
        run_concurrently(
            spark, lambda name: bundle.write(name, getattr(tables, name)), names
        )
    return union_with_labels(
        "table_name",
        {name: _summarize_value_range(name, bundle.read(name)) for name in names},
    )


def _publish_stage(spark: SparkSession, stage: Stage, release_dir: str) -> Release:
    with building(spark, release_dir, release_dir) as build:
        build.release.require(*stage.needs)
        build.run(stage)
    return build.release


@contextmanager
def _open_export_draft(
    spark: SparkSession, release_dir: str, target_dir: str, needed: Sequence[str]
) -> Iterator[tuple[Tables, Draft]]:
    """Check that the release has the required tables, then yield its tables and an empty draft in ``target_dir``."""
    tables = Tables.open(spark, release_dir)
    target = Release(spark, target_dir)
    tables.release.require(*needed)
    if any(map(target.has, CORE.tables)):
        raise FileExistsError(
            f"{target_dir} holds a release; copies need a folder of their own"
        )
    with target.next_version() as draft:
        draft.clear()
        draft.manifest.n_shards = tables.release.manifest.n_shards
        draft.manifest.brief_report = tables.release.manifest.brief_report
        yield tables, draft


def _summarize_value_range(name: str, stored_df: DataFrame) -> DataFrame:
    layout = LAYOUTS.get(name, Layout())
    sort_column = col(layout.order[0].removeprefix("-")) if layout.ranked else lit(None)
    values_df = stored_df.select(
        sort_column.cast("string").alias("value"),
        "_metadata.file_name",
        "_metadata.row_index",
    )
    row_position = struct("file_name", "row_index")
    return values_df.agg(
        count("*").alias("n_rows"),
        min_by("value", row_position).alias("first_value"),
        max_by("value", row_position).alias("last_value"),
    )
