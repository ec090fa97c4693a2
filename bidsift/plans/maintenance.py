"""Maintenance jobs for a published release.

Each job that replaces tables writes a new version, with the downstream summaries and serving tables updated to match.
"""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from bidsift.operators import facts, quality, remap, staging
from bidsift.operators.tallies import union_with_labels, names, union_by_name
from bidsift.plans.build import building
from bidsift.session import materialize, run_concurrently
from bidsift.sources.layouts import union_bucketed
from bidsift.sources.release import Draft, Release
from bidsift.sources.schemas import AWARD_TABLES

log = logging.getLogger(__name__)

MODEL_KEYS = {
    "dim_org": "org_id",
    "dim_vendor": "vendor_id",
    "fact_award": "internal_id",
    "fact_tender": "internal_id",
    "flag_award": "internal_id",
}
# Tables that contain organisation ids, mapped to their row count column in the remap report.
TABLES_WITH_ORG_IDS = {
    "fact_award": "n_awards",
    "fact_tender": "n_notices",
    "flag_award": "n_flags",
}
PORTAL_ID_COLUMNS = ("ref_no", "portal_id", "portal_id_kind")


class VerificationError(RuntimeError):
    """A rebuilt table failed validation and was not published."""


def refresh_release(
    spark: SparkSession,
    source_dir: str,
    release_dir: str,
    *,
    register_csv: str | None = None,
) -> DataFrame:
    """Rebuild a release in place from a newer snapshot and count the added and removed keys per model table.

    Every published stage is rebuilt, so the result matches an initial build of those stages, with accepted corrections
    reapplied. If a stage's source is missing, such as the register for the crosswalk, the refresh fails before
    anything is written. The new version shares no files with the old one; ``unused_files`` lists the old files.
    """
    with building(spark, source_dir, release_dir, register_csv) as builder:
        builder.rebuild(builder.published_stages())
    return union_with_labels(
        "table_name",
        {table: _count_key_changes(builder.release, table) for table in MODEL_KEYS},
    )


def _count_key_changes(release: Draft, table: str) -> DataFrame:
    """Return one row comparing a table's keys with the previous version's. Co-bucketed keys are not shuffled."""
    key, is_new = MODEL_KEYS[table], col("is_new")
    keys = release.read(table).select(key, lit(True).alias("is_new"))
    if release.base.has(table):
        keys = union_bucketed(
            keys, release.base.read(table).select(key, lit(False).alias("is_new"))
        )
    n_old, n_new = col("n_old"), col("n_new")
    counts = keys.groupBy(key).agg(
        count_if(~is_new).alias("n_old"), count_if(is_new).alias("n_new")
    )
    return counts.agg(
        zeroifnull(F.sum(n_old)).alias("rows_before"),
        zeroifnull(F.sum(n_new)).alias("rows_after"),
        count_if(n_old == 0).alias("n_added"),
        count_if(n_new == 0).alias("n_removed"),
    )


def rebuild_flags(spark: SparkSession, release_dir: str) -> DataFrame:
    """Recompute the flags from the two published fact tables, e.g. after a rule change, and return the flag report.

    Raises ``VerificationError``, keeping the old table, unless every award has exactly one row with a score.
    """
    with building(spark, release_dir, release_dir) as builder:
        release = builder.release
        release.require("fact_award", "fact_tender")
        builder.publish(["flag_award"])
        _require_one_row_per_award(
            release.read("fact_award"),
            release.read("flag_award").dropna(subset="risk_score"),
        )
        builder.follow(["flag_award"])
    return quality.flag_report(release.read("flag_award"))


def remap_orgs(spark: SparkSession, release_dir: str) -> DataFrame:
    """Merge organisations that share a key under the current rules, and remap their ids in ``TABLES_WITH_ORG_IDS``.

    Needs no raw data. Returns the new dimension with the number of old organisations, awards, notices and
    flag rows mapped to each organisation.
    """
    with building(spark, release_dir, release_dir) as builder:
        release = builder.release
        merged = materialize(remap.merge_orgs(release.read("dim_org")), "merged-orgs")
        crosswalk = remap.build_org_crosswalk(release.read("dim_org"))
        tables = {
            table: remap.remap_org_ids(release.read(table), crosswalk)
            for table in TABLES_WITH_ORG_IDS
        }
        tables["dim_org"] = merged.drop("n_old_orgs")
        run_concurrently(spark, lambda name: release.write(name, tables[name]), tables)
        builder.follow(tables)
    log.info(
        "organisations: %s before, %s after",
        *merged.agg(F.sum("n_old_orgs"), count("*")).first(),
    )

    org_refs = union_with_labels(
        "table",
        {table: release.read(table).select("org_id") for table in TABLES_WITH_ORG_IDS},
    )
    count_exprs = (
        count_if(col("table") == table).alias(name)
        for table, name in TABLES_WITH_ORG_IDS.items()
    )
    ref_counts = org_refs.groupBy("org_id").agg(*count_exprs)
    orgs = merged.select(
        "org_id", "name_norm", "org_name_raw", "org_type", "govt_level", "n_old_orgs"
    )
    return orgs.join(ref_counts, "org_id", "left").fillna(
        0, list(TABLES_WITH_ORG_IDS.values())
    )


def backfill_portal_ids(
    spark: SparkSession, source_dir: str, release_dir: str
) -> DataFrame:
    """Backfill the ``PORTAL_ID_COLUMNS`` from the raw tables into an award fact that was published without them.

    Only published awards are backfilled, so dropped duplicates are not reintroduced. Returns the
    total row count and the count for each identifier kind.
    """
    with building(spark, source_dir, release_dir) as builder:
        release = builder.release
        awards = release.read("fact_award").drop(*PORTAL_ID_COLUMNS)
        captures = staging.stage_awards(*builder.snapshot.read_feed(AWARD_TABLES))
        backfilled = facts.with_portal_ids(
            awards.join(captures.select("internal_id", "ref_no"), "internal_id", "left")
        )
        release.write("fact_award", backfilled.select(*facts.AWARD_FACT_COLUMNS))
        _require_one_row_per_award(awards, release.read("fact_award"))
        builder.follow(["fact_award"])

    published = release.read("fact_award")
    counts_by_kind = published.groupBy(col("portal_id_kind").alias("metric")).agg(
        count("*").alias("v")
    )
    return union_by_name(
        [
            published.agg(lit("rows").alias("metric"), count("*").alias("v")),
            counts_by_kind,
        ]
    )


def roll_back(spark: SparkSession, release_dir: str) -> DataFrame:
    """Roll back to the previous version and list its tables."""
    Release(spark, release_dir).roll_back()
    return names(spark, "table_name", Release(spark, release_dir).manifest.tables)


def unused_files(spark: SparkSession, release_dir: str) -> DataFrame:
    """List paths from earlier versions that can be deleted once no report reads them and no rollback is needed."""
    return spark.createDataFrame(
        pa.table({"path": pa.array(Release(spark, release_dir).unused(), pa.string())})
    )


def _require_one_row_per_award(awards: DataFrame, rows: DataFrame) -> None:
    n_unpaired = quality.count_unpaired_ids(awards, rows).first()["n_unpaired"]
    if n_unpaired:
        raise VerificationError(
            f"{n_unpaired} awards lack exactly one sound row in the new table; the old one stays"
        )
