"""Jobs that publish a release, in full or stage by stage.

Every job reads the raw snapshot in ``source_dir``, writes to ``release_dir`` and returns a short report
computed from the written files. Without a ``release_dir`` it writes the release to a scratch directory.
Each job publishes one new release version. Readers see the previous version until the new one is complete, and an
interrupted job can safely be rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, zeroifnull

from bidsift.functions.text import look_up
from bidsift.operators import corrections, crosswalk, facts, quality
from bidsift.operators.tallies import union_with_labels, row_counts
from bidsift.plans.tables import AWARD_MAP_TABLES, MODEL_TABLES, STAGING_TABLES, Tables
from bidsift.session import materialize, scratch_dir, run_concurrently
from bidsift.sources.layouts import SHARDS_SETTING, choose_shard_count
from bidsift.sources.release import Draft, Release
from bidsift.sources.schemas import AWARD_TABLES, SCRAPED_TABLES
from bidsift.sources.snapshot import Snapshot

log = logging.getLogger(__name__)

# Summary mart -> column summed as a control total to reconcile the mart with the fact tables.
CONTROL_COLUMNS = {
    "sum_year": "n_awards",
    "sum_month": "n_awards",
    "sum_vendor": "n_awards",
    "sum_org": "n_awards",
    "sum_flag": "n",
    "sum_risk": "n_awards",
    "sum_overview": "total_awards",
    "sum_value_quality": "n",
    "sum_value_anomaly": "seq_signature",
}


@dataclass(frozen=True)
class Stage:
    """A group of tables published together, built from upstream published tables (``needs``) and raw ``sources``.

    Tables within a step are independent and are written concurrently.
    """

    name: str
    steps: Sequence[Sequence[str]]
    needs: Sequence[str] = ()
    sources: Sequence[str] = ()

    @property
    def tables(self) -> list[str]:
        return [table for step in self.steps for table in step]


CORE = Stage("core", [MODEL_TABLES[:-1], ("flag_award",)], sources=SCRAPED_TABLES)
BRIEF_QUALITY = Stage("brief", [("dq_report",)], MODEL_TABLES)
MARTS = Stage("marts", [tuple(CONTROL_COLUMNS)], MODEL_TABLES)
QUALITY = Stage("quality", [("dq_report",)], MODEL_TABLES)
STATE = Stage(
    "state",
    [("state_award", "regions"), ("sum_state", "sum_state_unit")],
    ("fact_award",),
    AWARD_TABLES,
)
CENTRAL = Stage(
    "central",
    [("central_award",), ("sum_central", "sum_central_unit")],
    ("fact_award", "dim_org"),
    ("award_listings",),
)
REGISTER = Stage(
    "register", [("vendor_company",)], ("dim_vendor",), ("company_register",)
)
# The drill-down store and the tallies skip the first step, in which the two award mapping tables are written.
DRILLDOWN = Stage(
    "drilldown",
    [(), ("awards_by_org",), ("awards_by_vendor",)],
    (*MODEL_TABLES, *AWARD_MAP_TABLES),
)
INCREMENTAL_STATE = Stage(
    "upkeep",
    [(), (), ("notice_terms", "award_tallies")],
    ("fact_award", "fact_tender", *AWARD_MAP_TABLES),
)
SEARCH = Stage(
    "search",
    [("word_index", "award_ranks", "notice_ranks"), ("word_grams",)],
    ("fact_award", "fact_tender"),
)
RISK = Stage("risk", [("awards_by_risk",)], ("fact_award", "flag_award", "dim_org"))
DATA_STAGES = (CORE, MARTS, QUALITY, STATE, CENTRAL, REGISTER)
# Downstream tables that are built from raw sources, and so are not refreshed when the model changes.
SOURCE_DEPENDENT_TABLES = (*AWARD_MAP_TABLES, "regions", "vendor_company")


@contextmanager
def building(
    spark: SparkSession,
    source_dir: str | Snapshot,
    release_dir: str | None = None,
    register_csv: str | None = None,
) -> Iterator[ReleaseBuilder]:
    """Yield a builder whose tables are committed as the next release version if the block exits without an error.

    If ``source_dir`` is a ``Snapshot``, it is used as is, with its own company register.
    """
    snapshot = (
        source_dir
        if isinstance(source_dir, Snapshot)
        else Snapshot(spark, source_dir, register_csv)
    )
    with Release(
        spark, release_dir or scratch_dir(spark, "release")
    ).next_version() as draft:
        yield ReleaseBuilder(snapshot, draft)


@dataclass(frozen=True)
class ReleaseBuilder:
    """Writes tables from one snapshot into one draft. Staging tables are read only if this build wrote them."""

    snapshot: Snapshot
    release: Draft
    has_staged: bool = False

    @property
    def tables(self) -> Tables:
        """The tables for the current state of the draft."""
        return Tables(self.snapshot, self.release, use_staging=self.has_staged)

    def published_stages(self) -> list[Stage]:
        """Return the stages downstream of the core that have tables in the release."""
        quality_stage = BRIEF_QUALITY if self.release.manifest.brief_report else QUALITY
        downstream_stages = [
            MARTS,
            quality_stage,
            STATE,
            CENTRAL,
            REGISTER,
            DRILLDOWN,
            INCREMENTAL_STATE,
            SEARCH,
            RISK,
        ]
        return [
            stage
            for stage in downstream_stages
            if any(map(self.release.has, stage.tables))
        ]

    def check_sources(self, stages: Sequence[Stage]) -> None:
        """Fail fast on a missing raw table or column, before anything is written."""
        run_concurrently(
            self.release.spark,
            self.snapshot.read,
            [table for stage in stages for table in stage.sources],
        )

    def staged(self, table: str) -> DataFrame:
        """Derive a staging table, partitioned to match the draft's shards so it can be written without a reshuffle."""
        return Tables(
            self.snapshot.in_buckets(self.release.manifest.n_shards), self.release
        ).derive(table)

    def publish(self, names: Sequence[str]) -> None:
        """Derive and write tables concurrently. The tables must not depend on each other."""
        tables = self.tables
        manifest = self.release.manifest
        if names and not manifest.tables:
            manifest.n_shards = self.fitting_shards()

        def write(name: str) -> None:
            is_brief = manifest.brief_report and name == "dq_report"
            derive = self.staged if name in STAGING_TABLES else tables.derive
            self.release.write(
                name, quality.build_report(tables.model) if is_brief else derive(name)
            )
            log.info("wrote %s", name)

        run_concurrently(self.release.spark, write, names)

    def fitting_shards(self) -> int:
        """Return the shard count from the session config or, if unset, one sized for the snapshot's larger feed."""
        if configured := self.release.spark.conf.get(SHARDS_SETTING, None):
            return int(configured)
        feeds = filter(self.snapshot.has, ("award_listings", "notice_listings"))
        counts = run_concurrently(
            self.release.spark, lambda table: self.snapshot.read(table).count(), feeds
        )
        return choose_shard_count(max(counts, default=0))

    def publish_stages(self, stages: Sequence[Stage], skip: Sequence[str] = ()) -> None:
        """Publish the first steps of all stages concurrently, then their second steps, and so on."""
        if BRIEF_QUALITY in stages or QUALITY in stages:
            self.release.manifest.brief_report = BRIEF_QUALITY in stages
        for steps in zip_longest(*(stage.steps for stage in stages), fillvalue=()):
            self.publish(
                [table for step in steps for table in step if table not in skip]
            )

    def run(self, stage: Stage) -> None:
        """Build any missing model tables that a downstream stage needs, publish it, then refresh its dependents."""
        missing_tables = [
            table
            for table in CORE.tables
            if table in stage.needs and not self.release.has(table)
        ]
        self.check_sources([stage, CORE] if missing_tables else [stage])
        self.publish_stages(
            [CORE], skip=[table for table in CORE.tables if table not in missing_tables]
        )
        self.publish_stages([stage])
        self.follow(stage.tables)

    def follow(self, updated_tables: Iterable[str]) -> None:
        """Refresh the published stages that depend on any of ``updated_tables``, so they do not go stale."""
        stale_stages = [
            stage
            for stage in self.published_stages()
            if set(stage.needs) & set(updated_tables)
        ]
        self.publish_stages(stale_stages, skip=SOURCE_DEPENDENT_TABLES)

    def rebuild(self, downstream_stages: Sequence[Stage] = ()) -> None:
        """Write both staging tables, so each blob is parsed once, then publish the core and the downstream stages.

        Only accepted correction requests are carried over from the previous version.
        """
        self.check_sources([CORE, *downstream_stages])
        self.release.clear()
        self.publish(STAGING_TABLES)
        if self.release.base.has("correction_log"):
            self.carry_requests_forward()
        staged_builder = replace(self, has_staged=True)
        staged_builder.publish_stages([CORE])
        staged_builder.publish_stages(downstream_stages)

    def carry_requests_forward(self) -> None:
        """Remap the previous version's correction requests to the surviving records in the draft's staged awards."""
        previous = self.release.base
        staged_awards = self.release.read("stg_award")
        previous_awards = (
            previous.read("stg_award") if previous.has("stg_award") else None
        )
        entries = materialize(
            corrections.remap_log_ids(
                previous.read("correction_log"), previous_awards, staged_awards
            ),
            "requests",
        )
        referenced = staged_awards.select("internal_id", "contract_value_raw").join(
            entries, "internal_id", "left_semi"
        )
        awards = facts.with_value_tiers(referenced)
        self.release.write(
            "correction_log",
            corrections.with_outcomes(entries, materialize(awards, "named-awards")),
        )
        self.release.write(
            "award_note",
            corrections.get_latest_amendments(self.release.read("correction_log")),
        )
        if n_unmatched := entries.where(isnull("internal_id")).count():
            log.warning(
                "%s accepted requests name awards that the snapshot lacks; they stay in the log",
                n_unmatched,
            )

    def row_counts(self, labels: dict[str, str]) -> DataFrame:
        """Return the label (``metric``) and published row count (``v``) of each table in ``labels``."""
        return row_counts(
            {label: self.release.read(table) for table, label in labels.items()}
        )


def build_release(
    spark: SparkSession,
    source_dir: str,
    release_dir: str | None = None,
    *,
    register_csv: str | None = None,
) -> DataFrame:
    """Publish the full dataset and return each table's stage and row count.

    The company crosswalk is built from ``register_csv`` or the snapshot's register, and skipped without one. The
    map's region names, the drill-down store, the incremental state and any indexes are written but not reported.
    """
    with building(spark, source_dir, release_dir, register_csv) as builder:
        stages = [
            stage
            for stage in DATA_STAGES
            if stage is not REGISTER or builder.snapshot.has("company_register")
        ]
        index_stages = [
            stage for stage in builder.published_stages() if stage in (SEARCH, RISK)
        ]
        builder.rebuild([*stages[1:], DRILLDOWN, INCREMENTAL_STATE, *index_stages])
    stage_by_table = {
        table: stage.name
        for stage in stages
        for table in stage.tables
        if table != "regions"
    }
    return builder.row_counts({table: table for table in stage_by_table}).select(
        col("metric").alias("table_name"),
        look_up("metric", stage_by_table).alias("stage"),
        col("v").alias("n_rows"),
    )


def build_core_model(
    spark: SparkSession, source_dir: str | Snapshot, release_dir: str | None = None
) -> DataFrame:
    """Publish both dimensions, both fact tables, the flags and a brief ``dq_report``, and return the report."""
    with building(spark, source_dir, release_dir) as builder:
        builder.rebuild([BRIEF_QUALITY])
    return builder.release.read("dq_report")


def build_summary_marts(
    spark: SparkSession, source_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Publish the nine summary marts from the published model, and return their row counts and control totals."""
    with building(spark, source_dir, release_dir) as builder:
        builder.run(MARTS)

    def compute_totals(mart: str, column: str) -> DataFrame:
        total = zeroifnull(F.sum(col(column).cast("bigint")))
        return builder.release.read(mart).agg(
            count("*").alias("n_rows"), total.alias("control_total")
        )

    return union_with_labels(
        "mart",
        {
            mart: compute_totals(mart, column)
            for mart, column in CONTROL_COLUMNS.items()
        },
    )


def dq_report(
    spark: SparkSession, source_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Publish and return the full data quality report, replacing the brief one from the core build."""
    with building(spark, source_dir, release_dir) as builder:
        builder.run(QUALITY)
    return builder.release.read("dq_report")


def build_state_hierarchy(
    spark: SparkSession, source_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Publish the mapping from awards to states and units with its two summaries, and return their row counts."""
    with building(spark, source_dir, release_dir) as builder:
        builder.run(STATE)
    return builder.row_counts(
        {
            "sum_state": "states",
            "state_award": "state_award rows",
            "sum_state_unit": "state+unit rows",
        }
    )


def build_central_hierarchy(
    spark: SparkSession, source_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Publish the mapping from awards to central sub-units with its two summaries, and return their row counts."""
    with building(spark, source_dir, release_dir) as builder:
        builder.run(CENTRAL)
    return builder.row_counts(
        {
            "sum_central": "central orgs",
            "central_award": "central_award rows",
            "sum_central_unit": "org+subunit rows",
        }
    )


def build_company_crosswalk(
    spark: SparkSession,
    source_dir: str,
    release_dir: str | None = None,
    *,
    register_csv: str | None = None,
) -> DataFrame:
    """Publish the crosswalk from vendors to registered companies, and return its vendor match coverage."""
    with building(spark, source_dir, release_dir, register_csv) as builder:
        builder.run(REGISTER)
    return crosswalk.compute_match_coverage(
        builder.release.read("dim_vendor"), builder.release.read("vendor_company")
    )
