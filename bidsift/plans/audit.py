"""Data quality checks for raw tables before a build and for published tables after it."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
)

from bidsift.functions.values import ANOMALY_TIERS, JUNK_TIERS, TIER_TRUTH_TABLE
from bidsift.operators import facts, quality
from bidsift.operators.tallies import union_with_labels
from bidsift.plans.build import Stage, building
from bidsift.session import scratch_dir, run_concurrently
from bidsift.sources.release import Release
from bidsift.sources.schemas import SCRAPED_TABLES, SourceError
from bidsift.sources.snapshot import Snapshot
from bidsift.sources.storage import write_table

log = logging.getLogger(__name__)

MIN_TIERS_PRESENT = 5
AUDITED_TABLES = Stage(
    "audited",
    [("sum_value_quality", "sum_value_anomaly")],
    needs=("fact_award", "fact_tender", "flag_award"),
)

Check = Callable[[Release], DataFrame]


def validate_sources(
    spark: SparkSession, source_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Report raw rows with no matching listing or detail page, or with unparseable values, one row per problem.

    Each table's invalid rows and their problems are copied to ``quarantine_dir``, along with a ``problem_counts``
    table. The sources are not modified, and builds still use every row.
    """
    awards, award_pages, notices, notice_pages = Snapshot(spark, source_dir).read_feed(
        SCRAPED_TABLES
    )
    quarantine_dir = quarantine_dir or scratch_dir(spark, "quarantine")
    invalid = {
        "award_listings": quality.find_invalid_listings(
            awards, award_pages, "org_name"
        ),
        "award_details": quality.find_invalid_award_pages(award_pages, awards),
        "notice_listings": quality.find_invalid_listings(
            notices, notice_pages, "organisation_name"
        ),
        "notice_details": quality.find_invalid_notice_pages(notice_pages, notices),
    }

    def quarantine(table: str) -> DataFrame:
        quarantined = write_table(
            invalid[table], f"{quarantine_dir}/faulty_{table}.parquet"
        )
        return quarantined.select("internal_id", explode("problems").alias("problem"))

    findings = union_with_labels(
        "source_table", dict(zip(invalid, run_concurrently(spark, quarantine, invalid)))
    )
    counts = findings.groupBy("source_table", "problem").agg(count("*").alias("n_rows"))
    write_table(counts, f"{quarantine_dir}/problem_counts.parquet")
    return findings


def release_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate a snapshot by building the audited tables in a scratch release and auditing them."""
    with building(spark, source_dir) as builder:
        builder.run(AUDITED_TABLES)
    return audit_release(spark, builder.release.folder.uri)


def audit_release(
    spark: SparkSession, release_dir: str, *, known_junk: Sequence[str] = ()
) -> DataFrame:
    """Run every check against the published files and report each as PASS or FAIL. Nothing is written.

    A missing or unreadable table fails only the checks that depend on it. ``known_junk`` adds a check that
    the given portal ids are listed as junk. The tier rule is also tested against its truth table.
    """
    release = Release(spark, release_dir)
    checks: dict[str, Check] = {
        "tiers_present": _check_tiers_present,
        "anomaly_tiers_only": _check_anomaly_tiers_only,
        "junk_listed": _check_junk_listed,
        "junk_excluded": _check_junk_excluded,
        "flags_match_awards": _check_flags_match_awards,
        "score_never_null": _check_score_not_null,
        "tier_rule": _check_tier_rule,
    }
    if known_junk:
        checks["known_junk_listed"] = lambda published: _check_known_junk_listed(
            published, set(known_junk)
        )

    def run_check(name: str) -> dict[str, object]:
        try:
            n_checked, ok = checks[name](release).first()
        except (SourceError, PySparkException, Py4JJavaError) as error:
            log.warning(
                "check %s could not read its tables: %s",
                name,
                str(error).partition("\n\tat ")[0],
            )
            n_checked, ok = 0, False
        return {
            "check_name": name,
            "n_checked": n_checked,
            "ok": ok,
            "result": "PASS" if ok else "FAIL",
        }

    return spark.createDataFrame(
        pa.Table.from_pylist(run_concurrently(spark, run_check, checks))
    )


def _check_all_rows(rows: DataFrame, condition: Column) -> DataFrame:
    return rows.agg(count("*"), count_if(condition) == count("*"))


def _filter_junk_values(rows: DataFrame) -> DataFrame:
    return rows.where(col("value_quality").isin(*JUNK_TIERS))


def _check_tiers_present(release: Release) -> DataFrame:
    return release.read("sum_value_quality").agg(
        count("*"), count_distinct("value_quality") >= MIN_TIERS_PRESENT
    )


def _check_anomaly_tiers_only(release: Release) -> DataFrame:
    return _check_all_rows(
        release.read("sum_value_anomaly"), col("value_quality").isin(*ANOMALY_TIERS)
    )


def _check_junk_listed(release: Release) -> DataFrame:
    anomaly_ids = (
        release.read("sum_value_anomaly")
        .select("internal_id", lit(True).alias("listed"))
        .distinct()
    )
    return _check_all_rows(
        _filter_junk_values(release.read("fact_award")).join(
            anomaly_ids, "internal_id", "left"
        ),
        col("listed"),
    )


def _check_junk_excluded(release: Release) -> DataFrame:
    return _check_all_rows(
        _filter_junk_values(release.read("fact_award")), col("value_is_suspect")
    )


def _check_flags_match_awards(release: Release) -> DataFrame:
    counts = quality.count_unpaired_ids(
        release.read("fact_award"), release.read("flag_award")
    )
    return counts.select("n_awards", col("n_unpaired") == 0)


def _check_score_not_null(release: Release) -> DataFrame:
    return _check_all_rows(release.read("flag_award"), isnotnull("risk_score"))


def _check_known_junk_listed(release: Release, portal_ids: set[str]) -> DataFrame:
    matches = _filter_junk_values(release.read("sum_value_anomaly")).where(
        col("portal_id").isin(*portal_ids)
    )
    return matches.agg(
        lit(len(portal_ids)), count_distinct("portal_id") == len(portal_ids)
    )


def _check_tier_rule(release: Release) -> DataFrame:
    raw_values, expected_tiers = zip(*TIER_TRUTH_TABLE)
    cases = release.spark.createDataFrame(
        pa.table({"contract_value_raw": raw_values, "expected": expected_tiers})
    )
    return _check_all_rows(
        facts.with_value_tiers(cases), col("value_quality").eqNullSafe(col("expected"))
    )
