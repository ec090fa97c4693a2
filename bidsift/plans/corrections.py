"""Apply accepted requests to correct, annotate or remove awards to a published release and its later versions.

Two tables are added to the release. ``correction_log`` records every request, its outcome and the award's value before
and after. ``award_note`` marks each remaining award that was corrected or annotated. Every later build into the same
directory reapplies the requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ifnull, isnotnull, isnull, lit

from bidsift.functions import keys
from bidsift.operators import corrections
from bidsift.operators.corrections import ACTIONS, REQUEST_COLUMNS, is_correction
from bidsift.plans.build import building
from bidsift.plans.changes import open_for_changes, replace_awards
from bidsift.session import materialize_compactly
from bidsift.sources.release import Draft, Release

_REMAINING_AWARDS_SQL = """
    SELECT internal_id, action, contract_value_raw, previous_value_inr, contract_value_inr, value_quality, risk_score,
           orgs.n_awards AS org_awards, orgs.total_value AS org_total_value
    FROM {awards} AS awards
    JOIN {flags} USING (internal_id)
    LEFT JOIN {notes} USING (internal_id)
    LEFT JOIN {orgs} AS orgs ON orgs.org_id = awards.org_id
"""


def apply_corrections(
    spark: SparkSession, release_dir: str, requests_path: str
) -> DataFrame:
    """Apply a Parquet table of requests to correct, annotate or remove awards; see ``apply_correction_requests``."""
    return apply_correction_requests(release_dir, spark.read.parquet(requests_path))


def apply_correction_requests(release_dir: str, requests: DataFrame) -> DataFrame:
    """Apply requests and return the remaining awards with their latest action, values, scores and buyer totals.

    A request has an ``internal_id``, an ``action`` and, optionally, a ``note``, a ``request_id`` and a ``requested_at``
    timestamp. A ``correct`` request also needs a ``corrected_text``, from which the award's amount and tier are
    derived; the raw text is preserved. Flags, summaries and serving tables are updated in a single new version, and
    only changed files are written. Requests for unknown or removed awards are logged but not applied.

    A request that matches a logged one in every column is skipped, so the job is safe to rerun. The exception is a
    superseded correction with no request id or timestamp: if it is the award's only correction in the input, it is
    reapplied and restores its value.

    Raises ``ValueError``, leaving the release unchanged, for an incomplete request or multiple new corrections to the
    same award.
    """
    release = open_for_changes(requests.sparkSession, release_dir, "sum_org")
    new_requests = _prepare_new_requests(release, requests)
    if not release.has("correction_log") or not new_requests.isEmpty():
        with release.next_version() as release:
            _apply_requests(release, new_requests)
    tables = {
        "awards": "fact_award",
        "flags": "flag_award",
        "notes": "award_note",
        "orgs": "sum_org",
    }
    return release.spark.sql(
        _REMAINING_AWARDS_SQL,
        **{view: release.read(table) for view, table in tables.items()},
    )


def carry_corrections_forward(
    spark: SparkSession,
    source_dir: str,
    release_dir: str,
    *,
    register_csv: str | None = None,
) -> DataFrame:
    """Refresh a corrected release from a newer snapshot and return the status of each request.

    Each request's ``internal_id`` is remapped to the capture of its award that now survives deduplication. It is null
    if the award is missing from the snapshot; the request stays in the log and is reapplied if the award reappears.
    """
    with building(spark, source_dir, release_dir, register_csv) as builder:
        builder.release.require("correction_log", "sum_org")
        builder.rebuild(builder.published_stages())
    read = builder.release.read
    log = read("correction_log")
    buyers = (
        read("stg_award")
        .join(log, "internal_id", "left_semi")
        .select("internal_id", keys.org_id("org_name_raw"))
    )
    orgs = (
        read("sum_org")
        .select("org_id", "n_awards", "total_value")
        .toDF("org_id", "org_awards", "org_total_value")
    )
    awards = read("fact_award").select(
        "internal_id", "contract_value_inr", "value_quality"
    )
    scored = awards.join(
        read("flag_award").select("internal_id", "risk_score"), "internal_id"
    )
    return (
        log.join(scored.join(log, "internal_id", "left_semi"), "internal_id", "left")
        .join(
            buyers.toDF("internal_id", "org_id").join(orgs, "org_id"),
            "internal_id",
            "left",
        )
        .select(
            "old_internal_id",
            "action",
            "internal_id",
            ifnull(col("internal_id") != col("old_internal_id"), lit(False)).alias(
                "moved"
            ),
            isnotnull("value_quality").alias("is_published"),
            "contract_value_inr",
            "value_quality",
            "risk_score",
            "org_awards",
            "org_total_value",
        )
    )


def _prepare_new_requests(release: Release, requests: DataFrame) -> DataFrame:
    """Drop duplicate and replayed requests, then materialize and validate the rest as the log's next ``batch``."""
    columns = {
        name: col(name) if name in requests.columns else lit(None)
        for name in REQUEST_COLUMNS
    }
    pending = requests.select(
        *(
            columns[name].cast(dtype).alias(name)
            for name, dtype in REQUEST_COLUMNS.items()
        )
    ).distinct()
    pending = pending.withColumn("request_key", F.hex(keys.digest(*REQUEST_COLUMNS)))
    batch = 1
    if release.has("correction_log"):
        log = release.read("correction_log")
        single_correction_ids = (
            pending.where(is_correction())
            .groupBy("internal_id")
            .count()
            .where("count = 1")
        )
        without_metadata = pending.where(
            is_correction() & isnull("request_id") & isnull("requested_at")
        )
        active_corrections = corrections.get_latest_corrections(log)
        superseded = log.where("applied").join(
            active_corrections, "request_key", "left_anti"
        )
        to_reapply = corrections.without_removed(superseded, log).join(
            without_metadata.join(single_correction_ids, "internal_id", "left_semi"),
            ["request_key", "internal_id"],
            "left_semi",
        )
        pending = pending.join(
            log.join(to_reapply, "request_key", "left_anti"), "request_key", "left_anti"
        )
        batch += log.agg(F.max("batch")).first()[0] or 0
    log_columns = {
        "batch": lit(batch),
        "old_internal_id": col("internal_id"),
        "award_key": lit(None).cast("binary"),
    }
    pending = materialize_compactly(pending.withColumns(log_columns), "requests")

    is_missing_text = is_correction() & isnull("corrected_text")
    is_valid = (
        isnotnull("internal_id") & col("action").isin(*ACTIONS) & ~is_missing_text
    )
    if (
        invalid := pending.where(~is_valid.eqNullSafe(True))
        .select(*REQUEST_COLUMNS)
        .first()
    ):
        raise ValueError(
            f"a request needs an id, an action among {ACTIONS}, and a text to correct: {invalid}"
        )
    if (
        conflict := pending.where(is_correction())
        .groupBy("internal_id")
        .count()
        .where(col("count") > 1)
        .first()
    ):
        raise ValueError(
            f"award {conflict.internal_id} has more than one new correction"
        )
    return pending


def _apply_requests(draft: Draft, requests: DataFrame) -> None:
    requested_ids = draft.select(requests, "internal_id")
    awards = draft.rows("fact_award", requested_ids)
    entries = materialize_compactly(
        corrections.with_outcomes(requests, awards), "log-entries"
    )
    draft.patch("correction_log", draft.select(entries, "batch"), entries)
    applied_ids = draft.select(entries.where("applied"), "internal_id")
    draft.patch(
        "award_note",
        applied_ids,
        corrections.get_latest_amendments(applied_ids.of(draft.read("correction_log"))),
    )
    if changed_ids := draft.select(
        entries.where(col("applied") & (col("action") != "annotate")), "internal_id"
    ):
        replace_awards(
            draft, changed_ids, corrections.corrected(changed_ids.of(awards), entries)
        )
