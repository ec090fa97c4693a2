"""Apply a log of accepted removal, correction and annotation requests to the awards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, isnotnull, nvl2, struct, when

from bidsift.operators import dedup, facts
from bidsift.operators.ranking import first_per_group

ACTIONS = ("remove", "correct", "annotate")
REQUEST_COLUMNS = {
    "internal_id": "bigint",
    "action": "string",
    "corrected_text": "string",
    "note": "string",
    "request_id": "string",
    "requested_at": "timestamp_ntz",
}
_AUDIT_VALUE_COLUMNS = (
    "value_before",
    "quality_before",
    "value_after",
    "quality_after",
)
# ``internal_id`` is the award a request currently applies to; ``old_internal_id`` is the capture it first referenced.
LOG_COLUMNS = (
    "request_key",
    "batch",
    "old_internal_id",
    *REQUEST_COLUMNS,
    "award_key",
    "applied",
    *_AUDIT_VALUE_COLUMNS,
)


def is_correction() -> Column:
    return col("action") == "correct"


def get_applied_removals(log: DataFrame) -> DataFrame:
    return log.where(col("applied") & (col("action") == "remove"))


def get_latest_corrections(log: DataFrame) -> DataFrame:
    """Return the latest applied correction for each award."""
    return first_per_group(
        log.where(col("applied") & is_correction()), ["internal_id"], _latest_first()
    )


def without_removed(rows: DataFrame, log: DataFrame) -> DataFrame:
    return rows.join(get_applied_removals(log), "internal_id", "left_anti")


def corrected(awards: DataFrame, log: DataFrame) -> DataFrame:
    """Drop removed awards and apply the latest value corrections to the rest."""
    corrections = get_latest_corrections(log).select("internal_id", "corrected_text")
    joined = without_removed(awards, log).join(corrections, "internal_id", "left")
    return with_corrected_values(joined, col("corrected_text")).select(*awards.columns)


def with_corrected_values(awards: DataFrame, corrected_text: Column) -> DataFrame:
    """Recompute the amount and quality tier where ``corrected_text`` is not null, preserving the raw value."""
    value_columns = ("contract_value_inr", "value_quality", "value_is_suspect")
    original = col("printed")
    reparsed = awards.withColumns(
        {
            "printed": struct("contract_value_raw", *value_columns),
            "contract_value_raw": corrected_text,
        }
    )
    updates = {
        name: nvl2(col("contract_value_raw"), col(name), original[name])
        for name in value_columns
    }
    reparsed = facts.with_value_tiers(reparsed).withColumns(
        {**updates, "contract_value_raw": original["contract_value_raw"]}
    )
    return reparsed.drop("printed")


def get_latest_amendments(log: DataFrame) -> DataFrame:
    """Return each amended award's latest correction, falling back to its latest annotation. Skip removed awards."""
    remaining = without_removed(log.where("applied"), log)
    latest = first_per_group(
        remaining, ["internal_id"], [desc(is_correction()), *_latest_first()]
    )
    previous_value = when(is_correction(), col("value_before")).alias(
        "previous_value_inr"
    )
    return latest.select(
        "internal_id", "action", previous_value, "corrected_text", "note"
    )


def with_outcomes(entries: DataFrame, awards: DataFrame) -> DataFrame:
    """Flag log entries that match an award as ``applied``, and add the award's before and after values.

    Audit values recorded in an earlier release are preserved.
    """

    def select_values(rows: DataFrame, alias: str) -> DataFrame:
        return rows.select(
            "internal_id", struct("contract_value_inr", "value_quality").alias(alias)
        )

    entries = entries.join(
        select_values(awards, "before"), "internal_id", "left"
    ).withColumn("applied", isnotnull("before"))
    entries = entries.join(
        select_values(corrected(awards, entries), "after"), "internal_id", "left"
    )
    audit_values = (
        col(alias)[name]
        for alias in ("before", "after")
        for name in ("contract_value_inr", "value_quality")
    )
    outcomes = dict(zip(_AUDIT_VALUE_COLUMNS, audit_values))
    if "quality_before" in entries.columns:
        outcomes = {
            name: nvl2(col("quality_before"), col(name), value)
            for name, value in outcomes.items()
        }
    return entries.withColumns(outcomes).select(*LOG_COLUMNS)


def remap_log_ids(
    log: DataFrame, old_captures: DataFrame | None, captures: DataFrame
) -> DataFrame:
    """Remap each request to its award's surviving capture after deduplication, or to null if there is none.

    The award is resolved from the capture the request originally referenced. If that capture is missing from the
    staged ``captures``, its previous award key is used instead.
    """
    for source in filter(None, (old_captures, captures)):
        keys = source.select(
            col("internal_id").alias("old_internal_id"), *dedup.AWARD_DEDUP_COLUMNS
        )
        keys = keys.join(log, "old_internal_id", "left_semi").select(
            "old_internal_id", dedup.award_key().alias("key")
        )
        log = log.join(keys, "old_internal_id", "left")
        log = log.withColumn("award_key", coalesce("key", "award_key")).drop("key")
    keyed = captures.select(
        "internal_id", dedup.award_key().alias("award_key"), "has_detail", "scraped_at"
    )
    survivors = dedup.deduplicate_by_award_key(
        keyed.join(log, "award_key", "left_semi")
    ).select("award_key", "internal_id")
    return log.drop("internal_id").join(survivors, "award_key", "left")


def _latest_first() -> list[Column]:
    return [desc("batch"), desc("requested_at"), col("request_key")]
