"""Data quality metrics for completeness and validity, published alongside the data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    trim,
    when,
    zeroifnull,
)

from bidsift.functions.parsing import amount
from bidsift.functions.text import clean_text
from bidsift.operators.flags import SCORED_FLAGS, SHORT_WINDOW_DAYS, has_tender_id
from bidsift.operators.pages import parse_json_fields
from bidsift.operators.staging import NOTICE_PAGE_FIELDS, parse_award_pages
from bidsift.operators.tallies import (
    always_true,
    union_with_labels,
    union_by_name,
    count_conditions,
)


def count_notice_matches(awards: DataFrame, notices: DataFrame) -> DataFrame:
    """Return one row with ``total_awards`` and the number ``matched`` to a notice by tender id.

    Both sides are reduced to one row per id in a single aggregation, so duplicate ids cause no fan-out.
    """
    tender_ids = union_by_name(
        [
            awards.select("tender_id", lit(True).alias("is_award")),
            notices.where(has_tender_id()).select(
                "tender_id", lit(False).alias("is_award")
            ),
        ]
    )
    tenders = tender_ids.groupBy("tender_id").agg(
        count_if("is_award").alias("awards"),
        bool_or(~col("is_award")).alias("has_notice"),
    )
    return tenders.agg(
        zeroifnull(F.sum("awards")).alias("total_awards"),
        zeroifnull(F.sum(when(col("has_notice"), col("awards")))).alias("matched"),
    )


def _metric_conditions(brief: bool) -> dict[str, dict[str, Column]]:
    """Return the conditions counted by the brief or full report, keyed by model table and metric."""
    tier = col("value_quality")
    tier_conditions = {
        "vq_junk_magnitude": tier == "junk_magnitude",
        "vq_junk_sequence": tier == "junk_sequence",
        "vq_review": tier == "review",
        "vq_suspect": tier == "suspect_placeholder",
        "value_excluded": col("value_is_suspect"),
    }
    return {
        "fact_award": {
            "rows": always_true(),
            "has_detail": col("has_detail"),
            "misaligned_scrape": col("misaligned_scrape"),
            "null_value": isnull("contract_value_inr"),
            "null_bids": isnull("bids_received"),
            **(
                {"value_suspect": col("value_is_suspect")} if brief else tier_conditions
            ),
        },
        "fact_tender": {
            "rows": always_true(),
            "has_detail": col("has_detail"),
            "short_window": col("bid_window_days") < SHORT_WINDOW_DAYS,
        },
        "flag_award": {
            "single_bid": col("f_single_bid"),
            **({} if brief else {"rows": always_true(), "zero_bid": col("f_zero_bid")}),
        },
        "dim_vendor": {"rows": always_true()},
        "dim_org": {"rows": always_true()},
    }


def _count_model_metrics(model: Mapping[str, DataFrame], brief: bool) -> DataFrame:
    return union_with_labels(
        "tbl",
        {
            name: count_conditions(model[name], conditions)
            for name, conditions in _metric_conditions(brief).items()
        },
    )


def build_report(model: Mapping[str, DataFrame]) -> DataFrame:
    """Return the brief post-build report on the five model tables, with columns ``tbl``, ``metric`` and ``v``."""
    return _count_model_metrics(model, brief=True)


def transparency_report(model: Mapping[str, DataFrame]) -> DataFrame:
    """Return the full report on the five model tables, which adds value tier and notice match counts."""
    match_metric = count_notice_matches(
        model["fact_award"], model["fact_tender"]
    ).select(
        lit("fact_award").alias("tbl"),
        lit("matched_to_notice").alias("metric"),
        col("matched").alias("v"),
    )
    return union_by_name([_count_model_metrics(model, brief=False), match_metric])


def extract_notice_match_counts(report: DataFrame) -> DataFrame:
    """Extract the ``count_notice_matches`` result from an existing ``transparency_report``."""
    counts = report.where(col("tbl") == "fact_award")
    return counts.agg(
        F.max(when(col("metric") == "rows", col("v"))).alias("total_awards"),
        F.max(when(col("metric") == "matched_to_notice", col("v"))).alias("matched"),
    )


def shifted_report(
    report: DataFrame, signed: DataFrame, others: Mapping[str, DataFrame]
) -> DataFrame:
    """Incrementally update a brief or full report from change rows that have a ``sign`` column.

    ``signed`` holds the award changes, with flags and ``has_notice``. ``others`` maps other tables to their changes.
    """
    award_conditions = {
        **_conditions("fact_award", "flag_award"),
        ("fact_award", "matched_to_notice"): col("has_notice"),
    }
    deltas = union_by_name(
        [
            _shift(signed, award_conditions),
            *(_shift(changes, _conditions(table)) for table, changes in others.items()),
        ]
    )
    return (
        report.join(deltas, ["tbl", "metric"], "left")
        .withColumn("v", col("v") + zeroifnull("by"))
        .drop("by")
    )


def _conditions(*tables: str) -> dict[tuple[str, str], Column]:
    reports = [_metric_conditions(brief) for brief in (True, False)]
    return {
        (table, name): condition
        for report in reports
        for table in tables
        for name, condition in report[table].items()
    }


def _shift(
    signed: DataFrame, conditions: Mapping[tuple[str, str], Column]
) -> DataFrame:
    deltas = (
        struct(lit(table), lit(metric), F.sum(when(condition, col("sign"))))
        for (table, metric), condition in conditions.items()
    )
    return (
        signed.agg(array(*deltas).alias("shifts"))
        .select(inline("shifts"))
        .toDF("tbl", "metric", "by")
    )


def flag_report(flags: DataFrame) -> DataFrame:
    """Return a flag table's row count, scored flag counts and risk score distribution as ``metric`` and ``v``."""
    score = col("risk_score")
    return count_conditions(
        flags,
        {
            "rows": always_true(),
            **{flag.name: col(flag.column) for flag in SCORED_FLAGS},
            "risk_score NULL": score.isNull(),
            "risk_score>=1": score >= 1,
            "risk_score>=5": score >= 5,
        },
    )


def count_unpaired_ids(awards: DataFrame, flags: DataFrame) -> DataFrame:
    """Return one row with ``n_awards`` and ``n_unpaired``, the number of ids not present exactly once in each table."""
    ids = union_by_name(
        [
            awards.select("internal_id", lit(True).alias("is_award")),
            flags.select("internal_id", lit(False).alias("is_award")),
        ]
    )
    id_counts = ids.groupBy("internal_id").agg(
        count_if("is_award").alias("awards"), count("*").alias("rows")
    )
    return id_counts.agg(
        zeroifnull(F.sum("awards")).alias("n_awards"),
        count_if((col("awards") != 1) | (col("rows") != 2)).alias("n_unpaired"),
    )


def find_invalid_listings(
    listings: DataFrame, details: DataFrame, org_column: str
) -> DataFrame:
    """Return raw listings with no detail page or no buyer, with the failed checks in ``problems``."""
    error_conditions = {
        "no_detail": isnull("has_partner"),
        "no_org": clean_text(org_column).isNull(),
    }
    return _find_invalid_rows(
        listings, details, error_conditions, keep=listings.columns
    )


def find_invalid_award_pages(details: DataFrame, listings: DataFrame) -> DataFrame:
    """Return raw award pages that have no listing or fail to parse, with the failed checks in ``problems``."""

    def is_unparseable(raw_column: str, parsed_column: Column | str) -> Column:
        return (trim(raw_column) != "") & isnull(parsed_column)

    error_conditions = {
        **_page_error_conditions(),
        "bad_value": is_unparseable("contract_value_raw", amount("contract_value_raw")),
        "bad_bids": is_unparseable("bids_text", "bids_received"),
        "bad_date": is_unparseable("published_text", "published_at")
        | is_unparseable("contract_date_text", "contract_at"),
    }
    return _find_invalid_rows(
        parse_award_pages(details), listings, error_conditions, keep=details.columns
    )


def find_invalid_notice_pages(details: DataFrame, listings: DataFrame) -> DataFrame:
    """Return raw notice pages that have no listing or fail to parse, with the failed checks in ``problems``."""
    return _find_invalid_rows(
        parse_json_fields(details, NOTICE_PAGE_FIELDS),
        listings,
        _page_error_conditions(),
        keep=details.columns,
    )


def _page_error_conditions() -> dict[str, Column]:
    return {"no_listing": isnull("has_partner"), "invalid_json": ~col("is_valid")}


def _find_invalid_rows(
    df: DataFrame,
    reference_df: DataFrame,
    error_conditions: Mapping[str, Column],
    keep: list[str],
) -> DataFrame:
    reference_ids = reference_df.select(
        "internal_id", lit(True).alias("has_partner")
    ).hint("merge")
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in error_conditions.items()))
    )
    checked_df = df.join(reference_ids, "internal_id", "left").select(
        *keep, failed_checks.alias("problems")
    )
    return checked_df.where(array_size("problems") > 0)
