"""Crosswalk from vendors to registered companies, using only exact matches on normalised names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    min_by,
    nullif,
    struct,
    unix_date,
    when,
)

from bidsift.functions import keys, labels, parsing
from bidsift.functions.evaluation import with_pushdown_barrier
from bidsift.operators.tallies import always_true, union_by_name, count_conditions

COMPANY_COLUMNS = (
    "cin",
    "company_name",
    "status",
    "reg_date",
    "reg_state",
    "paidup_capital",
)


def parse_register(register: DataFrame) -> DataFrame:
    """Parse raw register rows into ``COMPANY_COLUMNS``. Empty strings become null; other text is unchanged."""

    def empty_to_null(name: str) -> Column:
        return nullif(name, lit(""))

    return register.select(
        empty_to_null("corporate_identification_number").alias("cin"),
        empty_to_null("company_name").alias("company_name"),
        empty_to_null("company_status").alias("status"),
        parsing.register_date("date_of_registration").alias("reg_date"),
        empty_to_null("registered_state").alias("reg_state"),
        parsing.plain_number(col("paidup_capital")).alias("paidup_capital"),
    )


def company_match_keys(companies: DataFrame) -> DataFrame:
    """Deduplicate companies by ``match_key``, counting the register rows per key as ``namesakes``.

    Active companies are preferred, then the most recently registered. The remaining columns
    break ties, with nulls last.
    """
    criteria = [
        col("status") != labels.ACTIVE_STATUS,
        -unix_date("reg_date"),
        *map(col, ("cin", "company_name", "status", "reg_state", "paidup_capital")),
    ]
    sort_key = struct(
        *(part for criterion in criteria for part in (criterion.isNull(), criterion))
    )
    return (
        companies.withColumn(
            "match_key", with_pushdown_barrier(keys.company_key("company_name"))
        )
        .where(isnotnull("match_key"))
        .groupBy("match_key")
        .agg(
            min_by(struct(*COMPANY_COLUMNS), sort_key).alias("chosen"),
            count("*").alias("namesakes"),
        )
        .select("match_key", "chosen.*", "namesakes")
    )


def vendor_match_keys(vendors: DataFrame) -> DataFrame:
    """Return each vendor's ID, name and the nullable ``match_key`` derived from that name."""
    return vendors.select(
        "vendor_id",
        "name_raw",
        with_pushdown_barrier(keys.company_key("name_raw")).alias("match_key"),
    )


def look_up_companies(vendors: DataFrame, match_keys: DataFrame) -> DataFrame:
    """Left join vendors to companies on ``match_key``. Company columns are null for unmatched vendors."""
    return vendor_match_keys(vendors).join(match_keys, "match_key", "left")


def exact_matches(vendor_companies: DataFrame) -> DataFrame:
    """Build the crosswalk from the matched rows of ``look_up_companies``, including ambiguous matches."""
    return vendor_companies.where(isnotnull("namesakes")).select(
        "vendor_id",
        "name_raw",
        *COMPANY_COLUMNS,
        "namesakes",
        lit("exact").alias("match_type"),
    )


def is_unambiguous() -> Column:
    """Check whether exactly one register row has the matched name."""
    return col("namesakes") == 1


def build_company_profiles(vendor_companies: DataFrame) -> DataFrame:
    """Build each vendor's company profile. Details are null for ambiguous matches to avoid misattribution."""
    profile_fields = {
        "cin": col("cin"),
        "company_name": col("company_name"),
        "status_label": labels.company_status("status"),
        "is_dead": labels.is_defunct_company(col("status")),
        "reg_date": col("reg_date"),
        "reg_state": col("reg_state"),
        "paidup_capital": col("paidup_capital"),
    }
    is_unique_match = is_unambiguous()
    match_state = (
        when(is_unique_match, "likely")
        .when(isnotnull("namesakes"), "ambiguous")
        .otherwise("none")
    )
    profile_columns = (
        when(is_unique_match, value).alias(name)
        for name, value in profile_fields.items()
    )
    return vendor_companies.select(
        "vendor_id", "name_raw", match_state.alias("match_state"), *profile_columns
    )


def compute_match_coverage(vendors: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Count vendors in total, matched, matched unambiguously, and matched to a defunct company."""
    conditions = {
        "vendors matched (exact)": always_true(),
        "matched - unambiguous (1 namesake)": is_unambiguous(),
        "matched - STRUCK OFF / dead": labels.is_defunct_company(col("status")),
    }
    return union_by_name(
        [
            count_conditions(vendors, {"vendors total": always_true()}),
            count_conditions(crosswalk, conditions),
        ]
    )
