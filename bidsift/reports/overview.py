"""Dataset-wide reports: trends, fiscal year-end clustering and notice coverage for the risk flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    make_date,
    monthname,
    try_divide,
    when,
)

from bidsift.functions.numbers import crore, percentage
from bidsift.operators import quality
from bidsift.plans.tables import Tables
from bidsift.reports.common import PLAUSIBLE_YEARS

ALL_YEARS = "All years"
FISCAL_YEAR_END_MONTH = 3


def yearly_trend(
    spark: SparkSession, data_dir: str, *, years: tuple[int, int] = PLAUSIBLE_YEARS
) -> DataFrame:
    """Return the award count, single-bid share and disclosed value in crore for each listing year in the range."""
    return (
        Tables.open(spark, data_dir)
        .sum_year.where(col("award_year").between(*years))
        .select(
            "award_year",
            "n_awards",
            "n_single_bid",
            percentage(col("n_single_bid"), col("n_awards")).alias("single_bid_pct"),
            crore("total_value").alias("value_cr"),
        )
    )


def contract_years(
    spark: SparkSession, data_dir: str, *, years: tuple[int, int] = PLAUSIBLE_YEARS
) -> DataFrame:
    """Return the contract years that have awards, newest first. Use ``n_months`` to identify partial years."""
    months = Tables.open(spark, data_dir).sum_month.where(
        col("award_year").between(*years)
    )
    totals = months.groupBy("award_year").agg(
        F.sum("n_awards").alias("n_awards"), count("*").alias("n_months")
    )
    return totals.orderBy(desc("award_year"))


def month_distribution(
    spark: SparkSession, data_dir: str, *, years: tuple[int, int] = PLAUSIBLE_YEARS
) -> DataFrame:
    """Count awards per calendar month, with one ``scope`` for all years combined and one per year in the range."""
    month = col("award_month")
    months = _scoped_months(Tables.open(spark, data_dir), years)
    return months.groupBy("scope", month).agg(
        monthname(make_date(lit(2000), month, lit(1))).alias("month_name"),
        when(month <= FISCAL_YEAR_END_MONTH, "Jan to Mar (year-end)")
        .otherwise("Apr to Dec")
        .alias("period"),
        F.sum("n_awards").alias("n_awards"),
    )


def year_end_clustering(
    spark: SparkSession, data_dir: str, *, years: tuple[int, int] = PLAUSIBLE_YEARS
) -> DataFrame:
    """Return the share of awards made in March and in January to March, before unspent budgets lapse.

    The ``*_vs_even`` columns give the percentage points above a uniform distribution over the year.
    """
    month = col("award_month")
    n_awards = col("n_awards")
    total = F.sum(n_awards)
    march_total = F.sum(when(month == FISCAL_YEAR_END_MONTH, n_awards).otherwise(0))
    q4_total = F.sum(when(month <= FISCAL_YEAR_END_MONTH, n_awards).otherwise(0))
    return (
        _scoped_months(Tables.open(spark, data_dir), years)
        .groupBy("scope")
        .agg(
            total.alias("n_awards"),
            percentage(march_total, total).alias("march_pct"),
            percentage(q4_total, total).alias("q4_pct"),
            percentage(12 * march_total - total, 12 * total).alias("march_vs_even"),
            percentage(4 * q4_total - total, 4 * total).alias("q4_vs_even"),
        )
    )


def notice_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the awards matched to a tender notice. Four of the flags can only be raised for these awards.

    A release's full quality report has both counts and is kept current, so using it avoids reading the fact tables.
    """
    tables = Tables.open(spark, data_dir)
    if tables.is_published("dq_report") and not tables.release.manifest.brief_report:
        match_counts = quality.extract_notice_match_counts(tables.dq_report)
    else:
        match_counts = quality.count_notice_matches(
            tables.fact_award, tables.notice_ids
        )
    return match_counts.withColumn(
        "matched_pct", try_divide(col("matched") * 100, "total_awards")
    )


def _scoped_months(tables: Tables, years: tuple[int, int]) -> DataFrame:
    year_scope = when(
        col("award_year").between(*years), col("award_year").cast("string")
    )
    return tables.sum_month.withColumn(
        "scope", explode(array(lit(ALL_YEARS), year_scope))
    ).dropna(subset="scope")
