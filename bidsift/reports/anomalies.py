"""Reports on anomalous contract values and near-duplicate awards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    percentile_approx,
    when,
    zeroifnull,
)

from bidsift.functions.keys import digest
from bidsift.functions.numbers import crore, percentage
from bidsift.functions.text import look_up
from bidsift.functions.values import (
    ANOMALY_EXPLANATIONS,
    ANOMALY_TIERS,
    JUNK_TIERS,
    is_suspect_tier,
)
from bidsift.operators.flags import has_tender_id
from bidsift.operators.skew import find_top_peers
from bidsift.plans.tables import Tables
from bidsift.reports.common import validate_options, largest_first, filter_by_value
from bidsift.session import materialize, scratch_dir
from bidsift.sources.csv_files import export_csv, read_export

# Awards with equal, non-null values in all of these columns are near-duplicates, even if their ids differ.
NEAR_DUPLICATE_KEY = (
    "org_id",
    "title",
    "winner_name_raw",
    "contract_value_raw",
    "contract_at",
)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def anomaly_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the junk values excluded from totals and the anomalous values that are still included."""

    def count_in_tiers(*tiers: str) -> Column:
        return zeroifnull(F.sum(when(col("value_quality").isin(*tiers), col("n"))))

    return Tables.open(spark, data_dir).sum_value_quality.agg(
        zeroifnull(F.sum("n")).alias("total_awards"),
        count_in_tiers(*JUNK_TIERS).alias("n_excluded"),
        count_in_tiers("review").alias("n_review"),
        count_in_tiers("suspect_placeholder").alias("n_suspect"),
        percentage(count_in_tiers(*JUNK_TIERS), F.sum("n"), 3).alias("excluded_pct"),
    )


def anomaly_list(
    spark: SparkSession,
    data_dir: str,
    *,
    tiers: str | Sequence[str] = ANOMALY_TIERS,
    only_sequence: bool = False,
) -> DataFrame:
    """Return the awards in the selected anomaly tiers, with the raw value and an explanation of the tier.

    ``only_sequence`` keeps only values containing the digit sequence 1234567.
    """
    formatted_df = _format_anomalies(
        _filter_anomalies(Tables.open(spark, data_dir), tiers, only_sequence)
    )
    return formatted_df.withColumn(
        "explanation", look_up("value_quality", ANOMALY_EXPLANATIONS)
    )


def export_anomalies_csv(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    *,
    tiers: str | Sequence[str] = ANOMALY_TIERS,
    only_sequence: bool = False,
) -> DataFrame:
    """Export ``anomaly_list`` to CSV, sorted by tier and descending value, and return the rows read back."""
    export_dir = export_dir or scratch_dir(spark, "anomalies-csv")
    anomalies = _filter_anomalies(Tables.open(spark, data_dir), tiers, only_sequence)
    formatted_df = _format_anomalies(
        anomalies.orderBy("value_quality", *largest_first())
    )
    export_csv(formatted_df, export_dir)
    return read_export(spark, export_dir, formatted_df.schema)


def near_duplicate_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate awards without a tender id, to estimate how much totals are overstated.

    Deduplication keeps them because separate lots of one tender can look equally similar. The reported match is
    an award with a tender id, if one exists.
    """
    awards = (
        Tables.open(spark, data_dir)
        .fact_award.dropna(subset=list(NEAR_DUPLICATE_KEY))
        .select(
            "internal_id",
            "tender_id",
            "org_id",
            "contract_value_inr",
            has_tender_id().eqNullSafe(True).alias("has_id"),
            digest(*NEAR_DUPLICATE_KEY).alias("twin_key"),
        )
    )
    awards = materialize(awards, "twin-keys")
    order = [desc("has_id"), "internal_id"]
    matched_df = find_top_peers(
        awards,
        "twin_key",
        row_id="internal_id",
        order=order,
        limit=1,
        show=["tender_id"],
    )
    best_match = get("peers", 0)
    return matched_df.where(~col("has_id")).select(
        "internal_id",
        "org_id",
        "contract_value_inr",
        col("n_peers").alias("n_twins"),
        best_match["internal_id"].alias("twin_id"),
        best_match["tender_id"].alias("twin_tender_id"),
    )


def approx_value_quantiles(
    spark: SparkSession, data_dir: str, *, org_id: str | None = None
) -> DataFrame:
    """Return the approximate p50, p90 and p99 disclosed value per organisation, as a baseline for large awards.

    Quantile sketches are merged across tasks, so a large buyer's values are never sorted in a single partition.
    """
    awards = filter_by_value(Tables.open(spark, data_dir).fact_award, "org_id", org_id)
    disclosed = when(~col("value_is_suspect"), col("contract_value_inr"))
    sketch = percentile_approx(disclosed, list(QUANTILES.values()), QUANTILE_ACCURACY)
    quantiles = (sketch[index].alias(name) for index, name in enumerate(QUANTILES))
    return (
        awards.groupBy("org_id")
        .agg(count(disclosed).alias("n_values"), *quantiles)
        .where(col("n_values") > 0)
    )


def _filter_anomalies(
    tables: Tables, tiers: str | Sequence[str], only_sequence: bool
) -> DataFrame:
    tier_filter = col("value_quality").isin(
        validate_options("anomaly tier", tiers, ANOMALY_TIERS)
    )
    return tables.sum_value_anomaly.where(
        tier_filter & col("seq_signature") if only_sequence else tier_filter
    )


def _format_anomalies(anomalies: DataFrame) -> DataFrame:
    return anomalies.select(
        "internal_id",
        "value_quality",
        "portal_id",
        col("contract_value_raw").alias("raw_value"),
        crore("contract_value_inr", 3).alias("parsed_value_cr"),
        "seq_signature",
        (~is_suspect_tier(col("value_quality"))).alias("in_totals"),
        "org_name",
        "winner",
        col("contract_at").alias("award_date"),
        "award_year",
    )
