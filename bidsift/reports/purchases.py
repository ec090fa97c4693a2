"""Detect purchases that may have been split into small awards to stay under the large-contract threshold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    ifnull,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from bidsift.functions.keys import digest
from bidsift.operators import measures
from bidsift.operators.flags import LOW_EMD_CONTRACT_RUPEES
from bidsift.operators.skew import salted_join
from bidsift.plans.tables import Tables
from bidsift.session import materialize


def split_purchase_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    limit_inr: int = LOW_EMD_CONTRACT_RUPEES,
    days: int = 30,
) -> DataFrame:
    """For each small award, total the small awards with the same office and vendor over a trailing ``days`` window.

    An award is small if its value is not suspect and is at most ``limit_inr``. It is a candidate if its window has
    multiple tenders and a total above that threshold. The output is for review only and does not affect any flag.
    """
    if days < 1:
        raise ValueError("a window needs at least one day")
    awards = Tables.open(spark, data_dir).awards_with_office.dropna(
        subset=["org_id", "vendor_id", "contract_at"]
    )
    small_awards = awards.where(
        ~col("value_is_suspect") & (col("contract_value_inr") <= limit_inr)
    )
    party_keys = ("org_id", "vendor_id", "office")
    day = unix_date(to_date("contract_at")).cast("long")
    join_key = struct(digest(*party_keys).alias("parties"), day.alias("day")).alias(
        "moment"
    )
    small_awards = materialize(
        small_awards.select(
            "internal_id", *party_keys, join_key, "portal_id", "contract_value_inr"
        ),
        "purchases",
    )
    is_candidate = (col("window_tenders") >= 2) & (col("window_value") > limit_inr)
    return salted_join(
        small_awards,
        _compute_sliding_windows(small_awards, days),
        "moment",
        row_id="internal_id",
    ).select(
        "internal_id",
        *party_keys,
        "window_awards",
        "window_value",
        "window_tenders",
        is_candidate.alias("is_candidate"),
    )


def _compute_sliding_windows(awards: DataFrame, days: int) -> DataFrame:
    """Compute metrics for the window ending at each ``moment`` as cumulative sums of entry and exit events.

    Awards are pre-aggregated by tender and day, so each window partition has at most one row per day. To count
    distinct tenders, a tender is added only if it is not already in the window, and removed only if it has not recurred.
    """
    daily_totals = awards.groupBy("moment.parties", "moment.day", "portal_id").agg(
        count("*").alias("awards"), measures.stated_value().alias("value")
    )
    day = col("day")
    tender_window = Window.partitionBy("parties", "portal_id").orderBy("day")

    def build_event(
        event_day: Column,
        awards: Column,
        value: Column,
        gap_days: Column,
        tender_delta: int,
    ) -> Column:
        tenders = when(
            isnotnull("portal_id") & ifnull(gap_days >= days, lit(True)), tender_delta
        ).otherwise(0)
        return struct(
            event_day.alias("day"),
            awards.alias("awards"),
            value.alias("value"),
            tenders.alias("tenders"),
        )

    events = daily_totals.withColumn(
        "events",
        array(
            build_event(
                day, col("awards"), col("value"), day - lag(day).over(tender_window), 1
            ),
            build_event(
                day + days,
                -col("awards"),
                -col("value"),
                lead(day).over(tender_window) - day,
                -1,
            ),
        ),
    )
    metrics = ("awards", "value", "tenders")
    events_by_day = events.select("parties", inline("events")).groupBy("parties", "day")
    cumulative_window = (
        Window.partitionBy("parties")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return events_by_day.agg(*(F.sum(name).alias(name) for name in metrics)).select(
        struct("parties", "day").alias("moment"),
        *(
            F.sum(name).over(cumulative_window).alias(f"window_{name}")
            for name in metrics
        ),
    )
