"""Link awards to notices by matching attributes rather than joining on tender id.

A notice matches an award if they have the same buyer, title, and either publication date or bid closing date, unless
they have different standard tender ids. Common titles such as "Road repair" match very many records, so pairs are never
generated: notices are pre-aggregated by join key, and each award looks up at most four keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    struct,
    to_date,
    when,
)

from bidsift.functions.keys import digest, is_standard_tender_id
from bidsift.operators import flags
from bidsift.operators.skew import salted_join
from bidsift.plans.tables import Tables
from bidsift.session import materialize_all

_MATCH_COLUMNS = ("internal_id", "tender_id", "org_id", "title")
_SCORING_COLUMNS = ("bids_received", "contract_value_inr", "value_is_suspect")


def award_notice_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each award's matching notice and the risk score recomputed with that notice, for review.

    ``link_state`` is ``confirmed`` if a matching notice has the award's tender id, ``ambiguous`` if the matches have
    several ids, ``recovered`` for any other match, and ``none`` otherwise. ``id_linked`` is true if any notice has the
    award's tender id, so the ``risk_score`` of a linked but unconfirmed award may come from an unrelated notice.
    """
    tables = Tables.open(spark, data_dir)
    awards, notices = materialize_all(
        {
            "award-clues": tables.fact_award.select(
                *_MATCH_COLUMNS, "published_at", "closing_at", *_SCORING_COLUMNS
            ),
            "notice-clues": tables.fact_tender.select(
                *_MATCH_COLUMNS,
                "epublished_at",
                "bid_end_at",
                "has_detail",
                *flags.NOTICE_TERM_COLUMNS,
            ),
        }
    )
    notices_by_id = flags.collapse_notices(notices).withColumn("id_linked", lit(True))
    scored_by_id = flags.with_flags(
        awards.select("internal_id", "tender_id", *_SCORING_COLUMNS), notices_by_id
    )
    scored_by_id = scored_by_id.select(
        "internal_id",
        *_SCORING_COLUMNS,
        "id_linked",
        col("risk_score").alias("own_score"),
    )

    link_state = (
        when(isnotnull("confirmed"), "confirmed")
        .when(col("least_id") != col("greatest_id"), "ambiguous")
        .when(isnotnull("first"), "recovered")
        .otherwise("none")
    )
    notice = when(link_state != "ambiguous", coalesce("confirmed", "first"))
    linked = scored_by_id.join(
        _match_notices(awards, notices), "internal_id", "left"
    ).withColumns(
        {
            "link_state": link_state,
            **{
                name: notice[name] for name in ("notice_id", *flags.NOTICE_TERM_COLUMNS)
            },
        }
    )
    return flags.with_score(linked).select(
        "internal_id",
        "link_state",
        "notice_id",
        isnotnull("id_linked").alias("id_linked"),
        col("own_score").alias("risk_score"),
        col("risk_score").alias("linked_risk_score"),
    )


def _match_notices(awards: DataFrame, notices: DataFrame) -> DataFrame:
    """Return each award's best match (``first``), best same-id match (``confirmed``) and min/max matched tender id."""
    is_standard = is_standard_tender_id("tender_id")
    tender_id = when(flags.has_tender_id(), col("tender_id"))
    id_scope = concat(lit("="), tender_id)
    notice_keys = _build_join_keys(
        notices,
        ("epublished_at", "bid_end_at"),
        [id_scope, lit("any"), when(~is_standard, "plain")],
    )
    award_keys = _build_join_keys(
        awards,
        ("published_at", "closing_at"),
        [id_scope, when(is_standard, "plain").otherwise("any")],
    )

    sort_keys = [~col("has_detail"), isnull("epublished_at"), "epublished_at"]
    notices_by_key = notice_keys.groupBy("key").agg(
        F.min(
            struct(
                *sort_keys,
                col("internal_id").alias("notice_id"),
                *flags.NOTICE_TERM_COLUMNS,
            )
        ).alias("first"),
        F.min(tender_id).alias("least_id"),
        F.max(tender_id).alias("greatest_id"),
    )
    award_keys = award_keys.select(
        "internal_id", "key", col("scope").startswith("=").alias("by_id")
    )
    return (
        salted_join(award_keys, notices_by_key, "key", row_id="internal_id")
        .groupBy("internal_id")
        .agg(
            F.min("first").alias("first"),
            F.min(when(col("by_id"), col("first"))).alias("confirmed"),
            F.min("least_id").alias("least_id"),
            F.max("greatest_id").alias("greatest_id"),
        )
    )


def _build_join_keys(
    records: DataFrame, timestamp_columns: tuple[str, str], scopes: list[Column]
) -> DataFrame:
    """Explode each record into one join ``key`` per combination of event date and non-null tender id scope."""
    return (
        records.select(
            "*",
            posexplode(array(*map(to_date, timestamp_columns))).alias("event", "day"),
        )
        .withColumn("scope", explode(array(*scopes)))
        .dropna(subset=["org_id", "title", "day", "scope"])
        .withColumn("title", lower("title"))
        .withColumn("key", digest("org_id", "title", "event", "day", "scope"))
    )
