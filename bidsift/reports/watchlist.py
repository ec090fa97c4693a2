"""Batch keyword search: matching awards and spending totals for a list of topics.

Matching follows the same rules as ``award_search``. All searches are resolved by joining to the word index, so it is
read once regardless of their number and no raw text is scanned. If the data directory has no index, one is built in
scratch space.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    lower,
    transform,
)

from bidsift.functions.text import search_terms
from bidsift.operators import measures, word_index
from bidsift.plans.tables import Tables
from bidsift.reports.common import with_display_columns
from bidsift.session import materialize

TOPICS = (
    "road repair",
    "bridge",
    "water supply",
    "school",
    "hospital",
    "cable",
    "security",
    "solar",
)
# The watchlist is broadcast, so its size is capped.
MAX_CHARACTERS = 1_000_000


def watchlist_awards(
    spark: SparkSession, data_dir: str, *, searches: str | Sequence[str] = TOPICS
) -> DataFrame:
    """Return all matching awards, with one row per award and matching search (``keywords``).

    Searches are deduplicated. Raises ``ValueError`` if one is blank or their total length exceeds ``MAX_CHARACTERS``.
    """
    return with_display_columns(
        _find_matching_awards(
            Tables.open(spark, data_dir), _build_watchlist(spark, searches)
        )
    ).select(
        "keywords",
        "internal_id",
        "award_year",
        "title",
        "org_id",
        "winner",
        "value_cr",
        "bids",
        "portal_id",
    )


def watchlist_totals(
    spark: SparkSession, data_dir: str, *, searches: str | Sequence[str] = TOPICS
) -> DataFrame:
    """Return disclosed value and award, single-bid, buyer and vendor counts per search, even if it has no matches."""
    watchlist = _build_watchlist(spark, searches)
    matches = _find_matching_awards(Tables.open(spark, data_dir), watchlist)
    return (
        matches.unionByName(watchlist.select("keywords"), allowMissingColumns=True)
        .groupBy("keywords")
        .agg(
            count("internal_id").alias("n_awards"),
            measures.disclosed_value().alias("total_value"),
            measures.single_bid_count().alias("n_single_bid"),
            count_distinct("org_id").alias("n_orgs"),
            count_distinct("vendor_id").alias("n_vendors"),
        )
    )


def _build_watchlist(spark: SparkSession, searches: str | Sequence[str]) -> DataFrame:
    unique_searches = (
        [searches] if isinstance(searches, str) else list(dict.fromkeys(searches))
    )
    if sum(map(len, unique_searches)) > MAX_CHARACTERS:
        raise ValueError(
            f"a watchlist may have {MAX_CHARACTERS} characters; run a longer one in parts"
        )
    terms = pa.array(map(search_terms, unique_searches), pa.list_(pa.string()))
    watchlist = spark.createDataFrame(
        pa.table({"keywords": pa.array(unique_searches, pa.string()), "terms": terms})
    )
    return watchlist.withColumn(
        "terms", array_distinct(transform("terms", lambda term: lower(term)))
    )


def _find_matching_awards(tables: Tables, watchlist: DataFrame) -> DataFrame:
    awards = tables.fact_award
    if tables.is_published("word_index"):
        postings, dictionary = (
            df.where(col("feed") == "award")
            for df in (tables.word_index, tables.word_grams)
        )
    else:
        awards = (
            awards
            if tables.is_published("fact_award")
            else materialize(awards, "awards")
        )
        postings = materialize(
            word_index.build_postings(
                word_index.extract_word_occurrences({"award": awards})
            ),
            "postings",
        )
        dictionary = word_index.dictionary(
            postings.select(*word_index.WORD_KEY).distinct()
        )
    return awards.join(
        word_index.match_searches(watchlist, dictionary, postings), "internal_id"
    )
