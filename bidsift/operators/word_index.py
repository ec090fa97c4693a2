"""An inverted index for substring search: a dictionary maps trigrams to words, and postings map words to records.

The ``SEARCH_COLUMNS`` are lower-cased and tokenized on ASCII spaces; no word is dropped or truncated.
Search terms contain no spaces, so every match falls within a single word. Each feed also has a narrow rank table,
partitioned into tiers by the search sort key, so that searches for common words can terminate early.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_remove,
    broadcast,
    col,
    collect_list,
    concat_ws,
    contains,
    explode,
    flatten,
    greatest,
    least,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    when,
    xxhash64,
    year,
)

from bidsift.operators.skew import salted_join
from bidsift.operators.tallies import union_with_labels
from bidsift.sources.layouts import SHARD

FEED_TABLES = {"award": "fact_award", "notice": "fact_tender"}
RANK_TABLES = {"award": "award_ranks", "notice": "notice_ranks"}
RANK_COLUMNS = {"award": "contract_value_inr", "notice": "epublished_at"}
SEARCH_COLUMNS = {
    "award": ("title", "description"),
    "notice": ("title", "work_description"),
}
WORD_KEY = ("word_id", "feed", "word")
POSTING_BLOCK_KEY = (*WORD_KEY, "block")
NGRAM_LENGTH = 3
# Maximum length of the suffix stored with each trigram. The cap keeps dictionary size linear in word length.
SUFFIX_LENGTH = 16
# Posting lists are split into blocks by id range, so that no list is too large for one row.
_BLOCK_BITS = 16
# Lower bounds of the award tiers in rupees, and the year range of the notice tiers (one tier per year).
_VALUE_TIER_THRESHOLDS = tuple(
    coefficient * 10**power for power in range(4, 9) for coefficient in (1, 3)
)
_FIRST_YEAR, _LAST_YEAR = 2000, 2050


def extract_word_occurrences(
    feeds: Mapping[str, DataFrame], *extra_columns: str
) -> DataFrame:
    """Return a row per record and distinct word, with ``POSTING_BLOCK_KEY``, ``internal_id`` and ``extra_columns``."""

    def tokenize(feed: str) -> DataFrame:
        words = split(concat_ws(" ", *map(lower, SEARCH_COLUMNS[feed])), " ")
        distinct_words = explode(array_remove(array_distinct(words), "")).alias("word")
        return feeds[feed].select("internal_id", *extra_columns, distinct_words)

    return union_with_labels(
        "feed", {feed: tokenize(feed) for feed in feeds}
    ).withColumns(
        {
            "word_id": xxhash64("feed", "word"),
            "block": shiftright("internal_id", _BLOCK_BITS),
        }
    )


def build_postings(occurrences: DataFrame) -> DataFrame:
    """Collect the sorted ``internal_ids`` for each ``POSTING_BLOCK_KEY``."""
    return occurrences.groupBy(*POSTING_BLOCK_KEY).agg(
        sort_array(collect_list("internal_id")).alias("internal_ids")
    )


def dictionary(words: DataFrame) -> DataFrame:
    """Expand distinct words into the trigram (``gram``) and truncated suffix (``tail``) starting at each position.

    A word contains a term if one of its suffixes starts with that term, and all such suffixes share a trigram.
    """
    suffixes = regexp_extract_all("word", lit(f"(?s)(?=(.{{1,{SUFFIX_LENGTH}}}))."), 1)
    exploded = words.withColumn("tail", explode(array_distinct(suffixes))).drop("word")
    return exploded.withColumn("gram", left("tail", lit(NGRAM_LENGTH)))


def rank_tier(feed: str) -> Column:
    """Return a tier number that increases with the record's ``RANK_COLUMNS`` value. Nulls get the lowest tier."""
    if feed == "award":
        return sum(
            when(col(RANK_COLUMNS[feed]) >= bound, 1).otherwise(0)
            for bound in _VALUE_TIER_THRESHOLDS
        )
    return (
        least(greatest(year(RANK_COLUMNS[feed]), lit(_FIRST_YEAR)), lit(_LAST_YEAR))
        - _FIRST_YEAR
    )


def build_rank_table(feed: str, records: DataFrame) -> DataFrame:
    """Select each record's id and search sort key, using its ``rank_tier`` as the shard."""
    return records.select(
        "internal_id", RANK_COLUMNS[feed], rank_tier(feed).alias(SHARD)
    )


def explode_postings(postings: DataFrame) -> DataFrame:
    return postings.select(explode("internal_ids").alias("internal_id"))


def intersect_postings(postings_by_term: Mapping[str, DataFrame]) -> DataFrame:
    """Intersect posting lists block by block, returning the ``internal_id`` of each record that matches every term."""
    id_lists = [
        flatten(collect_list(when(col("term") == term, col("internal_ids"))))
        for term in postings_by_term
    ]
    common_ids = array_distinct(reduce(array_intersect, id_lists)).alias("internal_ids")
    return explode_postings(
        union_with_labels("term", postings_by_term).groupBy("block").agg(common_ids)
    )


def match_searches(
    searches: DataFrame, dictionary_df: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return ``keywords`` and ``internal_id`` for each search and each record of one feed containing all its terms.

    ``searches`` has distinct ``keywords`` with their distinct lower-cased ``terms``. It is broadcast, so its size must
    be bounded. Terms are prefix-matched against the suffixes in ``dictionary_df``, then the matching words' postings
    are unioned per term and intersected per search. No id list exceeds the block size, however frequent a term is.
    """
    terms = searches.select(
        "keywords", size("terms").alias("n_terms"), explode("terms").alias("term")
    )
    term_prefixes = terms.select(
        "term", left("term", lit(SUFFIX_LENGTH)).alias("beginning")
    ).distinct()
    prefix_lengths = dictionary_df.withColumn(
        "length", explode(sequence(lit(1), length("tail")))
    )
    substrings = prefix_lengths.select(
        "word_id", left("tail", "length").alias("beginning")
    )
    candidate_words = (
        substrings.join(broadcast(term_prefixes), "beginning")
        .select("word_id", "term")
        .distinct()
    )

    matches = salted_join(postings, candidate_words, "word_id", row_id="block").where(
        contains("word", "term")
    )
    merged_ids = array_distinct(flatten(collect_list("internal_ids")))
    term_postings = matches.groupBy("term", "block").agg(merged_ids.alias("ids"))
    id_lists = (
        term_postings.join(broadcast(terms), "term")
        .groupBy("keywords", "n_terms", "block")
        .agg(collect_list("ids").alias("lists"))
    )
    common_ids = aggregate(
        "lists", col("lists")[0], lambda acc, ids: array_intersect(acc, ids)
    )
    return id_lists.where(size("lists") == col("n_terms")).select(
        "keywords", explode(common_ids).alias("internal_id")
    )
