"""Fuzzy name matching by Jaccard similarity and edit distance. Both joins are exact: no pair is missed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    array_union,
    ceil,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    md5,
    overlay,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from bidsift.functions.evaluation import with_pushdown_barrier
from bidsift.linkage.overlap import overlapping_pairs, trigrams
from bidsift.operators import crosswalk
from bidsift.operators.skew import count_by_key, salted_join
from bidsift.operators.tallies import union_by_name
from bidsift.plans.tables import Tables
from bidsift.session import materialize, materialize_all

TRIGRAMS_PER_EDIT = 3
ANCHOR_CHARS = 5
# Prevents floating-point error from rounding an exact integer slack down by one.
_EPSILON = 1e-6


def jaccard_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Return each pair of texts whose trigram Jaccard ``similarity`` is at least ``threshold``, once.

    ``texts`` should be materialized and must have a unique ``text`` column.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    size = when(col("size") > 0, col("size"))
    # The left text is the one with fewer trigrams, so fewer of them may be unshared.
    left_slack = floor(size * (1 - threshold) / (1 + threshold) + _EPSILON)
    right_slack = floor(size * (1 - threshold) + _EPSILON)
    left_size = col("left_size")
    right_size = col("right_size")
    may_pair = (left_size <= right_size) & _can_reach_threshold(
        threshold, col("most_shared"), left_size + right_size
    )
    rebucket = partial(_bucket_by_sizes, threshold)
    candidates = overlapping_pairs(
        texts, trigrams("text"), left_slack, right_slack, rebucket, may_pair
    )

    n_left = array_size("own")
    n_right = array_size("other")
    n_shared = array_size(array_intersect("own", "other"))
    return (
        candidates.withColumn("own", with_pushdown_barrier(trigrams("left")))
        .withColumn("other", with_pushdown_barrier(trigrams("right")))
        .where(
            (n_left < n_right) | ((n_left == n_right) & (col("left") < col("right")))
        )
        .select(
            "left",
            "right",
            (n_shared / (n_left + n_right - n_shared)).alias("similarity"),
        )
        .where(col("similarity") >= threshold)
    )


def edit_pairs(texts: DataFrame, max_edits: int, chars_per_edit: int) -> DataFrame:
    """Return pairs of an ``is_left`` text and an ``is_right`` text within the allowed Levenshtein ``distance``.

    A pair may differ by up to ``max_edits``, capped at one edit per ``chars_per_edit`` characters of
    the longer text. ``texts`` should be materialized and must have a unique ``text`` column.
    """

    def get_edit_limit(longer_length: Column) -> Column:
        return least(floor(longer_length / chars_per_edit), lit(max_edits))

    edit_limit = get_edit_limit(length("text") + max_edits)
    slack = when(edit_limit > 0, edit_limit * TRIGRAMS_PER_EDIT)
    # Padding both ends gives short texts more distinguishing trigrams without increasing the slack.
    padded_trigrams = trigrams(concat(lit("^^"), "text", lit("$$")))
    slacks = when(col("is_left"), slack), when(col("is_right"), slack)
    candidates = overlapping_pairs(
        texts, padded_trigrams, *slacks, finer_buckets=partial(_by_anchors, max_edits)
    )
    scored = candidates.withColumn("distance", levenshtein("left", "right", max_edits))
    return scored.where(
        col("distance").between(
            1, get_edit_limit(greatest(length("left"), length("right")))
        )
    )


def similar_vendor_names(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Return pairs of vendors whose normalized names have high trigram similarity, as candidates for merging."""
    names = materialize(
        Tables.open(spark, data_dir).dim_vendor.select(col("name_norm").alias("text")),
        "vendor-keys",
    )
    left, right = (
        struct(md5(side).alias("id"), col(side).alias("key"))
        for side in ("left", "right")
    )
    first = least(left, right)
    second = greatest(left, right)
    return jaccard_pairs(names, threshold).select(
        first["id"].alias("vendor_id"),
        second["id"].alias("other_vendor_id"),
        first["key"].alias("name_norm"),
        second["key"].alias("other_name_norm"),
        "similarity",
    )


def fuzzy_company_candidates(
    spark: SparkSession,
    source_dir: str,
    *,
    max_edits: int = 2,
    chars_per_edit: int = 10,
) -> DataFrame:
    """Find registered companies within a small edit distance of vendors that the exact crosswalk leaves unmatched."""
    tables = Tables.open(spark, source_dir)
    vendors, companies = materialize_all(
        {
            "vendor-match-keys": crosswalk.vendor_match_keys(tables.dim_vendor).select(
                "vendor_id", "match_key"
            ),
            "company-match-keys": tables.company_match_keys.select(
                "match_key", "cin", "namesakes"
            ),
        }
    )
    is_registered = count("namesakes") > 0
    names = (
        union_by_name([vendors.dropna(), companies])
        .groupBy(col("match_key").alias("text"))
        .agg((~is_registered).alias("is_left"), is_registered.alias("is_right"))
    )
    pairs = edit_pairs(materialize(names, "match-keys"), max_edits, chars_per_edit)
    return (
        pairs.toDF("vendor_match_key", "match_key", "distance")
        .join(vendors.toDF("vendor_id", "vendor_match_key"), "vendor_match_key")
        .join(companies, "match_key")
        .select(
            "vendor_id", "match_key", "vendor_match_key", "cin", "namesakes", "distance"
        )
    )


def _can_reach_threshold(
    threshold: float, n_shared: Column, total_size: Column
) -> Column:
    return n_shared * (1 + threshold) + _EPSILON >= total_size * threshold


def _bucket_by_sizes(threshold: float, entries: DataFrame) -> DataFrame:
    """Split each bucket by the trigram counts of both texts in a pair.

    An entry has already skipped its rarer trigrams, so it is emitted only for sizes at which the remaining ones could
    reach the threshold. In a family of texts those form the common substring, so texts that still share a bucket match.
    """
    size = col("size")
    other_size = col("other_size")
    is_left = col("is_left")
    size_limit = (
        when(is_left, ceil(size / threshold))
        .otherwise(floor(size * threshold))
        .cast("int")
    )
    return (
        entries.withColumn("other_size", explode(sequence(size, size_limit)))
        .where(
            _can_reach_threshold(
                threshold, size - col("slack") + col("spare"), size + other_size
            )
        )
        .withColumn(
            "bucket",
            xxhash64("bucket", least(size, other_size), greatest(size, other_size)),
        )
    )


def _by_anchors(max_edits: int, entries: DataFrame) -> DataFrame:
    """Re-bucket texts that share a long substring, such as "Ganesh Works 1" and "Ganesh Works 2".

    A text's anchor is its least frequent n-gram across these texts. If a match contains the anchor unchanged, the pair
    shares that n-gram's bucket. Otherwise each text has an edit inside its own anchor, and the pair shares a deletion
    variant with one deletion in the anchor. For two edits, this yields a few buckets per character of a text.
    """
    texts = entries.drop("bucket", "spare").distinct()
    last_start = greatest(length("text") - ANCHOR_CHARS + 1, lit(1))
    ngrams = texts.withColumn("start", explode(sequence(lit(1), last_start)))
    ngrams = ngrams.withColumn(
        "piece", substring("text", col("start"), ANCHOR_CHARS)
    ).drop("text")
    ngram_counts = salted_join(
        ngrams.select("id", "start", "piece"),
        count_by_key(ngrams, "piece"),
        "piece",
        row_id="id",
    )
    anchors = ngram_counts.groupBy("id").agg(
        F.min(struct("n_rows", "start", "piece")).alias("anchor")
    )
    anchored = texts.join(materialize(anchors, "anchors"), "id")
    return union_by_name(
        [
            anchored.withColumn("bucket", xxhash64("anchor.piece", "is_left")),
            ngrams.withColumn("bucket", xxhash64("piece", ~col("is_left"))),
            _with_deletions(anchored, max_edits).withColumn("bucket", xxhash64("text")),
        ]
    )


def _with_deletions(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate variants of each ``text`` by deleting at most one anchor character and ``max_edits - 1`` others."""

    def explode_deletions(df: DataFrame, positions: Column) -> DataFrame:
        # The position after the last character represents no deletion.
        df = df.withColumn(
            "position", explode(array_union(positions, array(length("text") + 1)))
        )
        return df.withColumn("text", overlay("text", lit(""), "position", 1))

    start = col("anchor.start")
    variants = explode_deletions(
        texts, sequence(start, start + ANCHOR_CHARS - 1)
    ).withColumn("position", lit(1))
    for _ in range(max_edits - 1):
        variants = explode_deletions(variants, sequence("position", length("text") + 1))
    return variants
