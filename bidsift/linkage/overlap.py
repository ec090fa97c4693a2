"""Exact set-similarity join on text trigrams that avoids an all-pairs comparison.

Each text has a slack: the number of its trigrams that may be missing from a match. With trigrams sorted by
ascending frequency, the first one a matching pair shares is among the first ``slack + 1`` of each text, so
only those are used as bucket keys (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).

There are few distinct trigrams, so buckets grow with the data. Oversized buckets are split, never truncated:
each member is assigned to one sub-bucket for every trigram that could be the next shared one, given its
remaining slack. Within a bucket, trigram bitmasks prune nearly all non-matching pairs in the join condition,
so they are never emitted.

Splitting cannot separate a family of texts that share a long common substring. Buckets that are still oversized
after a few splits are therefore passed to the caller, which re-buckets them using its own match criteria.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    xxhash64,
)

from bidsift.functions.evaluation import with_pushdown_barrier
from bidsift.operators.skew import find_hot_keys, count_by_key, salted_join
from bidsift.operators.tallies import union_by_name
from bidsift.session import Batches, map_batches, materialize, spread

# Trigrams are hashed to this many codes to bound the size of the broadcast counts. Collisions only add candidates.
TRIGRAM_CODES = 2**18
MASKS = ("mask0", "mask1", "mask2", "mask3")
MEMBER_COLUMNS = ("id", "size", "slack", "spare", *MASKS)
MAX_SPLITS = 4
# Shuffling one more bucket entry costs about as much as comparing this many masks.
COMPARISONS_PER_ENTRY = 60
# Salting replicates all of a bucket's right-side rows once per salt value.
MIN_LANE_SIZE = 2_000


def trigrams(text: Column | str) -> Column:
    """Return the distinct three-character substrings of a text, or an empty array if it is too short."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))"), 1))


def overlapping_pairs(
    texts: DataFrame,
    own_trigrams: Column,
    left_slack: Column,
    right_slack: Column,
    finer_buckets: Callable[[DataFrame], DataFrame],
    may_pair: Column | None = None,
    comparisons_per_entry: float = COMPARISONS_PER_ENTRY,
) -> DataFrame:
    """Return candidate pairs of different texts, ``left`` and ``right``, that are within both slacks.

    ``texts`` must have a unique ``text`` column and is read several times, so it should be materialized. The
    trigram and slack expressions are evaluated on its columns, and the slacks may also reference ``size``, the
    text's trigram count. A null slack excludes a text from that side of the join.

    ``finer_buckets`` assigns new ``bucket`` values to the entries of buckets that remain oversized. Its input
    includes ``text`` and the remaining slack, ``spare``. ``may_pair`` is an optional extra predicate on
    ``left_size``, ``right_size`` and ``most_shared``, an upper bound on the number of shared trigrams.
    """
    texts = texts.withColumn("id", xxhash64("text"))
    sides = array(_side_struct(True, left_slack), _side_struct(False, right_slack))
    tokenized = spread(texts, "id").withColumn(
        "trigrams", with_pushdown_barrier(own_trigrams)
    )
    tokenized = tokenized.withColumn("size", array_size("trigrams")).withColumn(
        "sides", sides
    )
    profiles = materialize(_build_profiles(tokenized), "trigram-profiles")

    entries, oversized = _bucket_entries(profiles, comparisons_per_entry)
    if not oversized.isEmpty():
        skewed_entries = (
            entries.join(oversized, "bucket", "left_semi")
            .drop("rest")
            .join(texts.select("id", "text"), "id")
        )
        rebucketed = finer_buckets(
            spread(materialize(skewed_entries, "text-families"), "id")
        ).withColumn("spare", col("slack"))
        rebucketed = materialize(
            rebucketed.select("bucket", "is_left", *MEMBER_COLUMNS), "finer-entries"
        )
        entries = union_by_name(
            [entries.join(oversized, "bucket", "left_anti"), rebucketed]
        )
        oversized = count_by_key(rebucketed.where("is_left"), "bucket")
    left = entries.where("is_left").select("bucket", *_prefixed_member_columns("left"))
    right = entries.where(~col("is_left")).select(
        "bucket", *_prefixed_member_columns("right")
    )
    left_missing = _min_missing_trigrams("left", "right")
    right_missing = _min_missing_trigrams("right", "left")
    pairs = (
        salted_join(
            left,
            right,
            "bucket",
            row_id="left_id",
            hot=find_hot_keys(oversized, MIN_LANE_SIZE),
        )
        .where(
            (left_missing <= col("left_slack")) & (right_missing <= col("right_slack"))
        )
        .withColumn(
            "most_shared",
            least(col("left_size") - left_missing, col("right_size") - right_missing),
        )
        .where(lit(True) if may_pair is None else may_pair)
        .where(col("left_id") != col("right_id"))
        .select("left_id", "right_id")
        .distinct()
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            texts.select("id", "text").toDF(f"{side}_id", side), f"{side}_id"
        )
    return pairs.select("left", "right")


def _side_struct(is_left: bool, slack: Column) -> Column:
    return struct(lit(is_left).alias("is_left"), slack.cast("int").alias("slack"))


def _build_profiles(texts: DataFrame) -> DataFrame:
    """Build one row per text and side, with its bitmasks and the rarest-first trigram prefix to bucket on, ``rest``."""
    codes = transform(
        "trigrams", lambda trigram: pmod(F.hash(trigram), lit(TRIGRAM_CODES))
    )
    encoded = texts.select(
        "id", "size", "sides", coalesce(codes, array()).alias("codes")
    )
    encoded = materialize(encoded, "trigram-codes")
    counts = (
        encoded.select(explode("codes").alias("code")).groupBy("code").count().toArrow()
    )
    codes_by_frequency = counts.sort_by(
        [("count", "ascending"), ("code", "ascending")]
    )["code"].to_numpy()
    ranks = np.zeros(TRIGRAM_CODES, np.int32)
    ranks[codes_by_frequency] = np.arange(len(codes_by_frequency))

    fields = [
        encoded.drop("codes").schema.toDDL(),
        "tokens array<bigint>",
        *(f"{name} bigint" for name in MASKS),
    ]
    # Append the same padding tokens to every text so that matches with very few shared trigrams survive splits.
    padding = sequence(lit(-1).cast("bigint"), lit(-1 - MAX_SPLITS))
    return (
        map_batches(encoded, partial(_rank_trigrams, ranks), ", ".join(fields))
        .withColumn("tokens", concat("tokens", padding))
        .select("id", "size", "tokens", *MASKS, inline("sides"))
        .where(isnotnull("slack"))
        .withColumns(
            {
                "bucket": lit(0).cast("bigint"),
                "spare": col("slack"),
                "rest": F.slice("tokens", 1, col("slack") + 1 + MAX_SPLITS),
            }
        )
        .drop("tokens")
    )


def _rank_trigrams(ranks: np.ndarray, batches: Batches) -> Batches:
    """Replace each text's ``codes`` with their distinct ranks in ascending order (``tokens``) and their bitmasks."""
    for batch in batches:
        codes = batch["codes"].flatten().to_numpy().astype(np.int64)
        row_indices = np.repeat(
            np.arange(len(batch), dtype=np.int64),
            batch["codes"].value_lengths().to_numpy(),
        )
        masks = np.zeros((len(MASKS), len(batch)), np.int64)
        np.bitwise_or.at(
            masks, ((codes >> 6) % len(MASKS), row_indices), 1 << (codes % 64)
        )
        sorted_keys = np.sort(row_indices * TRIGRAM_CODES + ranks[codes])
        row_indices, tokens = np.divmod(
            sorted_keys[np.diff(sorted_keys, prepend=-1) > 0], TRIGRAM_CODES
        )
        offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        passthrough = {
            name: batch[name] for name in batch.schema.names if name != "codes"
        }
        yield pa.record_batch(
            {
                **passthrough,
                "tokens": pa.ListArray.from_arrays(offsets, tokens),
                **dict(zip(MASKS, masks)),
            }
        )


def _bucket_entries(
    profiles: DataFrame, comparisons_per_entry: float
) -> tuple[DataFrame, DataFrame]:
    """Return the final bucket entries and the left row counts of buckets still oversized after the last split."""
    finalized = []
    entries = _split_buckets(profiles)
    oversized = _find_oversized_buckets(entries, comparisons_per_entry)
    while len(finalized) < MAX_SPLITS and not oversized.isEmpty():
        finalized.append(entries.join(oversized, "bucket", "left_anti"))
        entries = _split_buckets(
            materialize(
                entries.join(oversized, "bucket", "left_semi"), "crowded-entries"
            )
        )
        oversized = _find_oversized_buckets(entries, comparisons_per_entry)
    return union_by_name([*finalized, entries]), oversized


def _split_buckets(entries: DataFrame) -> DataFrame:
    """Emit one entry per trigram that could be the next shared one. Each skipped trigram decrements ``spare``."""
    next_tokens = posexplode(F.slice("rest", 1, col("spare") + 1)).alias(
        "skipped", "token"
    )
    updated_columns = {
        "bucket": xxhash64("bucket", "token"),
        "spare": col("spare") - col("skipped"),
        "rest": F.slice("rest", col("skipped") + 2, array_size("rest")),
    }
    return (
        entries.select("*", next_tokens)
        .withColumns(updated_columns)
        .drop("skipped", "token")
    )


def _find_oversized_buckets(
    entries: DataFrame, comparisons_per_entry: float
) -> DataFrame:
    """Return buckets that are cheaper to split than to compare pairwise, with their left row count as ``n_rows``."""
    bucket_stats = entries.groupBy("bucket").agg(
        count_if("is_left").alias("n_rows"),
        count_if(~col("is_left")).alias("n_right"),
        F.sum(col("spare") + 1).alias("entries_if_split"),
    )
    comparisons = col("n_rows").cast("double") * col("n_right")
    oversized = bucket_stats.where(
        comparisons > col("entries_if_split") * comparisons_per_entry
    )
    return materialize(oversized.select("bucket", "n_rows"), "crowded-buckets")


def _prefixed_member_columns(side: str) -> list[Column]:
    return [col(name).alias(f"{side}_{name}") for name in MEMBER_COLUMNS]


def _min_missing_trigrams(own: str, other: str) -> Column:
    """Return a lower bound on the number of trigrams on the ``own`` side that are missing from ``other``.

    Each bit set only in the ``own`` mask implies a missing trigram. In the first bucket that a pair shares, so does
    each skipped trigram.
    """
    exclusive_bits = (
        col(f"{own}_{mask}").bitwiseAND(bitwise_not(f"{other}_{mask}"))
        for mask in MASKS
    )
    skipped = col(f"{own}_slack") - col(f"{own}_spare")
    return greatest(
        sum(map(bit_count, exclusive_bits)),
        skipped,
        col(f"{own}_size") - col(f"{other}_size"),
    )
