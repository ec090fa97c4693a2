"""Joins that keep partitions balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from bidsift.operators.ranking import SortOrder, top_n_per_group
from bidsift.session import get_broadcast_threshold, get_shuffle_partitions

SALT_BUCKETS_PER_PARTITION = 16
_FIELD_BYTES = 16


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    """Count the rows per non-null key, as ``n_rows``."""
    return df.where(isnotnull(key)).groupBy(key).agg(count("*").alias("n_rows"))


def is_unique_key(df: DataFrame, row_id: str) -> bool:
    """Check that the ``row_id`` column has no nulls or duplicates."""
    return (
        df.groupBy(row_id).count().where(isnull(row_id) | (col("count") > 1)).isEmpty()
    )


def find_hot_keys(key_counts: DataFrame, min_bucket_size: int = 16) -> DataFrame:
    """Return the keys in a ``count_by_key`` result that need multiple salt buckets, with that number in ``_lanes``.

    A salt bucket is a fixed fraction of an average shuffle partition. There are fewer hot keys than salt buckets at
    any data volume, so they can always be broadcast. Each bucket needs a copy of the key's lookup rows, so
    ``min_bucket_size`` limits replication.
    """
    total_rows = key_counts.select(F.sum("n_rows")).scalar()
    num_buckets = ceil(
        col("n_rows")
        / greatest(total_rows / _total_salt_buckets(key_counts), lit(min_bucket_size))
    )
    return (
        key_counts.withColumn("_lanes", num_buckets)
        .where(col("_lanes") > 1)
        .drop("n_rows")
    )


def _total_salt_buckets(df: DataFrame) -> int:
    return SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    *,
    row_id: str,
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed DataFrame to a lookup with few rows per key, when either side may be too large to broadcast.

    Rows with a hot key are salted by a hash of ``row_id``, and the matching lookup rows are replicated
    once per salt bucket. Other keys are not replicated, and null keys are spread across all buckets. The result
    equals a plain inner or left join. ``hot`` (see ``find_hot_keys``) only sets the bucket counts, so an estimate
    from a cheaper source is sufficient.
    """
    hot = broadcast(find_hot_keys(count_by_key(df, join_key)) if hot is None else hot)
    num_buckets = coalesce("_lanes", lit(1))
    salt = pmod(
        xxhash64(row_id),
        when(isnull(join_key), _total_salt_buckets(df)).otherwise(num_buckets),
    )
    salted_df = df.join(hot, join_key, "left").withColumn("_lane", salt).drop("_lanes")
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    replicated_lookup = (
        lookup.join(hot, join_key, "left").withColumn("_lane", all_salts).drop("_lanes")
    )
    return salted_df.join(replicated_lookup, [join_key, "_lane"], how).drop("_lane")


def join_preserving_buckets(
    bucketed_df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    *,
    row_id: str,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Left join a lookup onto a wide table bucketed by ``row_id``, without shuffling the wide rows.

    The lookup is scanned first to estimate its size, so it should also be materialised. A small lookup is broadcast.
    For a large one, only row ids and join keys are shuffled, and the matches are joined back on ``row_id``.
    If ``row_id`` has nulls or duplicates, the full rows are shuffled instead.
    When chaining these joins, pass the original bucketed table as ``keys`` to avoid recomputing the earlier join.
    """
    keys = (bucketed_df if keys is None else keys).select(row_id, join_key)
    row_bytes = sum(
        _FIELD_BYTES + zeroifnull(octet_length(col(name).cast("string")))
        for name in lookup.columns
    )
    if (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= get_broadcast_threshold(
        bucketed_df.sparkSession
    ):
        return bucketed_df.join(broadcast(lookup), join_key, "left")
    if not is_unique_key(keys, row_id):
        return salted_join(bucketed_df, lookup, join_key, row_id=row_id, how="left")
    matches = salted_join(keys, lookup, join_key, row_id=row_id).drop(join_key)
    return bucketed_df.join(matches.hint("shuffle_hash"), row_id, "left")


def find_top_peers(
    df: DataFrame,
    key: str,
    *,
    row_id: str,
    order: SortOrder,
    limit: int,
    show: Sequence[str],
) -> DataFrame:
    """Return the rows that share a key with other rows, adding ``n_peers`` and the top ``limit`` ``peers``.

    Each peer is a struct of ``row_id`` and the ``show`` columns. No pairwise self-join is needed: the top
    ``limit + 1`` rows of a group include the top ``limit`` peers of every row in it. ``df`` is
    read several times, so it should be materialised.
    """
    key_counts = count_by_key(df, key)
    top_rows = (
        top_n_per_group(df, [key], order, limit + 1)
        .groupBy(key)
        .agg(sort_array(collect_list(struct("rank_no", row_id, *show))).alias("peers"))
    )
    peer_groups = top_rows.join(key_counts.where(col("n_rows") > 1), key)
    peers_excluding_self = F.filter("peers", lambda peer: peer[row_id] != col(row_id))
    return (
        salted_join(df, peer_groups, key, row_id=row_id, hot=find_hot_keys(key_counts))
        .withColumns(
            {
                "n_peers": col("n_rows") - 1,
                "peers": F.slice(peers_excluding_self, 1, limit),
            }
        )
        .drop("n_rows")
    )
