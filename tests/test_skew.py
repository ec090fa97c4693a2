"""Tests that rankings and joins return complete results and keep partitions balanced under data skew."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from bidsift.operators import skew
from bidsift.operators.ranking import first_per_group, rank_by_measures, top_n_per_group
from tests.compare import to_multiset

N_ROWS = 60_000


@pytest.fixture
def lopsided(spark):
    """Return skewed data: half the rows share a hot key, a quarter have a null key, and the rest form small groups."""
    id_col = col("id")
    key = when(id_col % 2 == 0, "hot").when(
        id_col % 4 == 1, (id_col % 9_000).cast("string")
    )
    return spark.range(0, N_ROWS, numPartitions=12).select(
        "id", key.alias("key"), (F.hash("id") % 50).alias("score")
    )


def groups_in_order(df):
    groups = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: (-row.score, row.id)):
        groups[row.key].append(row.id)
    return groups


@pytest.mark.parametrize("limit", [1, 3, 1_500])
def test_top_n_per_group_matches_full_sort(lopsided, limit):
    ranked_df = top_n_per_group(lopsided, ["key"], [desc("score"), "id"], limit).select(
        "key", "rank_no", "id"
    )
    groups = groups_in_order(lopsided)
    expected_rows = [
        (key, rank, row_id)
        for key, ids in groups.items()
        for rank, row_id in enumerate(ids[:limit], 1)
    ]
    assert to_multiset(ranked_df) == dict.fromkeys(expected_rows, 1)


def test_first_per_group_returns_top_ranked_row(lopsided):
    first_df = first_per_group(lopsided, ["key"], [desc("score"), "id"]).select(
        "key", "id"
    )
    assert to_multiset(first_df) == {
        (key, ids[0]): 1 for key, ids in groups_in_order(lopsided).items()
    }


@pytest.mark.parametrize("limit", [None, 3])
def test_rank_by_measures_sorts_nulls_last(spark, limit):
    df = spark.createDataFrame(
        [("a", None, 5), (None, 0.1, 5), ("c", 0.2, 1)],
        "name string, share double, n long",
    )
    ranked_df = rank_by_measures(df, ["share", "n"], "name", limit).orderBy(
        "rank_by", "rank_no"
    )
    assert [row.name for row in ranked_df.collect()] == ["a", None, "c", "c", None, "a"]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(lopsided, how):
    lookup_df = (
        lopsided.where("id < 5000").groupBy("key").agg(F.max("id").alias("last"))
    )
    joined_df = skew.salted_join(lopsided, lookup_df, "key", row_id="id", how=how)
    assert to_multiset(joined_df) == to_multiset(lopsided.join(lookup_df, "key", how))


@pytest.mark.parametrize("scale", [1_000, 10**9])
def test_hot_key_threshold_scales_with_partition_size(spark, scale):
    n_rows = when(col("id") == 0, 5_000 * scale).otherwise(scale)
    hot_keys_df = skew.find_hot_keys(spark.range(5_001).withColumn("n_rows", n_rows))
    assert to_multiset(hot_keys_df) == {
        (0, skew.SALT_BUCKETS_PER_PARTITION * 8 // 2): 1
    }


def test_salted_join_distributes_hot_and_null_keys_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    df = session.range(600_000).withColumn("key", when(col("id") % 3 > 0, "hot"))
    lookup_df = session.range(1).select(lit("hot").alias("key"))
    joined_df = skew.salted_join(df, lookup_df, "key", row_id="id", how="left")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 2 * 600_000 / 16


def test_find_top_peers_matches_brute_force(lopsided):
    peers_df = skew.find_top_peers(
        lopsided,
        "key",
        row_id="id",
        order=[desc("score"), "id"],
        limit=2,
        show=["score"],
    )
    expected_peers = {
        row_id: (
            len(ids) - 1,
            [peer_id for peer_id in ids[:3] if peer_id != row_id][:2],
        )
        for key, ids in groups_in_order(lopsided).items()
        if key is not None and len(ids) > 1
        for row_id in ids
    }
    assert {
        row.id: (row.n_peers, [peer.id for peer in row.peers])
        for row in peers_df.collect()
    } == expected_peers
