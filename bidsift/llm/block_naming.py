"""Exact deduplication by deterministic block naming.

Texts are split into fixed-size blocks. Sorting assigns each distinct block a unique integer ID, called its name.
Adjacent names are then paired and named in the same way, level by level, until each text is reduced to a single
root name. Hashes only partition the blocks and are never used to compare them, so identities cannot collide.
Sort keys are bounded by the block size regardless of text length.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    dense_rank,
    isnotnull,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from bidsift.llm.arrays import RaggedArray, positions_within_rows
from bidsift.llm.batches import map_texts, slice_batches
from bidsift.llm.corpus import doc_key, select_texts
from bidsift.llm.words import is_space
from bidsift.operators.skew import salted_join
from bidsift.session import Batches, materialize, scratch_dir

_DOC_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
_UNITS_SCHEMA = f"doc_key {_DOC_KEY_TYPE}, position long, width long, content binary"
_LEADER_FIELD = f"leader struct<doc_key: {_DOC_KEY_TYPE}, position: long>"
_BLOCKS_SCHEMA = f"{_UNITS_SCHEMA}, n_chars int, digest binary, {_LEADER_FIELD}"
_RANK_BITS = 32
_SLICE_BYTES = 4 << 20


def exact_duplicates(
    docs: DataFrame, block_bytes: int = 1024, lanes: int = 1 << 20
) -> DataFrame:
    """Group documents whose texts are identical ignoring whitespace, and mark one per group to keep.

    Returns one row per input row with ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the text
    without whitespace), ``identity`` (a group ID valid only within this input) and ``doc_key``. The row with the most
    code points is kept, with ties broken by smallest ID, nulls last. Null, empty and blank texts form one group.
    Duplicate rows are all counted, but only one is kept. Empty input returns an empty result. A long text is held in
    memory in full only while it is split into blocks, and each doubling of its length adds one naming level.

    ``lanes`` is the number of independently sorted hash buckets. Neither it nor ``block_bytes`` affects the groups.
    """
    if block_bytes < 1 or not 0 < lanes < 1 << 31:
        raise ValueError("block_bytes must be positive, and lanes between 1 and 2**31")
    texts = (
        select_texts(docs)
        .select(doc_key().alias("doc_key"), "text")
        .sortWithinPartitions("doc_key")
    )
    levels = _build_name_levels(
        map_texts(
            texts,
            partial(_deduplicated_blocks, block_bytes=block_bytes),
            _BLOCKS_SCHEMA,
        ),
        lanes,
    )
    first_blocks = levels.where("depth = 0 AND position = 0").select(
        "doc_key", "n_chars", "digest", "row"
    )
    members = materialize(
        salted_join(first_blocks, _root_names(levels), "doc_key", row_id="row"),
        "identities",
    )

    doc_id = col("doc_key.doc_id")
    sort_key = struct(-col("n_chars"), doc_id.isNull(), doc_id.alias("doc_id"), "row")
    groups = members.groupBy("identity").agg(
        F.min(sort_key).alias("best"), count("*").alias("group_size")
    )
    return salted_join(members, groups, "identity", row_id="row").select(
        doc_id,
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("best.row")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "identity",
        "doc_key",
    )


def _build_name_levels(blocks: DataFrame, lanes: int) -> DataFrame:
    """Write the named blocks and each level of pairs above them to one table partitioned by ``depth``, and return it.

    A single scan and join can then resolve all levels, so the query plan does not grow with the longest text.
    """
    spark = blocks.sparkSession
    path = scratch_dir(spark, "names")
    named_blocks = _assign_names_by_rank(blocks, lanes)
    reader = spark.read.schema(f"{named_blocks.schema.toDDL()}, depth int")
    named_blocks.write.parquet(f"{path}/depth=0")
    max_width = reader.parquet(path).agg(F.max("width")).first()[0] or 1
    for depth in range((max_width - 1).bit_length()):
        pending = _resolve_names(
            reader.parquet(path).where(col("depth") == depth)
        ).where(col("width") > 1)
        pairs = map_texts(
            _pair_adjacent_names(pending),
            _deduplicate_units,
            f"{_UNITS_SCHEMA}, {_LEADER_FIELD}",
        )
        _assign_names_by_rank(pairs, lanes).write.parquet(f"{path}/depth={depth + 1}")
    return reader.parquet(path)


def _root_names(levels: DataFrame) -> DataFrame:
    """Return the ``identity`` of each ``doc_key``: the depth and name of its text's root."""
    roots = _resolve_names(levels).where(col("width") == 1)
    return roots.select(
        "doc_key", concat_ws(":", "depth", "name").alias("identity")
    ).distinct()


def _pair_adjacent_names(names: DataFrame) -> DataFrame:
    """Build the next level's units by pairing adjacent names. An unpaired last name forms its own unit."""
    left, right = (
        F.max(when(col("position") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    parent_cols = [
        shiftright("position", 1).alias("position"),
        shiftright(col("width") + 1, 1).alias("width"),
    ]
    pairs = names.groupBy("doc_key", *parent_cols).agg(
        concat_ws(",", left, right).cast("binary").alias("content")
    )
    return pairs.sortWithinPartitions("content", "doc_key", "position")


def _assign_names_by_rank(units: DataFrame, lanes: int) -> DataFrame:
    """Replace each unit's content with a ``name`` encoding its hash bucket (``lane``) and dense rank in that bucket."""
    is_leader = isnotnull("content")
    follower_lane = -1 - pmod(xxhash64("doc_key", "position", "leader"), lit(lanes))
    bucketed = units.withColumn(
        "lane",
        when(is_leader, pmod(xxhash64("content"), lit(lanes))).otherwise(follower_lane),
    )
    rank = dense_rank().over(Window.partitionBy("lane").orderBy("content"))
    named = bucketed.withColumn(
        "name", when(col("lane") >= 0, shiftleft("lane", _RANK_BITS) + rank)
    )
    return named.drop("content", "lane").withColumn(
        "row", monotonically_increasing_id()
    )


def _resolve_names(levels: DataFrame) -> DataFrame:
    """Return the units of the persisted levels with their names, joining each follower to its leader's name."""
    leaders = levels.where(isnotnull("name"))
    # Units of a duplicate input row have the same key and position as their leader, so they can be skipped.
    followers = levels.where(col("leader") != struct("doc_key", "position")).drop(
        "name"
    )
    followers = followers.join(
        leaders.select("depth", "leader", "name").distinct(), ["depth", "leader"]
    )
    columns = ["depth", "doc_key", "position", "width", "name"]
    return leaders.select(columns).union(followers.select(columns))


def _deduplicate_units(batches: Batches) -> Batches:
    """Null out duplicate content within each batch and point every unit to its first occurrence, the ``leader``.

    This limits skew: even a block shared by a third of all documents is sorted only once per batch. The input must
    be sorted so that a task retried after executor loss picks the same leaders.
    """
    for batch in batches:
        codes = batch["content"].dictionary_encode().indices.to_numpy()
        leader_idx = np.unique(codes, return_index=True)[1][codes]
        unit_keys = batch.select(["doc_key", "position"]).to_struct_array()
        content = pc.if_else(
            leader_idx == np.arange(len(batch)), batch["content"], None
        )
        columns = dict(zip(batch.column_names, batch.columns))
        yield pa.record_batch(
            {**columns, "content": content, "leader": unit_keys.take(leader_idx)}
        )


def _deduplicated_blocks(batches: Batches, block_bytes: int) -> Batches:
    return _deduplicate_units(
        _split_into_blocks(batch, block_bytes)
        for batch in slice_batches(batches, "text", _SLICE_BYTES)
    )


def _split_into_blocks(batch: pa.RecordBatch, block_bytes: int) -> pa.RecordBatch:
    """Remove whitespace and split each text into blocks. The first (possibly empty) carries the text's metadata."""
    texts = RaggedArray.of(batch["text"])
    stripped = texts.where(~is_space(texts.values))
    widths = np.maximum(1, -(-stripped.lengths // block_bytes))
    doc_idx = np.repeat(np.arange(len(batch)), widths)
    positions = positions_within_rows(widths)
    metadata_idx = pa.array(doc_idx, mask=positions > 0)
    return pa.record_batch(
        {
            "doc_key": batch["doc_key"].take(doc_idx),
            "position": positions,
            "width": widths[doc_idx],
            "content": stripped.cut(block_bytes).to_binary(),
            "n_chars": pc.utf8_length(batch["text"])
            .cast(pa.int32())
            .take(metadata_idx),
            "digest": pa.array(
                [sha256(text).digest() for text in stripped], pa.binary()
            ).take(metadata_idx),
        }
    )
