"""Pack documents into fixed-length training sequences that each match the target mixture of sources.

Each source's documents form a token queue, ordered pseudo-randomly by a hash of id and content.
A distributed prefix sum computes each document's position in its queue. Each task then runs the deficit
round-robin schedule from ``round_robin`` for only the windows that its documents span. Token ids are shuffled once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_get,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from bidsift.llm.arrays import RaggedArray
from bidsift.llm.batches import map_texts, slice_batches
from bidsift.llm.corpus import look_up, select_texts
from bidsift.llm.round_robin import Fork, Phase, plan_phases, turns
from bidsift.llm.token_ids import with_token_ids
from bidsift.operators.skew import find_hot_keys, count_by_key, salted_join
from bidsift.session import Batches, materialize, get_shuffle_partitions

_BUCKET_TOKENS = 1 << 20
_FAN_IN_BITS = 14
_HASH_BITS = 63
_PIECES_SCHEMA = """
    doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary
"""


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    mixture: Mapping[str, float] | None = None,
    word_by_word: bool = True,
) -> DataFrame:
    """Append ``end_id`` to each document and split it into pieces that fill sequences of ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``source``, ``start`` (within the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (within the sequence) and ``ids`` (little-endian 32-bit integers). Every token belongs
    to exactly one piece, and only the last sequence can be short. Piece length is limited by the source's share of a
    window, so this works best with a few large sources.

    ``mixture`` maps sources to their target share of each window. Unlisted sources split the remainder in proportion
    to their token counts, so by default every window matches the corpus distribution. When a source is exhausted, its
    share is redistributed to the others. Any number of sources is supported, including null, and each stays within a
    few tokens of its cumulative target.

    A null or empty text produces only ``end_id``. Each text is loaded in full by one task, regardless of its length.
    Duplicate rows and null ids are packed normally, and empty input produces no pieces. Disable ``word_by_word`` for
    tokenizers whose tokens can span word boundaries.
    """
    mixture = dict(mixture or {})
    if window < 1:
        raise ValueError("window must be positive")
    if (
        any(share <= 0 for share in mixture.values())
        or round(sum(mixture.values()), 9) > 1
    ):
        raise ValueError(
            "the shares of a mixture must be positive and add up to at most 1"
        )
    tokens, dtype = with_token_ids(
        select_texts(docs, col("source").cast("string")),
        tokenizer_file,
        end_id,
        word_by_word,
    )
    # Sources in the mixture get queue ids -1, -2, etc. Others get a hash whose bits encode a path in the fork tree.
    mixture_index = array_position(
        lit(list(mixture)).cast("array<string>"), col("source")
    )
    queue = when(mixture_index > 0, -mixture_index).otherwise(_shuffle_hash("source"))
    tokens = materialize(
        tokens.withColumns(
            {"queue": queue, "lot": _shuffle_hash("doc_id", "source", "ids")}
        ),
        "token-ids",
    )

    queue_sizes = materialize(
        tokens.groupBy("queue").agg(F.sum("n_tokens").alias("n_tokens")), "queue-sizes"
    )
    tokens_by_queue = dict(
        queue_sizes.groupBy(least("queue", lit(0))).agg(F.sum("n_tokens")).collect()
    )
    totals = [
        tokens_by_queue.get(-index, 0) for index in (*range(1, len(mixture) + 1), 0)
    ]
    phases = plan_phases(
        totals,
        [*mixture.values(), max(0.0, round(1 - sum(mixture.values()), 9))],
        window,
    )

    n_buckets = max(
        max(totals) // _BUCKET_TOKENS, 4 * get_shuffle_partitions(docs.sparkSession)
    )
    positioned = _with_positions(
        _salt_duplicates(tokens), _build_forks(queue_sizes), n_buckets.bit_length()
    )
    return map_texts(
        positioned,
        partial(_split_into_pieces, phases, len(mixture), dtype),
        _PIECES_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``n_tokens``, ``ids`` and piece start ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        ids.alias("ids"),
        col("pieces.offset").alias("offsets"),
    )


def _shuffle_hash(*columns: str) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 64 - _HASH_BITS)


def _build_forks(queue_sizes: DataFrame) -> DataFrame:
    """Return the ``forks`` of each hashed ``queue``, root first: the bits where its hash diverges from the others."""
    path_nodes = (
        queue_sizes.where("queue >= 0")
        .selectExpr("*", f"explode(sequence(0, {_HASH_BITS - 1})) AS bit")
        .withColumns(
            {
                "node": expr(
                    "struct(-bit AS depth, shiftright(queue, bit + 1) AS path)"
                ),
                "is_first": bit_get("queue", "bit") == 0,
            }
        )
    )
    node_totals = path_nodes.groupBy("node").agg(
        F.sum(when(col("is_first"), col("n_tokens"))).alias("first_tokens"),
        F.sum("n_tokens").alias("all_tokens"),
    )
    fork_nodes = salted_join(
        path_nodes,
        node_totals.where("first_tokens < all_tokens"),
        "node",
        row_id="queue",
    )
    fork = struct(
        "node", struct("first_tokens", "all_tokens", "is_first").alias("fork")
    )
    return materialize(
        fork_nodes.groupBy("queue").agg(
            sort_array(collect_list(fork))["fork"].alias("forks")
        ),
        "forks",
    )


def _salt_duplicates(tokens: DataFrame) -> DataFrame:
    """Salt heavily duplicated rows, which would otherwise share a ``lot`` sort key and skew a single task.

    The duplicates are collapsed to a count, then expanded again with a new hash for each copy.
    """
    hot_keys = broadcast(
        materialize(find_hot_keys(count_by_key(tokens, "lot")), "hot-lots")
    )
    if hot_keys.isEmpty():
        return tokens
    duplicate_counts = (
        tokens.join(hot_keys, "lot")
        .groupBy(*tokens.columns, "_lanes")
        .agg(count("*").alias("n_copies"))
    )
    salted = duplicate_counts.withColumn("lane", explode(sequence(lit(1), "_lanes")))
    salted = salted.repartition(
        get_shuffle_partitions(tokens.sparkSession), "lot", "lane"
    )
    copies = salted.withColumn("copy", explode(sequence("lane", "n_copies", "_lanes")))
    rehashed = copies.withColumn("lot", _shuffle_hash("lot", "copy")).select(
        *tokens.columns
    )
    return tokens.join(hot_keys, "lot", "left_anti").unionByName(rehashed)


def _with_positions(tokens: DataFrame, forks: DataFrame, bucket_bits: int) -> DataFrame:
    """Add each document's queue ``position`` and ``forks``. Buckets are contiguous ranges of the sort key."""
    bucketed = tokens.withColumn("bucket", shiftright("lot", _HASH_BITS - bucket_bits))
    bucket_starts = look_up(
        _bucket_starts(bucketed, bucket_bits),
        forks,
        "queue",
        row_id="bucket",
        how="left",
    )
    return _prefix_sums(bucketed, ["lot", "doc_id", "ids"], bucket_starts).drop(
        "lot", "bucket"
    )


def _prefix_sums(
    df: DataFrame, order_by: list[str], bucket_starts: DataFrame | None
) -> DataFrame:
    """Add ``position``: the exclusive prefix sum of token counts within a bucket, plus the bucket's start offset."""
    bucket_window = (
        Window.partitionBy("queue", "bucket")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    positioned = df.withColumn(
        "position", F.sum("n_tokens").over(bucket_window) - col("n_tokens")
    )
    if bucket_starts is None:
        return positioned
    positioned = positioned.join(bucket_starts, ["queue", "bucket"])
    return positioned.withColumn(
        "position", col("position") + col("bucket_start")
    ).drop("bucket_start")


def _bucket_starts(df: DataFrame, bucket_bits: int) -> DataFrame:
    """Compute each bucket's starting token offset with recursive prefix sums over coarser parent buckets."""
    buckets = df.groupBy("queue", col("bucket").alias("part")).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    buckets = buckets.withColumn("bucket", shiftright("part", _FAN_IN_BITS))
    parent_starts = (
        _bucket_starts(buckets, bucket_bits - _FAN_IN_BITS)
        if bucket_bits > _FAN_IN_BITS
        else None
    )
    starts = _prefix_sums(buckets, ["part"], parent_starts).select(
        "queue", "part", "position"
    )
    return starts.toDF("queue", "bucket", "bucket_start")


def _split_into_pieces(
    phases: Sequence[Phase], n_named: int, dtype: str, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, "ids"):
        ids = RaggedArray.of(batch["ids"], dtype)
        queues = batch["queue"].to_numpy()
        doc_starts = batch["position"].to_numpy()
        doc_ends = doc_starts + ids.lengths
        run_bounds = (
            np.flatnonzero(
                (queues[1:] != queues[:-1]) | (doc_starts[1:] != doc_ends[:-1])
            )
            + 1
        )
        pieces = []
        for start, stop in pairwise([0, *run_bounds, len(batch)]):
            queue = n_named if queues[start] >= 0 else -1 - int(queues[start])
            forks = [Fork(**fork) for fork in batch["forks"][start].as_py() or ()]
            positions, windows, offsets = turns(
                phases, queue, int(doc_starts[start]), int(doc_ends[stop - 1]), forks
            )
            split_points = np.union1d(doc_starts[start:stop], positions[1:])
            turn = np.searchsorted(positions, split_points, "right") - 1
            row = (
                start
                + np.searchsorted(doc_starts[start:stop], split_points, "right")
                - 1
            )
            pieces.append(
                [
                    row,
                    split_points - doc_starts[row],
                    windows[turn],
                    offsets[turn] + split_points - positions[turn],
                ]
            )
        rows, piece_starts, windows, offsets = np.concatenate(pieces, axis=1)
        piece_tokens = RaggedArray(
            ids.values.astype("<u4"),
            np.append(ids.bounds[rows] + piece_starts, len(ids.values)),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "source": batch["source"].take(rows),
                "start": piece_starts,
                "length": piece_tokens.lengths,
                "doc_tokens": ids.lengths[rows],
                "sequence_id": windows,
                "offset": offsets,
                "ids": piece_tokens.to_binary(),
            }
        )
