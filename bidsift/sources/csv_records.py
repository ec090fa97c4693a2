"""Parallel record reader for CSV files of any size, with support for multiline fields.

Spark splits text files on line boundaries, but a task cannot tell whether its split starts inside a quoted field. The
first pass therefore tracks quote parity through each split for both initial states. Chaining these state transitions,
one small row per split, gives each split's actual initial state. The second pass then assembles lines into records.
Only records that span a split boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    substring,
    when,
)

from bidsift.session import Batches, map_batches

Split = tuple[str, int]

# Larger than any expected header. A longer first line is truncated and therefore fails validation.
HEADER_BYTES = 1024
# Only a leading quote opens a quoted field, and quotes inside it are doubled. Others are literal and don't affect parity.
_CELL = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_ENDS_OUTSIDE_QUOTES = rf"\A{_CELL}(?:,{_CELL})*+\z"
_SPLIT_COUNT_SETTING = "spark.sql.files.minPartitionNum"


@contextmanager
def fixed_splits(spark: SparkSession) -> Iterator[None]:
    """Pin file split boundaries within the context. By default, they change as executors are added or removed."""
    if spark.conf.get(_SPLIT_COUNT_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SPLIT_COUNT_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_SPLIT_COUNT_SETTING)


def read_records(
    spark: SparkSession, files: Sequence[str], line_end: str
) -> tuple[dict[str, str], DataFrame]:
    """Return each file's header and a DataFrame of unparsed ``record`` strings. Evaluate within ``fixed_splits``."""
    lines = spark.read.text(list(files), lineSep=line_end).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        col("value").cast("binary").alias("line"),
        (~col("value").rlike(_ENDS_OUTSIDE_QUOTES)).alias("opens"),
        (~concat(lit('"'), "value").rlike(_ENDS_OUTSIDE_QUOTES)).alias("stays_open"),
    )
    truncated_lines = lines.withColumn(
        "line", when(col("start") == 0, substring("line", 1, HEADER_BYTES))
    )
    schema = "file string, start long, first_line binary, opens boolean, stays_open boolean, ever_closes boolean"
    transitions = sorted(map_batches(truncated_lines, _outcomes, schema).collect())
    headers, origins, origin = {}, {}, None
    for file, start, first_line, opens, stays_open, ever_closes in transitions:
        if start == 0:
            headers[file], origin = first_line.decode(errors="replace"), None
        if origin is None:
            origin = start if opens else None
        else:
            origins[file, start] = origin
            origin = (start if ever_closes else origin) if stays_open else None

    schema = "file string, origin long, start long, record string"
    fragments = map_batches(
        lines, partial(_extract_record_fragments, origins, line_end.encode()), schema
    )
    if origins:
        sorted_fragments = sort_array(collect_list(struct("start", "record")))["record"]
        fragments_by_record = fragments.where(isnotnull("origin")).groupBy(
            "file", "origin"
        )
        reassembled = fragments_by_record.agg(
            array_join(sorted_fragments, line_end).alias("record")
        )
        fragments = fragments.where(isnull("origin")).unionByName(
            reassembled, allowMissingColumns=True
        )
    return headers, fragments.select("record").where(col("record") != "")


def _group_by_split(batches: Batches) -> Iterator[tuple[Split, Batches]]:
    def slice_by_split(batch: pa.RecordBatch) -> Batches:
        split_changed = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file", "start")
            )
        )
        offsets = [
            0,
            *(index + 1 for index in pc.indices_nonzero(split_changed).to_pylist()),
            len(batch),
        ]
        return (batch[start:stop] for start, stop in pairwise(offsets) if start < stop)

    chunks = (chunk for batch in batches for chunk in slice_by_split(batch))
    return groupby(
        chunks, lambda chunk: (chunk["file"][0].as_py(), chunk["start"][0].as_py())
    )


def _ends_inside_quotes(lines: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Flag lines that end inside quotes, using parity since the last line whose end state ignores its start state."""
    opens, stays_open = (
        lines[name].to_numpy(zero_copy_only=False) for name in ("opens", "stays_open")
    )
    parity = np.logical_xor.accumulate(opens & ~stays_open)
    last_sync_point = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(1, len(opens) + 1), 0)
    )
    return np.append(starts_in_quotes, opens ^ parity)[last_sync_point] ^ parity


def _outcomes(batches: Batches) -> Batches:
    for _, chunks in _group_by_split(batches):
        first_row = None
        opens = False
        stays_open = True
        ever_closes = False
        for chunk in chunks:
            first_row = first_row or chunk[:1]
            quote_mask = _ends_inside_quotes(chunk, stays_open)
            opens = _ends_inside_quotes(chunk, opens)[-1]
            stays_open = quote_mask[-1]
            ever_closes = ever_closes or not quote_mask.all()
        metadata = {
            "file": first_row["file"],
            "start": first_row["start"],
            "first_line": first_row["line"],
        }
        yield pa.record_batch(
            {
                **metadata,
                "opens": [opens],
                "stays_open": [stays_open],
                "ever_closes": [ever_closes],
            }
        )


def _extract_record_fragments(
    origins: Mapping[Split, int], line_end: bytes, batches: Batches
) -> Batches:
    """Yield each split's records. For fragments of a multi-split record, ``origin`` is its first split's offset."""

    def join_lines(
        split: Split, origin: int | None, lines: pa.Array, offsets: Sequence[int]
    ) -> pa.RecordBatch:
        records = pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines), line_end
        ).view(pa.string())
        metadata = {
            "file": split[0],
            "origin": pa.scalar(origin, pa.int64()),
            "start": split[1],
        }
        return pa.record_batch(
            {
                **{
                    name: pa.repeat(value, len(records))
                    for name, value in metadata.items()
                },
                "record": records,
            }
        )

    for split, chunks in _group_by_split(batches):
        origin, pending = origins.get(split), pa.array([], pa.binary())
        in_quotes = origin is not None
        in_leading_record = origin is not None or split[1] == 0
        for chunk in chunks:
            quote_mask, lines = _ends_inside_quotes(chunk, in_quotes), pa.concat_arrays(
                [pending, chunk["line"].cast(pa.binary())]
            )
            offsets = [0, *(np.flatnonzero(~quote_mask) + len(pending) + 1).tolist()]
            in_quotes = quote_mask[-1]
            pending = lines[offsets[-1] :]
            # A split may start with the header or with the remainder of a record from an earlier split.
            if in_leading_record and len(offsets) > 1:
                if origin is not None:
                    yield join_lines(split, origin, lines, offsets[:2])
                origin, in_leading_record, offsets = None, False, offsets[1:]
            yield join_lines(split, None, lines, offsets)
        if len(pending):
            yield join_lines(
                split,
                split[1] if origin is None else origin,
                pending,
                [0, len(pending)],
            )
