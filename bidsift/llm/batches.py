"""Pass text to Python in small Arrow batches to keep worker memory low relative to the executor heap."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from bidsift.llm.arrays import RaggedArray, chunk_row_ranges
from bidsift.session import Batches, map_batches

BATCH_BYTES = 4_000_000
SLICE_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``map_batches`` on wide rows, setting the session's Arrow batch size to ``BATCH_BYTES`` if it is unset."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, BATCH_BYTES)
    return map_batches(df, func, schema)


def slice_batches(
    batches: Batches, column: str, target_bytes: int = SLICE_BYTES
) -> Batches:
    """Yield batch slices that each hold about ``target_bytes`` bytes of ``column``.

    Python workers are reused across tasks, so unused Arrow memory is released to the OS after each batch.
    """
    for batch in batches:
        for start, stop in chunk_row_ranges(
            RaggedArray.of(batch[column]).bounds, target_bytes
        ):
            yield batch.slice(start, stop - start)
        pa.default_memory_pool().release_unused()
