"""Repartitioning with reduced shuffle size for rows with many short string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    is_valid_utf8,
    isnull,
    split,
    transform,
    when,
)

SEPARATOR, NULL_MARK = "\x1f", "\x1e"


def repartition_packed(
    df: DataFrame, n_partitions: int, key: str, text_columns: Sequence[str]
) -> DataFrame:
    """Repartition by ``key``, packing ``text_columns`` into one delimited string for the shuffle.

    Each shuffled column adds per-row overhead, which is a large share of a short string's compressed size. Rows that
    would not round-trip, because they contain the separator, null marker or invalid UTF-8, fall back to an array.
    """
    text_array = array(*text_columns)
    concatenated = concat_ws(" ", *text_columns)
    is_packable = (
        is_valid_utf8(concatenated)
        & ~concatenated.contains(SEPARATOR)
        & ~concatenated.contains(NULL_MARK)
    )
    packed = df.withColumn(
        "_joined", when(is_packable, array_join(text_array, SEPARATOR, NULL_MARK))
    )
    shuffled = (
        packed.withColumn("_apart", when(isnull("_joined"), text_array))
        .drop(*text_columns)
        .repartition(n_partitions, key)
    )

    split_texts = transform(
        split("_joined", SEPARATOR), lambda text: when(text != NULL_MARK, text)
    )
    unpack_exprs = {
        name: f"_texts[{index}] AS `{name}`" for index, name in enumerate(text_columns)
    }
    unpacked = shuffled.withColumn("_texts", coalesce("_apart", split_texts))
    return unpacked.selectExpr(
        *(unpack_exprs.get(name, f"`{name}`") for name in df.columns)
    )
