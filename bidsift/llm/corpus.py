"""Helpers for reading corpus tables and joining filter decisions back to the full rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    isnull,
    lit,
    min_by,
    octet_length,
    struct,
    xxhash64,
)

from bidsift.operators.skew import find_hot_keys, salted_join
from bidsift.session import materialize

BROADCAST_SETTING = "spark.bidsift.llm.broadcastBytes"
BROADCAST_BYTES = 32 << 20
N_FOLDS = 5
_FIELD_BYTES = 16


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{str(base_dir).rstrip('/')}/{table}.parquet")


def or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (with nulls replaced by empty strings) and any extra columns."""
    return docs.select(col("doc_id").cast("long"), or_empty("text"), *extra_cols)


def in_fold(fold: int) -> Column:
    """Return whether a document is in the given fold of five, by the CRC-32 of its ID string. Null IDs match none."""
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(fold)


def doc_key() -> Column:
    """Build a non-null composite key of ID and text hash, to distinguish documents with null or duplicate IDs."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(or_empty("text")).alias("text_hash"),
    )


def look_up(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    *,
    row_id: str,
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join a lookup table, avoiding a shuffle of the wide rows in ``df`` where possible.

    Estimating the lookup's size triggers an action, so it should be materialized first. It is broadcast if it fits in
    ``spark.bidsift.llm.broadcastBytes``; otherwise ``salted_join`` shuffles both sides. The result is the same.
    """
    row_bytes = sum(
        _FIELD_BYTES + octet_length(or_empty(column)) for column in lookup.columns
    )
    lookup_bytes = lookup.agg(F.sum(row_bytes)).first()[0] or 0
    if lookup_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES))
    ):
        return df.join(broadcast(lookup), join_key, how)
    return salted_join(df, lookup, join_key, row_id=row_id, how=how, hot=hot)


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as ``kept``, with all their columns.

    ``decisions`` has a ``doc_key`` for each row. Among rows with the same ID and text, all, one or none may be kept.
    """
    decisions_by_key = decisions.groupBy("doc_key").agg(
        bool_or("kept").alias("kept"),
        bool_and("kept").alias("all_kept"),
        count("*").alias("n_rows"),
    )
    keys_with_drops = materialize(
        decisions_by_key.where("NOT all_kept").drop("all_kept"), "exceptions"
    )
    keyed_docs = docs.select(doc_key().alias("doc_key"), struct("*").alias("row"))
    keyed_docs = keyed_docs.withColumn("spelt_out", col("row").cast("string"))
    hot_keys = find_hot_keys(keys_with_drops.drop("kept"))
    joined = look_up(
        keyed_docs,
        keys_with_drops.drop("n_rows"),
        "doc_key",
        row_id="spelt_out",
        how="left",
        hot=hot_keys,
    )
    kept_docs = joined.where(isnull("kept")).select("row")
    if not keys_with_drops.where("kept").isEmpty():
        kept_docs = kept_docs.union(
            joined.where("kept")
            .groupBy("doc_key")
            .agg(min_by("row", "spelt_out"))
            .drop("doc_key")
        )
    return kept_docs.select("row.*")
