"""Ingestion jobs for the scraper databases, the company register CSV and incremental deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField

from bidsift.operators import crosswalk, dedup, facts, staging
from bidsift.operators.tallies import union_with_labels
from bidsift.session import materialize, run_concurrently
from bidsift.sources.csv_files import read_register_csv
from bidsift.sources.schemas import AWARD_TABLES, NOTICE_TABLES
from bidsift.sources.snapshot import Snapshot
from bidsift.sources.sqlite_files import read_sqlite_tables
from bidsift.sources.storage import write_table
from bidsift.sources.upserts import UpsertTable


def import_databases(
    spark: SparkSession,
    snapshot_dir: str,
    *,
    award_files: Sequence[str],
    notice_files: Sequence[str],
) -> DataFrame:
    """Copy the four scraped tables from SQLite files into a snapshot, overwriting earlier copies.

    Returns the row count, null count and total text length of each imported column, for
    reconciliation against the scraper's own counts.
    """
    files = {
        **dict.fromkeys(AWARD_TABLES, award_files),
        **dict.fromkeys(NOTICE_TABLES, notice_files),
    }
    tables = read_sqlite_tables(spark, files)
    snapshot = Snapshot(spark, snapshot_dir)

    def import_table(table: str) -> DataFrame:
        written = write_table(tables[table], snapshot.location(table).uri)
        return written.agg(
            array(*map(_column_profile, written.schema)).alias("columns")
        ).select(inline("columns"))

    return union_with_labels(
        "source_table", dict(zip(tables, run_concurrently(spark, import_table, tables)))
    )


def import_delivery(
    spark: SparkSession, delivery_dir: str, *, award_files: Sequence[str], after_id: int
) -> DataFrame:
    """Copy award captures with ids above ``after_id`` from SQLite files into a new directory for ``apply_delivery``.

    If the id is a table's primary key, earlier rows are not scanned. Returns each table's row count and ``last_id``.
    Run only after a scrape has finished: a listing whose detail page is still pending would be delivered without it.
    """
    tables = read_sqlite_tables(
        spark,
        dict.fromkeys(AWARD_TABLES, award_files),
        where=[("internal_id", ">", after_id)],
    )
    delivery = Snapshot(spark, delivery_dir)

    def import_table(table: str) -> DataFrame:
        tables[table].write.parquet(delivery.location(table).uri)
        return delivery.read(table).agg(
            count("*").alias("n_rows"), F.max("internal_id").alias("last_id")
        )

    return union_with_labels(
        "source_table", dict(zip(tables, run_concurrently(spark, import_table, tables)))
    )


def _column_profile(field: StructField) -> Column:
    is_string = isinstance(field.dataType, StringType)
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("n_rows"),
        count_if(isnull(field.name)).alias("n_null"),
        (zeroifnull(F.sum(length(field.name))) if is_string else lit(None))
        .cast("bigint")
        .alias("n_chars"),
    )


def load_register(spark: SparkSession, register_csv: str, table_dir: str) -> DataFrame:
    """Load the company register's CSV files into a typed Parquet table without personal data, and return it."""
    return write_table(
        crosswalk.parse_register(read_register_csv(spark, register_csv)), table_dir
    )


def apply_delivery(
    spark: SparkSession, delivery_dir: str, table_dir: str, delivery: int
) -> DataFrame:
    """Merge the two raw award tables in a directory into the target award table, and return that table."""
    snapshot = Snapshot(spark, delivery_dir)
    table = open_award_table(spark, table_dir)
    merge_delivery(table, *snapshot.read_feed(AWARD_TABLES), delivery)
    return table.read().drop("award_key")


def open_award_table(spark: SparkSession, table_dir: str) -> UpsertTable:
    """Open the target table of ``merge_delivery``: the award fact columns, ``award_key`` and ``first_delivery``."""
    return UpsertTable(spark, table_dir, "award_key")


def merge_delivery(
    table: UpsertTable, listings: DataFrame, details: DataFrame, delivery: int
) -> None:
    """Upsert one delivery of raw award listings and their detail pages into the target award table.

    New awards are inserted, and a higher-ranked capture replaces the existing one; only those rows are written.
    The merge is therefore idempotent: a delivery can be replayed in full or retried after an interruption.
    """
    captures = facts.with_award_facts(
        dedup.deduplicate_captures(staging.stage_awards(listings, details))
    )
    incoming = captures.selectExpr("award_key", *facts.AWARD_FACT_COLUMNS).withColumn(
        "first_delivery", lit(delivery)
    )
    version = table.version()
    if version is None:
        table.upsert(incoming, 0)
    else:
        table.upsert(
            _select_upserts(materialize(incoming, "delivery"), table.read()),
            version + 1,
        )


def _select_upserts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    # The semi-join lets Spark broadcast a small delivery's keys, so that the table is scanned but not shuffled.
    matched = existing.join(incoming, "award_key", "left_semi").select(
        "award_key",
        dedup.capture_sort_key().alias("rival"),
        col("first_delivery").alias("rival_delivery"),
    )
    return (
        incoming.join(matched, "award_key", "left")
        .where(isnull("rival") | (dedup.capture_sort_key() < col("rival")))
        .withColumn("first_delivery", coalesce("rival_delivery", "first_delivery"))
        .drop("rival", "rival_delivery")
    )
