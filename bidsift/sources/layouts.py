"""Partitioning, bucketing and sort order of published tables, chosen so readers and writers can skip most files."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, lit, pmod, shiftleft

from bidsift.session import PARQUET_CODEC

# Partition column: each value is written to its own directory.
SHARD = "shard"
# Internal column stored in the files of addressed tables and hidden from readers.
ADDRESS = "_address"
SHARDS_SETTING = "spark.bidsift.shards"
MAX_SHARDS = 1 << 16
# Larger shards, such as a very large buyer's, are split into several files so that an update rewrites only one.
ROWS_PER_FILE = 1_000_000
# Sharded tables are sorted, and small pages let a lookup skip most of a file.
ROWS_PER_PAGE = 1_000
_ID_BITS = 47
_SHARD_IN_PATH = re.compile(rf"(?:/{SHARD}=(\d+)/[^/]*|_(\d+)\.c\d+[^/]*)$")


@dataclass(frozen=True)
class Layout:
    """Storage layout: hash-sharded by ``key``, with files sorted by ``key``, then ``order`` (``-`` means descending).

    ``bucketed`` tables use Spark buckets as shards, so they join on the key without a shuffle; the key must not be
    skewed. ``ranked`` tables are globally sorted across files. ``addressed`` tables also store each row's ``address``.
    ``scanned`` tables are only read by full scans, so they keep the default page size for better compression.
    """

    key: str | None = None
    order: Sequence[str] = ()
    bucketed: bool = False
    ranked: bool = False
    addressed: bool = False
    scanned: bool = False

    def write(self, rows: DataFrame, path: str, n_shards: int) -> None:
        """Write the rows to a new directory using this layout."""
        if self.ranked:
            rows.orderBy(*map(_sort_key, self.order)).write.parquet(
                path, compression=PARQUET_CODEC
            )
        elif self.bucketed:
            table_name = _generate_temp_name()
            rows = rows.repartition(n_shards, self.key)
            rows = (
                rows.withColumn(ADDRESS, address(self.key, n_shards))
                if self.addressed
                else rows
            )
            writer = rows.write.options(**self._file_options())
            writer.bucketBy(n_shards, self.key).sortBy(self.key).saveAsTable(
                table_name, format="parquet", path=path
            )
            rows.sparkSession.sql(f"DROP TABLE {table_name}")
        elif self.key or SHARD in rows.columns:
            rows = (
                rows.withColumn(SHARD, shard_of(self.key, n_shards))
                if self.key
                else rows
            )
            sort_keys = map(_sort_key, filter(None, (self.key, *self.order)))
            writer = (
                rows.hint("rebalance", SHARD)
                .sortWithinPartitions(SHARD, *sort_keys)
                .write
            )
            writer.options(**self._file_options()).parquet(path, partitionBy=SHARD)
        else:
            rows = rows.sortWithinPartitions(*self.order) if self.order else rows
            rows.write.parquet(path, compression=PARQUET_CODEC)

    def scan(
        self, spark: SparkSession, folders: str, columns: str, n_shards: int
    ) -> DataFrame:
        """Read the directories matching the absolute glob pattern ``folders``."""
        if not self.bucketed:
            return spark.read.schema(columns).parquet(folders, recursiveFileLookup=True)
        # Bucketed scans require a catalog table. The table is external, so dropping it keeps the files.
        table_name = _generate_temp_name()
        escaped_path = re.sub(r"(['\\])", r"\\\1", folders)
        bucket_clause = f"CLUSTERED BY ({self.key}) INTO {n_shards} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({columns}) USING parquet {bucket_clause} LOCATION '{escaped_path}'"
        )
        try:
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    def file_pattern(self, shards: Collection[int]) -> str:
        """Return a glob pattern for the given shards' files, relative to the table directory."""
        if self.bucketed:
            return (
                f"part-*_{build_glob_pattern([f'{shard:05d}' for shard in shards])}.*"
            )
        return f"{SHARD}={build_glob_pattern(list(map(str, shards)))}/part-*"

    def _file_options(self) -> dict[str, int | str]:
        page_options = (
            {} if self.scanned else {"parquet.page.row.count.limit": ROWS_PER_PAGE}
        )
        return {
            "maxRecordsPerFile": ROWS_PER_FILE,
            "compression": PARQUET_CODEC,
            **page_options,
        }


LAYOUTS = {
    **dict.fromkeys(
        ("stg_award", "stg_tender"), Layout("internal_id", bucketed=True, scanned=True)
    ),
    **dict.fromkeys(
        ("fact_award", "fact_tender"),
        Layout("internal_id", bucketed=True, addressed=True),
    ),
    **dict.fromkeys(
        ("flag_award", "state_award", "central_award"),
        Layout("internal_id", bucketed=True),
    ),
    "dim_vendor": Layout("vendor_id"),
    "sum_vendor": Layout("vendor_id"),
    "sum_year": Layout(order=["award_year"], ranked=True),
    "sum_month": Layout(order=["award_year", "award_month"], ranked=True),
    "sum_risk": Layout(order=["risk_score"], ranked=True),
    "sum_value_quality": Layout(order=["-n"], ranked=True),
    "sum_value_anomaly": Layout(
        order=["value_quality", "-contract_value_inr"], ranked=True
    ),
    "sum_state": Layout(order=["-awards"], ranked=True),
    "sum_central": Layout(order=["-awards"], ranked=True),
    "sum_state_unit": Layout(order=["state"]),
    "sum_central_unit": Layout(order=["org_id"]),
    "awards_by_org": Layout("org_id", ["vendor_id"]),
    "awards_by_vendor": Layout("vendor_id", ["org_id"]),
    "awards_by_risk": Layout(order=["award_year", "-contract_value_inr"]),
    "word_index": Layout("word_id", ["block"]),
    "word_grams": Layout("gram", ["tail"]),
    **dict.fromkeys(("award_ranks", "notice_ranks"), Layout(order=["internal_id"])),
    "notice_terms": Layout("tender_id"),
    "award_tallies": Layout("owner", ["ledger", "unit", "partner"]),
}


def choose_shard_count(n_rows: int) -> int:
    """Return a power of two that balances shard count against shard size, keeping each shard to about one file."""
    target_shards = max(
        math.isqrt(n_rows // 2 // ROWS_PER_PAGE), n_rows // ROWS_PER_FILE, 1
    )
    return min(1 << (target_shards - 1).bit_length(), MAX_SHARDS)


def shard_of(key: str, n_shards: int) -> Column:
    """Return the key's shard ID, which matches its Spark bucket ID."""
    return pmod(F.hash(key), lit(n_shards))


def address(key: str, n_shards: int) -> Column:
    """Prefix an integer key with its shard ID for file skipping. Files overlap in key range, but not address range."""
    return shiftleft(shard_of(key, n_shards).cast("long"), _ID_BITS) + pmod(
        key, lit(1 << _ID_BITS)
    )


def union_bucketed(upper: DataFrame, lower: DataFrame) -> DataFrame:
    """Union two DataFrames by column name, preserving bucketing if both are bucketed identically."""
    # Spark only detects matching buckets once the table qualifier is removed from the first input's columns.
    return upper.toDF(*upper.columns).unionByName(lower, allowMissingColumns=True)


def shard_of_file(path: str) -> int | None:
    match = _SHARD_IN_PATH.search(path)
    return int(match[1] or match[2]) if match else None


def build_glob_pattern(names: Sequence[str]) -> str:
    """Build a glob matching any of ``names``. A single name is returned as is to avoid listing the parent directory."""
    return names[0] if len(names) == 1 else "{" + ",".join(names) + "}"


def _generate_temp_name() -> str:
    return f"bidsift_{uuid.uuid4().hex}"


def _sort_key(name: str) -> Column:
    return desc(name[1:]) if name.startswith("-") else asc_nulls_last(name)
