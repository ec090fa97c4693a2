"""Reader for a snapshot: a directory of raw tables stored as ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from copy import copy

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from bidsift.session import run_concurrently, spread
from bidsift.sources.csv_files import read_register_csv
from bidsift.sources.scans import LazyTableCache
from bidsift.sources.schemas import SourceError, conform_to_schema
from bidsift.sources.storage import Location

ROW_GROUP_BYTES = 128 * 1024 * 1024


class Snapshot:
    """Read-only access to the raw tables, each validated against its declared schema.

    ``register_csv`` points to CSV files that override the ``company_register`` table. ``tables`` overrides tables
    by name, so that a build can run on a subset of captures without copying them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        register_csv: str | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Location(spark, str(path))
        self._scans = LazyTableCache(self._scan)
        self._scans.update(
            {
                table: conform_to_schema(table, rows)
                for table, rows in (tables or {}).items()
            }
        )
        self.n_buckets = 0
        if register_csv:
            self._scans["company_register"] = read_register_csv(spark, register_csv)

    def location(self, table: str) -> Location:
        return self.folder / f"{table}.parquet"

    def has(self, table: str) -> bool:
        return table in self._scans or self.location(table).exists()

    def read(self, table: str) -> DataFrame:
        """Read the table's declared columns, excluding PII. Raises ``SourceError`` if any are missing."""
        return self._scans[table]

    def in_buckets(self, n_buckets: int) -> Snapshot:
        """Return a copy of the snapshot for a job that buckets all of its parsed output by ID.

        ``n_buckets`` applies only if it is enough to use every core. Each row is then shuffled once, into its bucket,
        with no further shuffle for joins or writes.
        """
        bucketed = copy(self)
        bucketed.n_buckets = (
            n_buckets if n_buckets >= self.spark.sparkContext.defaultParallelism else 0
        )
        return bucketed

    def read_for_parsing(self, table: str) -> DataFrame:
        """Read a raw table, partitioned for parallel parsing.

        A row group is Parquet's smallest split, so a small table would be parsed by only a few cores.
        It is repartitioned by ID, and the join of listings and pages reuses that shuffle. A large table
        is parsed in its input partitions, so that only the required fields are shuffled. When ``n_buckets``
        is set, only page tables with low scan parallelism are repartitioned before their JSON is parsed.
        """
        rows = self.read(table)
        location = self.location(table)
        if self.n_buckets:
            needs_repartition = (
                "details_json" in rows.columns and not _has_enough_parallelism(rows)
            )
            return (
                rows.repartition(self.n_buckets, rows.columns[0])
                if needs_repartition
                else rows
            )
        is_large = (
            location.exists()
            and location.size()
            >= self.spark.sparkContext.defaultParallelism * ROW_GROUP_BYTES
        )
        return rows if is_large else spread(rows, rows.columns[0])

    def read_feed(self, tables: Sequence[str]) -> list[DataFrame]:
        """Call ``read_for_parsing`` on several tables, listing and validating their files concurrently."""
        return run_concurrently(self.spark, self.read_for_parsing, tables)

    def _scan(self, table: str) -> DataFrame:
        location = self.location(table)
        if not location.exists():
            raise SourceError(
                f"table {table} is missing: there is nothing at {location.uri}"
            )
        try:
            rows = self.spark.read.parquet(location.uri)
        except AnalysisException as error:
            raise SourceError(
                f"table {table} has no readable Parquet files at {location.uri}"
            ) from error
        return conform_to_schema(table, rows)


def _has_enough_parallelism(rows: DataFrame) -> bool:
    """Return whether non-empty partitions can occupy at least half the cores; the other feed is parsed concurrently."""
    n_partitions = rows.select(spark_partition_id()).distinct().count()
    return 2 * n_partitions >= rows.sparkSession.sparkContext.defaultParallelism
