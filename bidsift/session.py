"""Spark session setup, materialization to shared scratch space, and concurrent job execution."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.datasource import DataSource

import bidsift
from bidsift.sources.storage import Location

Item = TypeVar("Item")
Result = TypeVar("Result")
Batches = Iterator[pa.RecordBatch]

# Maximum number of keys in a lookup's IN filter.
LISTED_KEYS = 512
# IDs and links are hex digests, which Spark's default codec does not compress.
PARQUET_CODEC = "zstd"
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Up to these thresholds, top-N limits apply before the shuffle and IN filters prune Parquet pages per key.
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(LISTED_KEYS),
    # Lookups pass explicit file paths, too few to justify a separate file listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # A build alone generates more classes than the default of 100, and reports share many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column operation doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for these jobs. Results do not depend on the settings."""
    builder = SparkSession.builder.appName("bidsift").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh path in the shared folder named by ``spark.checkpoint.dir``.

    All paths of one application lie under ``bidsift-<application id>``, which can go once the
    application has ended. Only a local session without the setting gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bidsift-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/bidsift-{sc.applicationId}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back, so it is computed only once.

    This truncates lineage and survives executor loss. Unlike a checkpoint, Parquet also supports column
    pruning and gives the optimizer accurate size statistics.
    """
    path = scratch_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_compactly(
    rows: DataFrame, purpose: str, key: str | None = None, n_buckets: int = 1
) -> DataFrame:
    """Materialize a DataFrame and choose its partitioning based on the written size.

    Small results are coalesced to one partition, so aggregations need no shuffle. If ``key`` is given, large results
    are read back in ``n_buckets`` buckets, so aggregations and joins on that key do not shuffle them.
    """
    spark = rows.sparkSession
    path = scratch_dir(rows.sparkSession, purpose)
    bucketed_df = None
    if key and n_buckets > 1:
        bucketed_df = _write_bucketed(
            rows, path, key, n_buckets, compression=PARQUET_CODEC
        )
    else:
        rows.write.parquet(path, compression=PARQUET_CODEC)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    if Location(spark, path).size() <= get_broadcast_threshold(spark):
        return materialized_df.coalesce(1)
    return materialized_df if bucketed_df is None else bucketed_df


def materialize_by(rows: DataFrame, key: str, purpose: str) -> DataFrame:
    """Materialize a DataFrame bucketed by ``key``, so later joins on that key shuffle only the other side."""
    return _write_bucketed(
        rows,
        scratch_dir(rows.sparkSession, purpose),
        key,
        get_shuffle_partitions(rows.sparkSession),
    )


def _write_bucketed(
    rows: DataFrame, path: str, key: str, n_buckets: int, **options: str
) -> DataFrame:
    spark = rows.sparkSession
    table_name = f"bidsift_{uuid.uuid4().hex}"
    writer = rows.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
    writer.saveAsTable(table_name, format="parquet", path=path, **options)
    bucketed_df = spark.table(table_name)
    # Bucketed scans require a catalog table. The table is external, so dropping it keeps the files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def materialize_all(dfs_by_purpose: dict[str, DataFrame]) -> list[DataFrame]:
    """Materialize several DataFrames concurrently, using each dict key as the ``purpose``."""
    spark = next(iter(dfs_by_purpose.values())).sparkSession
    return run_concurrently(
        spark,
        lambda purpose: materialize(dfs_by_purpose[purpose], purpose),
        dfs_by_purpose,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes. A negative value means auto-broadcast is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if there are fewer input files than cores, so expensive work uses every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key) if len(df.inputFiles()) < parallelism else df
    )


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call ``mapInArrow`` with ``func`` pickled by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(bidsift)
    return rows.mapInArrow(func, schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Call ``applyInArrow`` with ``func`` pickled by value. Tasks load whole groups, so group size must be bounded."""
    cloudpickle.register_pickle_by_value(bidsift)
    return groups.applyInArrow(lambda table: func(table), schema)


def register_source(spark: SparkSession, source: type[DataSource]) -> None:
    """Register a Python data source, pickled by value so its code is shipped to executors."""
    cloudpickle.register_pickle_by_value(bidsift)
    spark.dataSource.register(source)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
