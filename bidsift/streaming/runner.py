"""Read inbox directories as streams and write streams to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bidsift.sources.schemas import RAW_SCHEMAS
from bidsift.sources.upserts import UpsertTable

# Late data is never dropped, so there is no watermark. State grows without bound and must be kept on disk.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_inbox(
    spark: SparkSession, table: str, inbox_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a raw table's Parquet files from ``inbox_dir`` using the table's declared schema."""
    # Spark would otherwise ignore files that are a week older than the newest one.
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(inbox_dir)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the directory for its output table and checkpoint.

    With a ``key``, each micro-batch upserts its changed rows under its batch id, so replaying a batch
    after a restart is idempotent. Without a key, the output is append-only.
    """

    rows: DataFrame
    output_dir: str
    key: str | None = None

    def start(
        self, every: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint.

        ``every`` is the trigger interval, e.g. "10 minutes". If omitted, the query processes all available
        input and stops. ``state_partitions`` defaults to the session's shuffle partitions and cannot be
        changed after the first start.
        """
        writer = self.rows.writeStream.option(
            "checkpointLocation", f"{self.output_dir}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        spark = self.rows.sparkSession
        settings = {
            name: spark.conf.get(name, default)
            for name, default in ROCKSDB_STATE_SETTINGS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with _temporary_settings(spark, settings):
            if self.key:
                return (
                    writer.outputMode("update")
                    .foreachBatch(self._upserts().upsert)
                    .start()
                )
            return writer.outputMode("append").format("parquet").start(self._table_dir)

    def read(self) -> DataFrame:
        """Read the output table as of the last completed micro-batch."""
        if self.key:
            return self._upserts().read()
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(
            self._table_dir
        )

    def run(
        self, every: str | None = None, state_partitions: int | None = None
    ) -> DataFrame:
        """Start the query, wait for it to terminate, and return the output table."""
        self.start(every, state_partitions).awaitTermination()
        return self.read()

    @property
    def _table_dir(self) -> str:
        return f"{self.output_dir}/table"

    def _upserts(self) -> UpsertTable:
        return UpsertTable(self.rows.sparkSession, self._table_dir, self.key)


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a query copies them at startup."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
