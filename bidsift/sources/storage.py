"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Metadata and staging files that Spark and its committers write alongside the part files.
_METADATA_FILE_PATTERNS = "_*,.*.crc,.spark-staging-*"


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def absolute(self) -> str:
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def head(self, n_bytes: int) -> bytes:
        """Read up to ``n_bytes`` from the start of this file."""
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readNBytes(n_bytes))

    def read_text(self) -> str:
        return self.head(self.size()).decode()

    def write_text(self, text: str) -> None:
        fs, path = self._resolve()
        with closing(fs.create(path)) as stream:
            stream.write(bytearray(text.encode()))

    def is_complete(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def children(self) -> list[Location]:
        """List the directory's entries, sorted by name. Returns an empty list if it does not exist."""
        fs, path = self._resolve()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return [
            self / name
            for name in sorted(entry.getPath().getName() for entry in entries)
        ]

    def matching(self, pattern: str) -> list[str]:
        """List the paths under this directory that match a glob pattern, sorted by name."""
        fs, path = (self / pattern)._resolve()
        return [entry.getPath().toString() for entry in fs.globStatus(path) or []]

    def require_replaceable(self, suffix: str) -> None:
        """Raise ``FileExistsError`` if an overwrite would delete anything but previous output with this suffix."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return
        if fs.isFile(path):
            can_overwrite = self.name.endswith(suffix)
        else:
            output_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
                f"{{part-*{suffix},{_METADATA_FILE_PATTERNS}}}"
            )
            can_overwrite = len(fs.listStatus(path, output_filter)) == len(
                fs.listStatus(path)
            )
        if not can_overwrite:
            raise FileExistsError(
                f"{self.uri} holds more than an earlier output and is not overwritten"
            )

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet, overwriting any existing table, and return a DataFrame backed by the new files."""
    Location(rows.sparkSession, path).require_replaceable(".parquet")
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
