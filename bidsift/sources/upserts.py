"""A keyed, merge-on-read Parquet table whose upsert cost scales with the changed rows rather than the table size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from bidsift.operators.ranking import first_per_group
from bidsift.sources.schemas import SourceError
from bidsift.sources.storage import Location, write_table

MIN_CHANGES_TO_COMPACT = 16


class UpsertTable:
    """A table that writes each upsert to ``changes/version=N`` and resolves the latest row per key on read.

    ``base/version=N`` holds the full table as of that version. A directory is read only after its write completes,
    so an interrupted write leaves the table unchanged. This class deletes nothing: directories older than the latest
    base are never read again and can be left to the storage retention policy.
    """

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        self.spark = spark
        self.folder = Location(spark, str(path))
        self.key = key

    def version(self) -> int | None:
        """Return the version of the latest upsert, or None if there has been none."""
        base, changes = self._live_versions()
        return max([*base, *changes], default=None)

    def read(self) -> DataFrame:
        """Return the latest row for each key. Raises ``SourceError`` before the first upsert."""
        base, changes = self._live_versions()
        if not base and not changes:
            raise SourceError(f"nothing has been stored in {self.folder.uri} yet")
        if not changes:
            return self._scan("base", base).drop("version")
        latest_df = first_per_group(
            self._scan("changes", changes), [self.key], [desc("version")]
        )
        if base:
            base_df = self._scan("base", base)
            latest_df = base_df.join(
                latest_df, base_df[self.key].eqNullSafe(latest_df[self.key]), "anti"
            ).unionByName(latest_df)
        return latest_df.drop("version")

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Insert or replace rows, which must be unique by key. Replaying the latest version overwrites it."""
        write_table(rows, self._part("changes", version).uri)
        base, changes = self._live_versions()
        # Compacting only once the changes are as large as the base keeps write amplification bounded.
        if len(changes) >= MIN_CHANGES_TO_COMPACT and self._size(
            "changes", changes
        ) >= self._size("base", base):
            self.compact()

    def compact(self) -> None:
        """Compact the changes into a new base, so that readers do not need to merge them."""
        _, changes = self._live_versions()
        if changes:
            write_table(self.read(), self._part("base", changes[-1]).uri)

    def _live_versions(self) -> tuple[list[int], list[int]]:
        base = self._complete_versions("base", after=-1)[-1:]
        return base, self._complete_versions("changes", after=max(base, default=-1))

    def _complete_versions(self, kind: str, after: int) -> list[int]:
        versions = (
            int(partition.name.removeprefix("version="))
            for partition in (self.folder / kind).children()
        )
        return sorted(
            version
            for version in versions
            if version > after and self._part(kind, version).is_complete()
        )

    def _part(self, kind: str, version: int) -> Location:
        return self.folder / kind / f"version={version}"

    def _size(self, kind: str, versions: list[int]) -> int:
        return sum(self._part(kind, version).size() for version in versions)

    def _scan(self, kind: str, versions: list[int]) -> DataFrame:
        paths = [self._part(kind, version).uri for version in versions]
        return self.spark.read.option("basePath", (self.folder / kind).uri).parquet(
            *paths
        )
