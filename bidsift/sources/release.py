"""Published Parquet tables, stored in versioned directories behind a single pointer file.

``CURRENT`` holds the current version, and ``versions/<version>/manifest.json`` maps each table to the version
directories that contain its data. A job writes only its changes to a new version directory, then updates the pointer.
Tables are never overwritten, renamed or deleted, so readers get snapshot isolation and an aborted job has no effect.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    isnull,
    substring_index,
)

from bidsift.session import materialize_compactly
from bidsift.sources.layouts import (
    ADDRESS,
    LAYOUTS,
    SHARD,
    Layout,
    address,
    build_glob_pattern,
    shard_of,
    shard_of_file,
    union_bucketed,
)
from bidsift.sources.scans import LazyTableCache
from bidsift.sources.schemas import SourceError
from bidsift.sources.storage import Location


@dataclass(frozen=True)
class StoredTable:
    """Table metadata. ``parts`` maps each version that holds data for the table to its superseded files."""

    types: dict[str, str]
    is_sharded: bool
    parts: dict[str, list[str]]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())


@dataclass
class Manifest:
    """Metadata for one version: its tables, their shared shard count and the change batches already processed."""

    previous: str | None = None
    n_shards: int = 1
    brief_report: bool = False
    batches: Sequence[int] = ()
    tables: dict[str, StoredTable] = field(default_factory=dict)

    @classmethod
    def read(cls, version_dir: Location) -> Manifest:
        fields = json.loads((version_dir / "manifest.json").read_text())
        return cls(
            **{
                **fields,
                "tables": {
                    name: StoredTable(**table)
                    for name, table in fields["tables"].items()
                },
            }
        )


@dataclass(frozen=True)
class Selection:
    """Key values for one or more columns, and the shards that contain matching rows. Falsy when empty."""

    values: DataFrame
    shards: Sequence[int]
    has_nulls: bool = True

    def __bool__(self) -> bool:
        return bool(self.shards)

    def of(self, rows: DataFrame, how: str = "left_semi") -> DataFrame:
        """Return the matching rows, or the non-matching rows with ``left_anti``. Matching is null-safe."""
        join_keys = self.values.columns
        keys_df = self.values.toDF(*(f"_wanted_{name}" for name in join_keys))
        key_pairs = [(col(name), col(f"_wanted_{name}")) for name in join_keys]
        # Use null-safe equality only when needed: it prevents a bucketed join and forces a shuffle.
        return rows.join(
            keys_df,
            [
                lhs.eqNullSafe(rhs) if self.has_nulls else lhs == rhs
                for lhs, rhs in key_pairs
            ],
            how,
        )


class Release:
    """A release pinned to the version that was current at construction. A missing directory has no tables."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Location(spark, str(path))
        self.version = self._current_version()
        self.manifest = (
            Manifest.read(self._versions / self.version) if self.version else Manifest()
        )
        self._scans = LazyTableCache(self._scan)

    def has(self, table: str) -> bool:
        return table in self.manifest.tables

    def require(self, *tables: str) -> None:
        """Raise ``SourceError`` unless all the tables are published."""
        for table in tables:
            if not self.has(table):
                raise SourceError(
                    f"table {table} is not published in {self.folder.uri}"
                )

    def columns(self, table: str) -> list[str]:
        return list(self._stored(table).types)

    def read(self, table: str) -> DataFrame:
        """Read a published table. Raises ``SourceError`` if it does not exist."""
        return self._scans[table]

    def files(self, table: str, shards: Collection[int] | None = None) -> list[str]:
        """List a table's active files for any Parquet reader. Sharded tables can be pruned to ``shards``."""
        metadata = self._stored(table)
        if not metadata.is_sharded:
            pattern = "part-*"
        elif shards is None:
            pattern = "part-*" if self._layout(table).bucketed else "*/part-*"
        else:
            pattern = self._layout(table).file_pattern(shards)
        return [
            file
            for version, superseded in metadata.parts.items()
            for file in (self._versions / version / table).matching(pattern)
            if _relative_file_path(file) not in superseded
        ]

    def read_files(
        self, table: str, files: Sequence[str], *extra_fields: str
    ) -> DataFrame:
        return self.spark.read.schema(
            ", ".join([self._stored(table).schema, *extra_fields])
        ).parquet(*files)

    def look_up(self, table: str, keys: Sequence[int] | Sequence[str]) -> DataFrame:
        """Look up rows for a small set of keys, reading only the relevant shards and Parquet pages."""
        if not keys:
            return self.read_files(table, [])
        layout = LAYOUTS[table]
        keys_df = self.spark.createDataFrame(pa.table({"key": keys}))

        def map_keys(func: Callable[[str, int], Column]) -> list[int]:
            return [
                value
                for (value,) in keys_df.select(
                    func("key", self.manifest.n_shards)
                ).collect()
            ]

        files = self.files(table, set(map_keys(shard_of)))
        if not layout.addressed:
            return self.read_files(table, files).where(_is_in(layout.key, keys))
        rows = self.read_files(table, files, f"{ADDRESS} bigint").where(
            _is_in(ADDRESS, map_keys(address))
        )
        return rows.where(_is_in(layout.key, keys)).drop(ADDRESS)

    def select(
        self, rows: DataFrame, *columns: str, shard: Column | str | None = None
    ) -> Selection:
        """Build a ``Selection`` from the given columns of a materialized DataFrame of any size.

        Shard IDs are derived from the first column, unless ``shard`` names another column or is a shard ID expression.
        """
        shard_id = (
            shard
            if isinstance(shard, Column)
            else shard_of(shard or columns[0], self.manifest.n_shards)
        )
        shards, *n_nulls = rows.agg(
            collect_set(shard_id), *(count_if(isnull(name)) for name in columns)
        ).first()
        return Selection(rows.select(*columns), shards, any(n_nulls))

    def rows(self, table: str, selection: Selection) -> DataFrame:
        """Read the rows that match the selection, scanning only the shards that can contain them."""
        if self._spans_all_buckets(table, selection):
            return selection.of(self.read(table))
        return selection.of(self.read_files(table, self.files(table, selection.shards)))

    def aligned(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Materialize rows in scratch space, bucketed by ``internal_id`` to join the fact tables without a shuffle."""
        return materialize_compactly(
            rows, purpose, "internal_id", self.manifest.n_shards
        )

    def unused(self) -> list[str]:
        """List directories and files from earlier versions and aborted jobs that this version does not reference."""
        unused = []
        for version in (
            directory
            for directory in self._versions.children()
            if directory.name < (self.version or "")
        ):
            for entry in version.children():
                parts = (
                    self.manifest.tables[entry.name].parts
                    if self.has(entry.name)
                    else {}
                )
                if version.name in parts:
                    unused += [
                        file
                        for file in _list_part_files(entry)
                        if _relative_file_path(file) in parts[version.name]
                    ]
                else:
                    unused.append(entry.absolute)
        return unused

    @contextmanager
    def next_version(self) -> Iterator[Draft]:
        """Yield a draft and commit it atomically on success. An unchanged draft of an existing version is skipped.

        Only one writer is supported at a time: raises ``SourceError`` if another job has committed in the meantime.
        """
        draft = Draft(self)
        yield draft
        if self.version and not draft.is_changed:
            return
        if self._current_version() != self.version:
            raise SourceError(
                f"another job has changed {self.folder.uri} in the meantime; run this one again"
            )
        (self._versions / draft.version / "manifest.json").write_text(
            json.dumps(asdict(draft.manifest), indent=1)
        )
        self._point_to(draft.version)

    def roll_back(self) -> None:
        """Roll back to the previous version. Raises ``SourceError`` if there is none or it has been deleted."""
        if (
            not self.manifest.previous
            or not (self._versions / self.manifest.previous / "manifest.json").exists()
        ):
            raise SourceError(f"{self.folder.uri} has no earlier version")
        self._point_to(self.manifest.previous)

    @property
    def _versions(self) -> Location:
        return self.folder / "versions"

    def _point_to(self, version: str) -> None:
        (self.folder / "CURRENT").write_text(f"{version}\n")

    def _current_version(self) -> str | None:
        pointer = self.folder / "CURRENT"
        if not pointer.exists():
            return None
        with suppress(Py4JJavaError):
            if (text := pointer.read_text()).endswith("\n"):
                return text.strip()
        # Some file systems expose partial writes. A pointer caught mid-write will name the latest complete version.
        for version in reversed(self._versions.children()):
            with suppress(Py4JJavaError, json.JSONDecodeError):
                Manifest.read(version)
                return version.name
        return None

    def _stored(self, table: str) -> StoredTable:
        self.require(table)
        return self.manifest.tables[table]

    def _layout(self, table: str) -> Layout:
        """Return the table's storage layout. A table published unsharded stays unsharded until fully rewritten."""
        layout = LAYOUTS.get(table, Layout())
        return Layout() if layout.key and not self._stored(table).is_sharded else layout

    def _spans_all_buckets(self, table: str, selection: Selection) -> bool:
        return (
            self._layout(table).bucketed
            and len(selection.shards) == self.manifest.n_shards > 1
        )

    def _scan(self, table: str) -> DataFrame:
        metadata = self._stored(table)
        path_glob = f"{self._versions.absolute}/{build_glob_pattern(list(metadata.parts))}/{table}"
        rows = self._layout(table).scan(
            self.spark, path_glob, metadata.schema, self.manifest.n_shards
        )
        superseded = [file for files in metadata.parts.values() for file in files]
        return (
            rows.where(~_source_file_column().isin(superseded)) if superseded else rows
        )


class Draft(Release):
    """The uncommitted next version of a release. It inherits the tables of ``base``; each may be modified once."""

    def __init__(self, base: Release) -> None:
        self.spark = base.spark
        self.folder = base.folder
        self.base = base
        self.version = (
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )
        self.manifest = replace(
            base.manifest, previous=base.version, tables=dict(base.manifest.tables)
        )
        self._scans = LazyTableCache(self._scan)

    @property
    def is_changed(self) -> bool:
        return self.manifest != replace(self.base.manifest, previous=self.base.version)

    def clear(self) -> None:
        """Remove all tables from the draft."""
        self.manifest.tables.clear()
        self._scans.clear()

    def write(self, table: str, rows: DataFrame) -> None:
        """Create or fully replace the table with ``rows``."""
        self._add_part(table, rows, LAYOUTS.get(table, Layout()), {})

    def patch(
        self,
        table: str,
        selection: Selection,
        rows: DataFrame,
        shard: Column | None = None,
    ) -> None:
        """Replace all selected rows with ``rows``, which must match the selection. Only affected files are rewritten.

        ``shard`` is the sharding expression for a table without a key.
        """
        if not self.has(table):
            self.write(table, rows)
        elif selection:
            files = self._files_to_rewrite(table, selection)
            rows = rows.select(*self.columns(table))
            if self._spans_all_buckets(table, selection) and len(files) == len(
                self.files(table)
            ):
                merged_df = self._merged_in_buckets(table, selection, rows)
            else:
                merged_df = selection.of(
                    self.read_files(table, files), "left_anti"
                ).union(rows)
            if shard is not None:
                merged_df = merged_df.withColumn(SHARD, shard)
            elif not (self._stored(table).is_sharded or self._layout(table).ranked):
                merged_df = merged_df.hint("rebalance")
            self._add_part(
                table, merged_df, self._layout(table), self._parts_without(table, files)
            )

    def _merged_in_buckets(
        self, table: str, selection: Selection, rows: DataFrame
    ) -> DataFrame:
        """Return the full patched table. Only the selection and the new rows are shuffled, not the stored rows."""
        hinted_selection = replace(
            selection, values=selection.values.hint("shuffle_hash")
        )
        updates_df = rows.repartition(self.manifest.n_shards, self._layout(table).key)
        return union_bucketed(
            updates_df, hinted_selection.of(self.read(table), "left_anti")
        )

    def _files_to_rewrite(self, table: str, selection: Selection) -> list[str]:
        """List the files that a patch must rewrite.

        Single-file shards are rewritten in full so that inserts do not create small files. Larger shards are scanned
        for files with matching rows, unless the layout is ranked.
        """
        files = self.files(table, selection.shards)
        if self._layout(table).ranked or len(files) == len(
            set(map(shard_of_file, files))
        ):
            return files
        matched_df = selection.of(
            self.read_files(table, files).withColumn("_file", _source_file_column())
        )
        matched_files = set(matched_df.agg(collect_set("_file")).first()[0])
        return [file for file in files if _relative_file_path(file) in matched_files]

    def _parts_without(self, table: str, files: Sequence[str]) -> dict[str, list[str]]:
        """Return the table's parts with ``files`` marked as superseded, dropping fully superseded patches."""
        parts = {}
        for version, already_superseded in self._stored(table).parts.items():
            rewritten = [
                _relative_file_path(file) for file in files if f"/{version}/" in file
            ]
            table_dir = self._versions / version / table
            superseded = already_superseded + rewritten
            if not (
                parts
                and rewritten
                and set(map(_relative_file_path, _list_part_files(table_dir)))
                <= set(superseded)
            ):
                parts[version] = superseded
        return parts

    def _add_part(
        self, table: str, rows: DataFrame, layout: Layout, parts: dict[str, list[str]]
    ) -> None:
        layout.write(
            rows,
            (self._versions / self.version / table).absolute,
            self.manifest.n_shards,
        )
        types = {name: dtype for name, dtype in rows.dtypes if name != SHARD}
        is_sharded = bool(layout.key) or SHARD in rows.columns
        self.manifest.tables[table] = StoredTable(
            types, is_sharded, {**parts, self.version: []}
        )
        self._scans.pop(table, None)


def _is_in(column: str, values: Sequence[int] | Sequence[str]) -> Column:
    if isinstance(values[0], str):
        return col(column).isin(*values)
    # One SQL string is much faster to send to the JVM than hundreds of separate literals.
    return expr(f"{column} IN ({', '.join(f'{value:d}L' for value in values)})")


def _list_part_files(table_dir: Location) -> list[str]:
    return table_dir.matching("part-*") or table_dir.matching("*/part-*")


def _relative_file_path(file: str) -> str:
    """Return ``<parent>/<name>``. Spark makes the name unique to the job, and the parent distinguishes shards."""
    return "/".join(file.split("/")[-2:])


def _source_file_column() -> Column:
    return substring_index("_metadata.file_path", "/", -2)
