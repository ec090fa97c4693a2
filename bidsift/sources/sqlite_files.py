"""A Spark data source that reads raw tables from the scrapers' SQLite files, without a database server.

Files are opened read-only and must be mounted at the same path on the driver and every executor.
Each table is partitioned by rowid range, so even a single large file is read in parallel. Comparisons with literals
are pushed down to SQLite, and predicates on a primary key also prune the ranges.
"""

from __future__ import annotations

import json
import operator
import sqlite3
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from bidsift.session import Batches, register_source, run_concurrently
from bidsift.sources.schemas import RAW_SCHEMAS, SourceError

ROWS_PER_SLICE = 200_000
ROWS_PER_FETCH = 5_000

# The scrapers' table and column names, used as fallbacks when a file lacks the declared ones.
SCRAPER_TABLE_NAMES = {
    "award_listings": "aoc_tenders",
    "award_details": "aoc_details",
    "notice_listings": "tenders",
    "notice_details": "tender_details",
}
SCRAPER_COLUMN_NAMES = {"listing_year": "year"}

# Number of rowids sampled from each end of a range to estimate its density.
_PROBE_SAMPLE_SIZE = 64
_COMPARISON_OPERATORS = {
    "=": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}

Comparison = tuple[str, str, int | str]


def mounted_path(location: str) -> str:
    """Resolve a file name or ``file:`` URI to an absolute path. Raises ``SourceError`` for any other scheme."""
    parsed = urlparse(str(location))
    if parsed.scheme not in ("", "file"):
        raise SourceError(
            f"SQLite cannot open {location}; use a mount that all executors share"
        )
    return parsed.path if parsed.scheme else str(Path(location).absolute())


def read_sqlite_tables(
    spark: SparkSession,
    files: Mapping[str, Sequence[str]],
    rows_per_slice: int = ROWS_PER_SLICE,
    where: Sequence[Comparison] = (),
) -> dict[str, DataFrame]:
    """Read each raw table in ``files`` from all of its database files, using the declared schema.

    ``where`` lists predicates to push down, such as ``("internal_id", ">", 5000)``. Integer comparisons and string
    equality are supported. Raises ``SourceError`` before any rows are read if a file, table or column is missing.
    """
    paths = {
        table: list(map(mounted_path, locations)) for table, locations in files.items()
    }
    if errors := sorted(
        error
        for table in paths
        for error in _find_source_errors(table, paths[table], where)
    ):
        raise SourceError("; ".join(errors))
    register_source(spark, SqliteSource)

    def read_table(table: str) -> DataFrame:
        # Pass predicates as options: Spark 4.1 would retain pushed filters for later queries on the same DataFrame.
        request = {
            "table": table,
            "paths": paths[table],
            "rows_per_slice": rows_per_slice,
            "comparisons": where,
        }
        raw_df = spark.read.load(
            format=SqliteSource.name(), request=json.dumps(request)
        )
        for name, op, value in where:
            raw_df = raw_df.where(_COMPARISON_OPERATORS[op](col(name), value))
        return raw_df.select(
            *(_cast_column(table, field) for field in RAW_SCHEMAS[table])
        )

    return dict(zip(paths, run_concurrently(spark, read_table, paths)))


class SqliteSource(datasource.DataSource):
    """Data source for one raw table across SQLite files. Non-integer columns are read as strings."""

    @classmethod
    def name(cls) -> str:
        return "bidsift_sqlite"

    def schema(self) -> StructType:
        fields = RAW_SCHEMAS[json.loads(self.options["request"])["table"]]
        return StructType(
            [
                field if _is_integral(field) else StructField(field.name, StringType())
                for field in fields
            ]
        )

    def reader(self, schema: StructType) -> SliceReader:
        return SliceReader(**json.loads(self.options["request"]), schema=schema)


@dataclass
class Slice(datasource.InputPartition):
    path: str
    statement: str
    constants: list[int | str]


@dataclass
class SliceReader(datasource.DataSourceReader):
    table: str
    paths: list[str]
    rows_per_slice: int
    comparisons: Sequence[Comparison]
    schema: StructType

    def partitions(self) -> list[Slice]:
        return [partition for path in self.paths for partition in self._slices(path)]

    def read(self, partition: Slice | None) -> Batches:
        if partition is None:
            return
        schema = to_arrow_schema(self.schema)
        with _open(partition.path) as conn:
            conn.text_factory = bytes
            cursor = conn.execute(partition.statement, partition.constants)
            while rows := cursor.fetchmany(ROWS_PER_FETCH):
                yield pa.record_batch(
                    list(map(self._column, schema, zip(*rows))), schema
                )

    def _slices(self, path: str) -> list[Slice]:
        with _open(path) as conn:
            table, columns, key = _resolve_table_names(conn, self.table)
            key_predicates = [
                f"rowid {op} {value:d}"
                for name, op, value in self.comparisons
                if columns[name] == key
            ]
            ranges = _split_rowid_ranges(
                conn, table, " AND ".join(key_predicates) or "true", self.rows_per_slice
            )
        predicates = "".join(
            f" AND CAST({columns[name]} AS {'TEXT' if isinstance(value, str) else 'INTEGER'}) {op} ? COLLATE BINARY"
            for name, op, value in self.comparisons
        )
        projection = ", ".join(f"CAST({name} AS TEXT)" for name in columns.values())
        statement = (
            f"SELECT {projection} FROM {table} WHERE rowid BETWEEN ? AND ?{predicates}"
        )
        return [
            Slice(
                path, statement, [*bounds, *(value for *_, value in self.comparisons)]
            )
            for bounds in ranges
        ]

    def _column(self, field: pa.Field, values: Sequence[bytes | None]) -> pa.Array:
        if not pa.types.is_integer(field.type):
            return pa.array(values, pa.binary()).view(pa.string())
        try:
            # Some writers store integers as REAL values, which SQLite formats as "2015.0".
            return pa.array(
                [int(value.removesuffix(b".0")) if value else None for value in values],
                field.type,
            )
        except (ValueError, OverflowError) as error:
            raise ValueError(
                f"{self.table}.{field.name} cannot be read as a whole number: {error}"
            ) from error


def _is_integral(field: StructField) -> bool:
    return isinstance(field.dataType, IntegralType)


def _cast_column(table: str, field: StructField) -> Column:
    raw = col(field.name)
    if _is_integral(field) or isinstance(field.dataType, StringType):
        return raw
    parsed = raw.try_cast(field.dataType)
    error_message = concat(
        lit(
            f"{table}.{field.name} cannot be read as {field.dataType.simpleString()}: "
        ),
        raw,
    )
    return (
        when(parsed.isNull() & (raw != ""), raise_error(error_message))
        .otherwise(parsed)
        .alias(field.name)
    )


def _open(path: str) -> closing[sqlite3.Connection]:
    return closing(sqlite3.connect(f"{Path(path).as_uri()}?mode=ro", uri=True))


def _find_source_errors(
    table: str, paths: Sequence[str], where: Sequence[Comparison]
) -> Iterator[str]:
    types = {field.name: field.dataType for field in RAW_SCHEMAS[table]}
    for name, op, value in where:
        dtype, allowed_ops = (
            (StringType, ["="])
            if isinstance(value, str)
            else (IntegralType, _COMPARISON_OPERATORS)
        )
        if not isinstance(types.get(name), dtype) or op not in allowed_ops:
            yield f"table {table} cannot be filtered by {name} {op} {value!r}"
    if not paths:
        yield f"no database file is given for table {table}"
    for path in paths:
        try:
            with _open(path) as conn:
                conn.execute(
                    f"SELECT rowid FROM {_resolve_table_names(conn, table)[0]} LIMIT 1"
                )
        except (sqlite3.Error, LookupError) as error:
            yield f"{path}: {error}"


def _resolve_table_names(
    conn: sqlite3.Connection, table: str
) -> tuple[str, dict[str, str], str | None]:
    """Return the source table name, the declared-to-source column mapping and the rowid alias column, if any."""
    for source_table in (table, SCRAPER_TABLE_NAMES.get(table, table)):
        table_info = conn.execute(
            "SELECT lower(name), upper(type), pk FROM pragma_table_info(?)",
            (source_table,),
        )
        if columns := {name: (dtype, is_key) for name, dtype, is_key in table_info}:
            expected = RAW_SCHEMAS[table].names
            column_mapping = {
                name: name if name in columns else SCRAPER_COLUMN_NAMES.get(name)
                for name in expected
            }
            if missing := [
                name for name in expected if column_mapping[name] not in columns
            ]:
                raise LookupError(f"table {table} lacks column {', '.join(missing)}")
            # A primary key that is not a rowid alias has its own index.
            pk_index = conn.execute(
                "SELECT 1 FROM pragma_index_list(?) WHERE origin = 'pk'",
                (source_table,),
            )
            keys = (
                []
                if pk_index.fetchone()
                else [name for name in columns if columns[name] == ("INTEGER", 1)]
            )
            return source_table, column_mapping, next(iter(keys), None)
    raise LookupError(f"table {table} is missing")


def _split_rowid_ranges(
    conn: sqlite3.Connection, table: str, condition: str, rows_per_slice: int
) -> list[tuple[int, int]]:
    """Split the rows matching ``condition`` into rowid ranges of about ``rows_per_slice`` rows each.

    Row counts are estimated by sampling rowids at both ends of a range. Oversized ranges are bisected and small adjacent
    ranges are merged. This costs a few seeks per slice, regardless of table size or rowid sparsity.
    """

    def sample_rowids(where: str, direction: str) -> list[int]:
        cursor = conn.execute(
            f"SELECT rowid FROM {table} WHERE {where} ORDER BY 1 {direction} LIMIT {_PROBE_SAMPLE_SIZE}"
        )
        return [rowid for (rowid,) in cursor]

    ranges = []
    last_range_size = rows_per_slice
    pending = [condition]
    while pending:
        head = sample_rowids(pending[-1], "ASC")
        tail = sample_rowids(pending.pop(), "DESC")
        if not head:
            continue
        low, high, n_rows = head[0], tail[0], len(head)
        if n_rows == _PROBE_SAMPLE_SIZE:
            n_rows = (
                n_rows * (high - low + 1) // (min(head[-1] - low, high - tail[-1]) + 1)
            )
        if n_rows > rows_per_slice:
            middle = (low + high) // 2
            pending += [
                f"rowid BETWEEN {middle + 1} AND {high}",
                f"rowid BETWEEN {low} AND {middle}",
            ]
        elif last_range_size + n_rows <= rows_per_slice:
            ranges[-1], last_range_size = (
                ranges[-1][0],
                high,
            ), last_range_size + n_rows
        else:
            ranges = [*ranges, (low, high)]
            last_range_size = n_rows
    return ranges
