"""Helpers for comparing results with each other and with their SQL specifications."""

from __future__ import annotations

import csv
import json
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cache
from io import StringIO
from pathlib import Path
from threading import Lock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from bidsift.sources.schemas import RAW_SCHEMAS
from bidsift.specifications import Specifications

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def to_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def evaluate(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence,
    dtype=pa.string(),
) -> list:
    """Apply a column function to each value and return the results."""
    df = spark.createDataFrame(pa.table({"value": pa.array(values, dtype)}))
    return [row[0] for row in df.select(function(col("value"))).collect()]


def read_exported_rows(export_dir: Path) -> list[dict[str, str]]:
    """Read the rows of a CSV export in part-file order, without Spark."""
    buffers = (
        StringIO(file.read_text(encoding="utf-8"))
        for file in sorted(export_dir.glob("part-*.csv"))
    )
    return [row for buffer in buffers for row in csv.DictReader(buffer)]


def read_published_tables(release_dir: str | Path) -> dict[str, Counter]:
    """Read every table in a release's current version, without using Spark or bidsift."""
    versions_dir = Path(release_dir, "versions")
    manifest_path = (
        versions_dir
        / Path(release_dir, "CURRENT").read_text().strip()
        / "manifest.json"
    )
    tables = {}
    for table, metadata in json.loads(manifest_path.read_text())["tables"].items():
        files = (
            file
            for version, replaced_files in metadata["parts"].items()
            for file in (versions_dir / version / table).rglob("part-*")
            if f"{file.parent.name}/{file.name}" not in replaced_files
        )
        rows = (
            row.values()
            for file in files
            for row in pq.ParquetFile(file).read(metadata["types"]).to_pylist()
        )
        tables[table] = Counter(
            tuple(tuple(value) if isinstance(value, list) else value for value in row)
            for row in rows
        )
    return tables


def differing_tables(left_dir: str | Path, right_dir: str | Path) -> set[str]:
    """Return the names of the tables that differ between two releases."""
    left = read_published_tables(left_dir)
    right = read_published_tables(right_dir)
    return {table for table in {*left, *right} if left.get(table) != right.get(table)}


class Expected:
    """Expected results for a raw snapshot, each computed once by running its SQL specification in DuckDB."""

    def __init__(self, source_dir: str, *extra_spec_dirs: Path) -> None:
        self.specifications = Specifications(*extra_spec_dirs)
        self.database = duckdb.connect()
        self._one_at_a_time = Lock()
        for table in RAW_SCHEMAS:
            self.database.execute(
                f"CREATE VIEW {table} AS FROM '{source_dir}/{table}.parquet'"
            )

    def result(self, name: str) -> duckdb.DuckDBPyRelation:
        for step in (*self.specifications.needs(name), name):
            self.database.execute(
                f"CREATE TABLE IF NOT EXISTS {step} AS {self.specifications.texts[step]}"
            )
        return self.database.sql(f"FROM {name}")

    def rows(self, name: str) -> list[dict]:
        result = self.result(name)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]

    def check(self, name: str, actual: DataFrame) -> None:
        """Assert that column names, types and rows match the specification exactly. Thread-safe."""
        actual_rows = to_multiset(actual)
        with self._one_at_a_time:
            result = self.result(name)
            types = [
                SPARK_TYPES.get(str(dtype), str(dtype).lower())
                for dtype in result.types
            ]
            expected_dtypes = list(zip(result.columns, types))
            expected_rows = Counter(result.fetchall())
        assert actual.dtypes == expected_dtypes
        assert (
            list(actual_rows - expected_rows)[:3],
            list(expected_rows - actual_rows)[:3],
        ) == ([], [])


expected = cache(Expected)
