"""CSV I/O for company register files and result table exports."""

from __future__ import annotations

import csv
import re
import uuid
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_csv
from pyspark.sql.types import StructType

from bidsift.session import materialize, run_concurrently
from bidsift.sources.csv_records import HEADER_BYTES, fixed_splits, read_records
from bidsift.sources.schemas import PERSONAL_COLUMNS, RAW_SCHEMAS, SourceError
from bidsift.sources.storage import Location

# RFC 4180, as used by spreadsheets: quotes are doubled; backslashes and leading/trailing spaces are preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def read_register_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw company register from a CSV file or directory and materialize it without the email column.

    Large files are read in parallel, even with multiline fields. Each file's line ending is detected from its header.
    Raises ``SourceError`` if a file's header does not match the expected schema.
    """
    schema = RAW_SCHEMAS["company_register"]
    files = _list_data_files(spark, path)
    uris_by_line_end = defaultdict(list)
    for file, line_end in zip(
        files, run_concurrently(spark, _detect_line_ending, files)
    ):
        uris_by_line_end[line_end].append(file.uri)

    def parse_files(line_end: str) -> DataFrame:
        headers, records = read_records(spark, uris_by_line_end[line_end], line_end)
        for file, header in headers.items():
            if next(csv.reader([header.lower()])) != schema.names:
                raise SourceError(
                    f"the CSV header of {file} is not the register's: {header}"
                )
        return records.select(
            from_csv("record", schema.toDDL(), CSV_DIALECT).alias("cells")
        ).select("cells.*")

    with fixed_splits(spark):
        return materialize(
            reduce(DataFrame.union, map(parse_files, uris_by_line_end)).drop(
                *PERSONAL_COLUMNS
            ),
            "register",
        )


def export_csv(rows: DataFrame, path: str) -> None:
    """Write a DataFrame as a directory of CSV files, overwriting any previous export.

    Sort order is preserved across files in filename order. Nulls are written as empty fields and empty
    strings as ``""``. Raises ``FileExistsError`` if the directory contains anything other than an export.
    """
    Location(rows.sparkSession, path).require_replaceable(".csv")
    rows.write.options(**CSV_DIALECT).csv(path, mode="overwrite")


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``export_csv`` losslessly, failing on any row that does not match the schema."""
    # Empty fields are null regardless of nullValue; a sentinel that matches no data stops "" from becoming null too.
    reader = spark.read.options(
        **CSV_DIALECT, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    # With enforceSchema off, Spark compares each file's header with the schema and fails if they differ.
    return reader.csv(path, schema, multiLine=True, enforceSchema=False)


def _detect_line_ending(file: Location) -> str:
    match = re.search(rb"\r\n|\r|\n", file.head(HEADER_BYTES))
    return match[0].decode() if match else "\n"


def _list_data_files(spark: SparkSession, path: str) -> list[Location]:
    root = Location(spark, path)
    files = (
        [root]
        if root.is_file()
        else [file for file in root.children() if not file.name.startswith(("_", "."))]
    )
    if not files:
        raise SourceError(f"there are no CSV files at {path}")
    return files
