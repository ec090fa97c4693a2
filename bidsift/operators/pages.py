"""Extract fields from the JSON payloads of scraped detail pages."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from bidsift.functions.evaluation import with_pushdown_barrier

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# Generated randomly per process to avoid collisions with payload content.
_SENTINEL = uuid.uuid4().hex
# Matches the next number outside a string that has a fraction or exponent, along with the text before it.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=\s*[,\]}])"
)


def parse_json_fields(details: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add ``is_valid`` and a string column per entry of ``fields`` (column name to top-level ``details_json`` key).

    A payload is valid if it is exactly one complete JSON object; otherwise all its fields are null. Non-string
    values are returned as JSON text, preserving the original number formatting.
    """
    envelope, page, columns = _build_parse_expressions(tuple(fields.items()))
    parsed = details.withColumn("_envelope", envelope).withColumn("_page", page)
    return parsed.select(*details.columns, *columns)


@cache
def _build_parse_expressions(
    fields: tuple[tuple[str, str], ...],
) -> tuple[Column, Column, list[Column]]:
    page_schema = StructType(
        [
            StructField(key, StringType())
            for key in (*(key for _, key in fields), _SENTINEL)
        ]
    )
    envelope_schema = StructType(
        [
            StructField(_SENTINEL, ArrayType(page_schema)),
            StructField("broken", StringType()),
        ]
    )
    # The parser would rewrite 12500000.0 as "1.25E7", so quote floats as sentinel-delimited strings.
    payload = regexp_replace(
        "details_json", _NEXT_FLOAT_PATTERN, f'$1"{_SENTINEL}$2\\{_SENTINEL}"'
    )
    # Spark stops parsing after the first object. Append a sentinel object: a payload is valid only if that comes next.
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), payload, lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    envelope = with_pushdown_barrier(
        from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)
    )

    items = col("_envelope")[_SENTINEL]
    page = when(
        isnull("_envelope.broken") & get(items, 1)[_SENTINEL].isNotNull(), get(items, 0)
    )
    field_columns = [
        _strip_sentinel(col("_page")[key]).alias(name) for name, key in fields
    ]
    return envelope, page, [isnotnull("_page").alias("is_valid"), *field_columns]


def _strip_sentinel(text: Column) -> Column:
    return when(
        text.contains(_SENTINEL), regexp_replace(text, f'"?{_SENTINEL}"?', "")
    ).otherwise(text)
