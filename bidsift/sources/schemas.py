"""Declared schemas of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from bidsift.functions.parsing import to_utc_timestamp_ntz


class SourceError(ValueError):
    """Raised when a table is missing or does not match its declared schema."""


_NON_TEXT_COLUMNS: dict[str, DataType] = {
    "internal_id": LongType(),
    "feature_id": LongType(),
    "listing_year": IntegerType(),
    "scraped_at": TimestampNTZType(),
}


def _build_schema(*columns: str) -> StructType:
    return StructType(
        [
            StructField(name, _NON_TEXT_COLUMNS.get(name, StringType()))
            for name in columns
        ]
    )


RAW_SCHEMAS = {
    "award_listings": _build_schema(
        "internal_id",
        "tender_id",
        "detail_url",
        "portal_type",
        "listing_year",
        "title",
        "org_name",
        "ref_no",
        "closing_date",
    ),
    "award_details": _build_schema("internal_id", "scraped_at", "details_json"),
    "notice_listings": _build_schema(
        "internal_id",
        "tender_id",
        "detail_url",
        "status",
        "portal_type",
        "title",
        "organisation_name",
        "corrigendum_url",
        "e_published_date",
        "tender_opening_date",
        "bid_submission_closing_date",
        "scraped_at",
    ),
    "notice_details": _build_schema("internal_id", "details_json"),
    # Column order matches the company register CSV.
    "company_register": _build_schema(
        "corporate_identification_number",
        "company_name",
        "company_status",
        "company_class",
        "company_category",
        "company_sub_category",
        "date_of_registration",
        "registered_state",
        "authorized_cap",
        "paidup_capital",
        "industrial_class",
        "principal_business_activity_as_per_cin",
        "registered_office_address",
        "registrar_of_companies",
        "email_addr",
        "latest_year_annual_return",
        "latest_year_financial_statement",
    ),
    "map_regions": _build_schema("feature_id", "feature_json"),
}

AWARD_TABLES = ("award_listings", "award_details")
NOTICE_TABLES = ("notice_listings", "notice_details")
SCRAPED_TABLES = AWARD_TABLES + NOTICE_TABLES

# PII columns, dropped on read so that they never reach downstream code.
PERSONAL_COLUMNS = ("email_addr",)


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Project a raw table onto its declared schema and drop PII columns.

    Integers are cast to the declared width, and timezone-aware timestamps are converted to UTC. Raises
    ``SourceError`` listing every missing column and any other type mismatch.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    columns, errors = {}, []
    for field in RAW_SCHEMAS[table]:
        name, expected, actual = (
            field.name,
            field.dataType,
            actual_types.get(field.name),
        )
        if actual is None:
            errors.append(f"column {name} is missing")
        elif actual == expected:
            columns[name] = name
        elif isinstance(actual, IntegralType) and isinstance(expected, IntegralType):
            columns[name] = col(name).cast(expected)
        elif isinstance(actual, TimestampType) and isinstance(
            expected, TimestampNTZType
        ):
            columns[name] = to_utc_timestamp_ntz(name).alias(name)
        else:
            errors.append(
                f"column {name} is {actual.simpleString()} instead of {expected.simpleString()}"
            )
    if errors:
        raise SourceError(f"table {table}: {'; '.join(errors)}")
    return df.select(
        [column for name, column in columns.items() if name not in PERSONAL_COLUMNS]
    )
