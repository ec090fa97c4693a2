"""Parse raw portal and company register strings into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    nullif,
    regexp_replace,
    rlike,
    timestamp_add,
    trim,
    try_to_date,
    try_to_timestamp,
    unix_micros,
    when,
)

AMOUNT_TYPE = "decimal(18,2)"

# Formats of portal timestamps ("07-Nov-2018 03:10 PM") and register dates ("18-08-2004").
# The regexes reject input that Spark's parser would accept: extra digits and year zero.
PORTAL_TIME_FORMAT = "d-MMM-yyyy h:mm a"
PORTAL_TIME_PATTERN = (
    r"\A[0-9]{1,2}-[A-Za-z]{3}-(?!0000)[0-9]{4} [0-9]{1,2}:[0-9]{2} [AaPp][Mm]\z"
)
REGISTER_DATE_FORMAT = "dd-MM-yyyy"
REGISTER_DATE_PATTERN = r"\A[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}\z"


def strip_non_numeric(text: Column | str) -> Column:
    """Remove everything except digits and dots, including currency symbols, commas and minus signs."""
    return regexp_replace(text, "[^0-9.]+", "")


def amount(text: Column | str) -> Column:
    """Parse a rupee amount, rounding half up to two decimal places: "₹ 4,82,000.5" becomes 482000.50."""
    return nullif(strip_non_numeric(text), lit("")).try_cast(AMOUNT_TYPE)


def whole_number(text: Column | str) -> Column:
    """Strip non-digits and parse the result as a 32-bit integer: "3 (three)" becomes 3."""
    return nullif(regexp_replace(text, "[^0-9]+", ""), lit("")).try_cast("int")


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC, regardless of the session time zone."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def portal_time(text: Column | str) -> Column:
    """Parse a portal's wall-clock time as a TIMESTAMP_NTZ, regardless of the session time zone.

    ``try_to_timestamp`` only returns zoned timestamps and would shift those that fall in a
    daylight-saving gap, so the string is parsed as UTC.
    """
    trimmed = trim(text)
    timestamp = try_to_timestamp(
        concat(trimmed, lit("Z")), lit(PORTAL_TIME_FORMAT + "X")
    )
    return when(trimmed.rlike(PORTAL_TIME_PATTERN), to_utc_timestamp_ntz(timestamp))


def register_date(text: Column | str) -> Column:
    """Parse a date in the company register's format."""
    return when(
        rlike(text, lit(REGISTER_DATE_PATTERN)), try_to_date(text, REGISTER_DATE_FORMAT)
    )


def plain_number(text: Column) -> Column:
    """Parse digits with an optional fractional part as a double. Return null for any other format."""
    return when(text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))
