"""Filters, sort orders and display columns shared across reports."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, isnotnull

from bidsift.functions.numbers import crore
from bidsift.functions.text import contains_keyword

# Years outside this range are data entry errors in the source.
PLAUSIBLE_YEARS = (2010, 2026)


def validate_options(
    option_name: str, selected: str | Sequence[str], allowed: Collection[str]
) -> list[str]:
    """Return the selected options as a deduplicated list. Raises ``ValueError`` for an unknown option."""
    options = [selected] if isinstance(selected, str) else list(dict.fromkeys(selected))
    for option in options:
        if option not in allowed:
            raise ValueError(
                f"unknown {option_name} {option!r}; choose from {', '.join(allowed)}"
            )
    return options


def filter_by_value(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """Filter to rows where ``column`` equals ``value``, or is non-null if ``value`` is None."""
    return df.where(isnotnull(column) if value is None else col(column) == value)


def matching(df: DataFrame, column: str, keyword: str | None) -> DataFrame:
    """Filter to rows where ``column`` contains ``keyword``, ignoring case. A None or blank keyword keeps all rows."""
    return (
        df.where(contains_keyword(column, keyword))
        if keyword and keyword.strip()
        else df
    )


def largest_first() -> list[Column | str]:
    """Return sort keys for descending stated value. Suspect values are included so that junk appears at the top."""
    return [desc_nulls_last("contract_value_inr"), "internal_id"]


def riskiest_first() -> list[Column | str]:
    """Return sort keys for flagged awards: risk score, then stated value, both descending."""
    return [desc("risk_score"), *largest_first()]


def with_display_columns(awards: DataFrame) -> DataFrame:
    """Add the ``winner``, ``value_cr`` and ``bids`` display columns used in award lists."""
    return awards.withColumns(
        {
            "winner": col("winner_name_raw"),
            "value_cr": crore("contract_value_inr", 3),
            "bids": col("bids_received"),
        }
    )
