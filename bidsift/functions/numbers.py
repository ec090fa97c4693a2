"""Percentages and Indian currency units. All results are rounded once, half up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, format_number, lit, try_divide, when

LAKH = 10**5
CRORE_DIGITS = 7
LAKH_CRORE_DIGITS = 12


def percentage(numerator: Column, denominator: Column, digits: int = 1) -> Column:
    """Return the ratio of two counts as a percentage, or null if the denominator is zero."""
    return F.round(try_divide(numerator * 100, denominator), digits)


def weighted_percentage(pct_col: str, weight_col: str) -> Column:
    """Aggregate one-decimal percentages to a weighted mean, summing integer tenths to keep rounding ties exact."""
    tenths = F.round(col(pct_col) * 10).cast("bigint")
    return F.round(
        try_divide(F.sum(tenths * col(weight_col)), F.sum(weight_col) * 10), 1
    )


def _convert_to_units(rupees: Column | str, unit_digits: int, digits: int) -> Column:
    # Round first, because dividing a high-precision decimal reduces its scale to six.
    return F.round(rupees, digits - unit_digits) / 10**unit_digits


def exact_crore(rupees: Column | str, digits: int = 2) -> Column:
    """Convert a decimal amount to crore (10,000,000 rupees), keeping the decimal type for exact sums."""
    return _convert_to_units(rupees, CRORE_DIGITS, digits)


def crore(rupees: Column | str, digits: int = 2) -> Column:
    """Convert a decimal amount to crore (10,000,000 rupees) as a double, for display."""
    return exact_crore(rupees, digits).cast("double")


def rupee_label(rupees: Column) -> Column:
    """Format an amount as "₹1,234.50 Cr", or "₹1.25 lakh Cr" from 100,000 crore up. Null becomes "-"."""

    def format_in(unit_digits: int, unit: str) -> Column:
        return concat(
            lit("₹"),
            format_number(_convert_to_units(rupees, unit_digits, 2), 2),
            lit(f" {unit}"),
        )

    return (
        when(rupees.isNull(), "-")
        .when(rupees >= 10**LAKH_CRORE_DIGITS, format_in(LAKH_CRORE_DIGITS, "lakh Cr"))
        .otherwise(format_in(CRORE_DIGITS, "Cr"))
    )


def is_whole_lakh(rupees: Column) -> Column:
    """Check for a positive multiple of 100,000 rupees, which is typical of estimates but rare for actual prices."""
    return (rupees > 0) & (rupees % LAKH == 0)
