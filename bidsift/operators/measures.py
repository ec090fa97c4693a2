"""Aggregate expressions over award facts, shared so that all summaries use the same definitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from bidsift.functions.numbers import percentage


def _summable_value() -> Column:
    # Spark adds ten digits of precision to a sum, which makes totals decimal(38,2).
    return col("contract_value_inr").cast("decimal(28,2)")


def stated_value() -> Column:
    """Sum all parsed contract values, including suspect ones."""
    return F.sum(_summable_value())


def disclosed_value() -> Column:
    """Sum the non-suspect contract values. The result is null if there are none."""
    return F.sum(when(~col("value_is_suspect"), _summable_value()))


def disclosed_count() -> Column:
    """Count the awards whose value is not suspect."""
    return count_if(~col("value_is_suspect"))


def single_bid_count() -> Column:
    """Count the awards known to have received exactly one bid."""
    return count_if(col("bids_received") == 1)


def single_bid_pct() -> Column:
    """Return single-bid awards as a percentage of all awards, including those with an unknown bid count."""
    return percentage(single_bid_count(), count("*"))


def concentration_index(vendor_total: Column) -> Column:
    """Compute the Herfindahl-Hirschman index (0 to 10,000) over one row per vendor, ignoring null totals.

    The sum of squared shares equals the sum of squares over the squared sum, so the index is an ordinary
    aggregate and needs no window over a buyer's vendors.
    """
    hhi = try_divide(
        F.sum(F.pow(vendor_total, 2)) * 10_000, F.pow(F.sum(vendor_total), 2)
    )
    # The inner round removes floating-point error, which would otherwise determine how exact halves are rounded.
    return F.round(F.round(hhi, 9), 1)
