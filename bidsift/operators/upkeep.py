"""Incremental summary maintenance from signed deltas: each changed award's preimage (``sign`` -1) and postimage (+1).

Counts and sums are updated by adding the delta. Distinct counts and concentration indexes are not additive, so they
are derived from tallies: additive totals per owner (buyer, vendor, state or central body) and partner. A partner is
counted while its tally has at least one award, and an owner's metrics can be recomputed without reading its awards.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    nullifzero,
    struct,
    when,
)

from bidsift.functions.numbers import percentage
from bidsift.operators import marts, measures
from bidsift.operators.hierarchy import is_central
from bidsift.operators.tallies import union_by_name
from bidsift.sources.layouts import union_bucketed

OWNER_KEY = ("owner", "ledger")
TALLY_KEY = (*OWNER_KEY, "unit", "partner")
# Dimension -> (key column, ledgers whose owners it describes), and table -> headline metric holding its row count.
_DIMENSION_LEDGERS = {
    "dim_org": ("org_id", ["org", "central"]),
    "dim_vendor": ("vendor_id", ["vendor"]),
}
_ROW_COUNT_METRICS = {
    "fact_tender": "total_tenders",
    "dim_org": "total_orgs",
    "dim_vendor": "total_vendors",
}


@dataclass(frozen=True)
class AdditiveSummary:
    """A summary of flagged awards with additive non-key columns. Rows are dropped when their ``size`` column is 0."""

    summarise: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    size: str | None = None

    def shift(self, signed: DataFrame) -> DataFrame:
        """Compute the delta for each summary row, omitting unchanged rows."""
        added, removed = (
            self.summarise(signed.where(col("sign") == sign)) for sign in (1, -1)
        )
        measure_columns = [name for name in added.columns if name not in self.keys]
        delta = self._summed(
            [added, removed.withColumns({name: -col(name) for name in measure_columns})]
        )
        return delta.where(
            array_contains(array(*(col(name) != 0 for name in measure_columns)), True)
        )

    def shifted(self, stored: DataFrame, delta: DataFrame) -> DataFrame:
        df = self._summed([stored, delta])
        # Trusted values are positive, so a sum of 0 means none remain and the total should be null.
        zero_to_null = {
            name: nullifzero(name)
            for name in ("total_value", "disclosed_value")
            if name in df.columns
        }
        return (df.where(col(self.size) > 0) if self.size else df).withColumns(
            zero_to_null
        )

    def _summed(self, dfs: Sequence[DataFrame]) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in dfs[0].columns if name not in self.keys
        )
        return union_by_name(dfs).groupBy(*self.keys).agg(*sums)


def tallies(placed: DataFrame) -> DataFrame:
    """Aggregate awards by ``TALLY_KEY``. Requires the columns added by ``hierarchy.with_hierarchy_columns``."""

    def build_key(
        ledger: str, owner: str, unit: str | None, partner: str, condition: Column
    ) -> Column:
        parts = (
            col(owner),
            lit(ledger),
            col(unit) if unit else lit(None).cast("string"),
            col(partner),
        )
        return when(
            condition,
            struct(*(part.alias(name) for part, name in zip(parts, TALLY_KEY))),
        )

    tally_keys = array(
        build_key("org", "org_id", None, "vendor_id", isnotnull("org_id")),
        build_key("vendor", "vendor_id", None, "org_id", isnotnull("vendor_id")),
        build_key("state", "state", "unit", "vendor_id", col("in_state")),
        build_key(
            "central",
            "org_id",
            "sub_unit",
            "vendor_id",
            is_central() & isnotnull("org_id"),
        ),
    )
    exploded = placed.select(
        "bids_received", "contract_value_inr", "value_is_suspect", inline(tally_keys)
    )
    return (
        exploded.where(isnotnull("ledger"))
        .groupBy(*TALLY_KEY)
        .agg(
            count("*").alias("awards"),
            measures.single_bid_count().alias("single_bids"),
            measures.disclosed_count().alias("disclosed"),
            measures.disclosed_value().alias("disclosed_value"),
        )
    )


TALLIES = AdditiveSummary(tallies, TALLY_KEY, "awards")
ADDITIVE_MARTS = {
    "sum_year": AdditiveSummary(marts.by_year, ["award_year"], "n_awards"),
    "sum_month": AdditiveSummary(
        marts.by_month, ["award_year", "award_month"], "n_awards"
    ),
    "sum_flag": AdditiveSummary(marts.by_flag, ["flag"]),
    "sum_risk": AdditiveSummary(marts.by_risk_score, ["risk_score"], "n_awards"),
    "sum_value_quality": AdditiveSummary(
        marts.by_value_quality, ["value_quality"], "n"
    ),
}


@dataclass(frozen=True)
class TalliedSummary:
    """An owner- or unit-level summary of one ``ledger``, with its column names for owner, partner count and unit."""

    ledger: str
    owner: str
    partners: str = "n_vendors"
    unit: str | None = None

    def rows(self, metrics: DataFrame) -> DataFrame:
        """Filter the output of ``figures`` to this summary's rows and apply its column names."""
        df = metrics.where(
            (col("ledger") == self.ledger) & (isnotnull("unit") == bool(self.unit))
        )
        renamed = df.withColumnsRenamed(
            {
                "owner": self.owner,
                "n_partners": self.partners,
                "unit": self.unit or "unit",
            }
        )
        return renamed.withColumn("n_awards", col("awards"))


TALLIED_MARTS = {
    "sum_org": TalliedSummary("org", "org_id"),
    "sum_vendor": TalliedSummary("vendor", "vendor_id", "n_orgs"),
    "sum_state": TalliedSummary("state", "state"),
    "sum_state_unit": TalliedSummary("state", "state", unit="unit"),
    "sum_central": TalliedSummary("central", "org_id"),
    "sum_central_unit": TalliedSummary("central", "org_id", unit="sub_unit"),
}


def figures(owner_tallies: DataFrame) -> DataFrame:
    """Compute metrics per unit, plus an owner-level rollup with a null ``unit``. Requires all tallies of each owner."""
    levels = explode(array_distinct(array(lit(None).cast("string"), "unit"))).alias(
        "level"
    )
    has_partner = isnotnull("partner")
    totals = (
        owner_tallies.select("*", levels)
        .groupBy(*OWNER_KEY, "level")
        .agg(
            F.sum("awards").alias("awards"),
            F.sum("disclosed_value").alias("total_value"),
            percentage(F.sum("disclosed"), F.sum("awards")).alias(
                "value_disclosed_pct"
            ),
            F.sum("single_bids").alias("n_single_bid"),
            percentage(F.sum("single_bids"), F.sum("awards")).alias("single_bid_pct"),
            count_distinct("unit").alias("n_units"),
            count_distinct("partner").alias("n_partners"),
            measures.concentration_index(when(has_partner, col("awards"))).alias(
                "hhi_count"
            ),
            measures.concentration_index(
                when(has_partner, col("disclosed_value"))
            ).alias("hhi_value"),
        )
    )
    return totals.withColumnRenamed("level", "unit")


def get_changed_owners(signed: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Return the ``OWNER_KEY`` of each owner whose dimension row changed, given signed deltas by table name."""
    return [
        signed[table].select(key, explode(lit(ledgers))).toDF(*OWNER_KEY)
        for table, (key, ledgers) in _DIMENSION_LEDGERS.items()
        if table in signed
    ]


def shifted_overview(
    stored: DataFrame, signed: DataFrame, others: Mapping[str, DataFrame]
) -> DataFrame:
    """Update the overview row from the award delta and any notice or dimension deltas in ``others``."""
    totals = AdditiveSummary(lambda awards: awards.agg(*marts.award_totals()), [])
    count_deltas = (
        df.agg(F.sum("sign").alias(_ROW_COUNT_METRICS[table]))
        for table, df in others.items()
    )
    delta = union_by_name([totals.shift(signed), *count_deltas])
    return marts.with_headline_labels(
        totals.shifted(stored.select(*marts.HEADLINE_METRICS), delta)
    )


def build_replacement_delta(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the signed delta that replaces ``stored`` with ``rows``. Extra columns in ``rows`` are ignored."""
    signed_dfs = [
        stored.withColumn("sign", lit(-1)),
        rows.select(*stored.columns, lit(1).alias("sign")),
    ]
    return compute_net_delta(union_bucketed(*signed_dfs), stored.columns)


def count_key_changes(signed: DataFrame, key: str) -> DataFrame:
    """Return one row counting the keys added, changed and removed in a ``compute_net_delta`` result."""
    net_sign = col("balance")
    return (
        signed.groupBy(key)
        .agg(F.sum("sign").alias("balance"))
        .agg(
            count_if(net_sign > 0).alias("n_added"),
            count_if(net_sign == 0).alias("n_changed"),
            count_if(net_sign < 0).alias("n_removed"),
        )
    )


def compute_net_delta(signed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project a signed delta onto ``columns``, summing the signs and dropping rows that cancel out."""
    return (
        signed.groupBy(*columns)
        .agg(F.sum("sign").alias("sign"))
        .where(col("sign") != 0)
    )


def get_postimage_rows(signed: DataFrame) -> DataFrame:
    return signed.where(col("sign") > 0)
