"""Single source of truth for table definitions and their dependencies."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when, xxhash64

from bidsift.functions import keys
from bidsift.operators import (
    corrections,
    crosswalk,
    dedup,
    dimensions,
    facts,
    flags,
    hierarchy,
    marts,
    quality,
    serving,
    skew,
    staging,
    upkeep,
    word_index,
)
from bidsift.operators.bloom import BloomFilter
from bidsift.session import materialize
from bidsift.sources.regions import regions_in_snapshot
from bidsift.sources.release import Release
from bidsift.sources.schemas import AWARD_TABLES, NOTICE_TABLES
from bidsift.sources.snapshot import Snapshot

STAGING_TABLES = ("stg_award", "stg_tender")
AWARD_MAP_TABLES = ("state_award", "central_award")
MODEL_TABLES = ("dim_org", "dim_vendor", "fact_award", "fact_tender", "flag_award")
VENDOR_FACT_COLUMNS = (
    "internal_id",
    "has_detail",
    "scraped_at",
    "org_name_raw",
    "winner_name_raw",
    "winner_addr_raw",
    "contract_value_raw",
    "contract_at",
    "bids_received",
)

_TABLE_BUILDERS: dict[str, Callable[[Tables], DataFrame]] = {}


def publishable(recipe: Callable[[Tables], DataFrame]) -> cached_property[DataFrame]:
    """Register a table builder and wrap it in a cached property that prefers the published table of the same name."""
    name = recipe.__name__
    _TABLE_BUILDERS[name] = recipe
    return cached_property(
        lambda tables: (
            tables.release.read(name) if tables.is_published(name) else recipe(tables)
        )
    )


class Tables:
    """Exposes every table of the dataset as a lazy DataFrame.

    Published tables are read from the release. All others are derived from their upstream tables, back to
    the raw snapshot if necessary. The same report can therefore run on a published release, where it reads
    a summary, or on a raw snapshot, where Spark prunes unused columns. With ``use_staging=False`` the
    release's staging tables are ignored, since they may come from a different snapshot.
    """

    def __init__(
        self, snapshot: Snapshot, release: Release, use_staging: bool = True
    ) -> None:
        self.snapshot = snapshot
        self.release = release
        self._use_staging = use_staging

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Tables:
        """Open the tables in a directory containing a raw snapshot, a published release, or both."""
        return cls(Snapshot(spark, data_dir), Release(spark, data_dir))

    @staticmethod
    def names() -> list[str]:
        """Return the names of all publishable tables."""
        return list(_TABLE_BUILDERS)

    def is_published(self, name: str) -> bool:
        return (self._use_staging or name not in STAGING_TABLES) and self.release.has(
            name
        )

    def derive(self, name: str) -> DataFrame:
        """Recompute a publishable table from its inputs, even if it is already published."""
        return _TABLE_BUILDERS[name](self)

    # Staging and model tables. Raw JSON is dropped: it is half the data volume and is not used downstream.

    @publishable
    def stg_award(self) -> DataFrame:
        return staging.stage_awards(
            *self.snapshot.read_feed(AWARD_TABLES), self.snapshot.n_buckets
        ).drop("raw_json")

    @publishable
    def stg_tender(self) -> DataFrame:
        return staging.stage_notices(
            *self.snapshot.read_feed(NOTICE_TABLES), self.snapshot.n_buckets
        ).drop("raw_json")

    @publishable
    def dim_org(self) -> DataFrame:
        return dimensions.build_org_dimension(self.award_listings, self.stg_tender)

    @publishable
    def dim_vendor(self) -> DataFrame:
        return dimensions.build_vendor_dimension(self.stg_award)

    @publishable
    def fact_award(self) -> DataFrame:
        return self.as_ruled(
            corrections.corrected,
            self._kept_captures.selectExpr(*facts.AWARD_FACT_COLUMNS),
        )

    @publishable
    def fact_tender(self) -> DataFrame:
        return facts.with_notice_facts(self.stg_tender).selectExpr(
            *facts.NOTICE_FACT_COLUMNS
        )

    @publishable
    def flag_award(self) -> DataFrame:
        facts_published = self.is_published("fact_award") and self.is_published(
            "fact_tender"
        )
        if facts_published and (
            bloom_filter := BloomFilter.of(self.fact_tender, "tender_id")
        ):
            joined_df = flags.with_notice_terms_bloom_filtered(
                self.fact_award, self.notice_collapse, bloom_filter, self.hot_tenders
            )
            return flags.with_score(joined_df).selectExpr(*flags.FLAG_TABLE_COLUMNS)
        return self._work_out_flags(self.fact_award).selectExpr(
            *flags.FLAG_TABLE_COLUMNS
        )

    # Summaries

    @publishable
    def sum_year(self) -> DataFrame:
        return marts.by_year(self.fact_award)

    @publishable
    def sum_month(self) -> DataFrame:
        return marts.by_month(self.fact_award)

    @publishable
    def sum_vendor(self) -> DataFrame:
        return marts.by_vendor(self.fact_award, self._if_published("dim_vendor"))

    @publishable
    def sum_org(self) -> DataFrame:
        return marts.by_org(self.fact_award, self.dim_org)

    @publishable
    def sum_flag(self) -> DataFrame:
        return marts.by_flag(self.flag_award)

    @publishable
    def sum_risk(self) -> DataFrame:
        return marts.by_risk_score(self.flag_award)

    @publishable
    def sum_overview(self) -> DataFrame:
        return marts.build_overview(
            self.fact_award,
            self.notice_ids,
            self.org_names,
            self._if_published("dim_vendor"),
        )

    @publishable
    def sum_value_quality(self) -> DataFrame:
        return marts.by_value_quality(self.fact_award)

    @publishable
    def sum_value_anomaly(self) -> DataFrame:
        return marts.find_value_anomalies(self.fact_award, *self.org_directory)

    @publishable
    def dq_report(self) -> DataFrame:
        return quality.transparency_report(self.model)

    # Hierarchies and the company crosswalk

    @publishable
    def state_award(self) -> DataFrame:
        mapping_df = hierarchy.get_state_awards(self.stg_award).select(
            "internal_id", "state", "unit"
        )
        return self.as_ruled(corrections.without_removed, mapping_df)

    @publishable
    def sum_state(self) -> DataFrame:
        return hierarchy.by_state(self.awards_in_states)

    @publishable
    def sum_state_unit(self) -> DataFrame:
        return hierarchy.by_state_unit(self.awards_in_states)

    @publishable
    def central_award(self) -> DataFrame:
        central_listings = self.award_listings.where(hierarchy.is_central())
        mapping_df = hierarchy.with_sub_unit(central_listings).select(
            "internal_id", "sub_unit"
        )
        return self.as_ruled(corrections.without_removed, mapping_df)

    @publishable
    def sum_central(self) -> DataFrame:
        return hierarchy.by_central_org(self.awards_with_sub_unit, self.dim_org)

    @publishable
    def sum_central_unit(self) -> DataFrame:
        return hierarchy.by_central_unit(self.awards_with_sub_unit, self.org_names)

    @publishable
    def vendor_company(self) -> DataFrame:
        return crosswalk.exact_matches(
            crosswalk.look_up_companies(self.dim_vendor, self.company_match_keys)
        )

    @publishable
    def regions(self) -> DataFrame:
        return regions_in_snapshot(self.snapshot)

    # Serving tables

    @publishable
    def awards_by_org(self) -> DataFrame:
        model = {
            name: getattr(self, name)
            for name in ("fact_award", "flag_award", "dim_org", "dim_vendor")
        }
        return serving.served_awards(model, self.state_award, self.central_award)

    @publishable
    def awards_by_vendor(self) -> DataFrame:
        return self.awards_by_org

    @publishable
    def awards_by_risk(self) -> DataFrame:
        return serving.build_risk_index_rows(
            self.with_flags(self.fact_award), *self.org_directory
        )

    @publishable
    def word_index(self) -> DataFrame:
        return word_index.build_postings(
            word_index.extract_word_occurrences(
                {"award": self.fact_award, "notice": self.fact_tender}
            )
        )

    @publishable
    def word_grams(self) -> DataFrame:
        return word_index.dictionary(
            self.word_index.select(*word_index.WORD_KEY).distinct()
        )

    @publishable
    def award_ranks(self) -> DataFrame:
        return word_index.build_rank_table("award", self.fact_award)

    @publishable
    def notice_ranks(self) -> DataFrame:
        return word_index.build_rank_table("notice", self.fact_tender)

    # Supporting tables for incremental award updates

    @publishable
    def notice_terms(self) -> DataFrame:
        return self.notice_collapse

    @publishable
    def award_tallies(self) -> DataFrame:
        return upkeep.tallies(
            hierarchy.with_hierarchy_columns(
                self.fact_award, *map(self._if_published, AWARD_MAP_TABLES)
            )
        )

    # Views that are never published. Each uses the cheapest source available in the directory.

    @property
    def model(self) -> dict[str, DataFrame]:
        """The five ``MODEL_TABLES``, keyed by name."""
        return {name: getattr(self, name) for name in MODEL_TABLES}

    @cached_property
    def award_listings(self) -> DataFrame:
        """The listing columns of ``stg_award``, available without parsing detail pages."""
        if self.is_published("stg_award"):
            return self.stg_award
        return staging.parse_award_listings(
            self.snapshot.read_for_parsing("award_listings")
        )

    @cached_property
    def notice_listings(self) -> DataFrame:
        """The listing columns of ``stg_tender``, available without parsing detail pages."""
        if self.is_published("stg_tender"):
            return self.stg_tender
        return staging.parse_notice_listings(
            self.snapshot.read_for_parsing("notice_listings")
        )

    @cached_property
    def notice_ids(self) -> DataFrame:
        """The ``tender_id`` of every row of ``fact_tender``."""
        notices = (
            self.fact_tender
            if self.is_published("fact_tender")
            else self.snapshot.read("notice_listings")
        )
        return notices.select("tender_id")

    @cached_property
    def notice_collapse(self) -> DataFrame:
        return flags.collapse_notices(self.fact_tender)

    @cached_property
    def hot_tenders(self) -> DataFrame:
        """Hot ``tender_id`` keys among awards. Counted on a sample, since they only determine the number of salts."""
        awards = (
            self.fact_award
            if self.is_published("fact_award")
            else self.snapshot.read("award_listings")
        )
        return skew.find_hot_keys(
            skew.count_by_key(
                awards.where(xxhash64("internal_id") % 32 == 0), "tender_id"
            )
        )

    @cached_property
    def org_name_keys(self) -> DataFrame:
        return dimensions.org_name_keys(self.award_listings, self.notice_listings)

    @cached_property
    def org_names(self) -> DataFrame:
        """Organisation names, with at least the ``org_id`` and ``org_name_raw`` columns of ``dim_org``."""
        return (
            self.dim_org
            if self.is_published("dim_org")
            else dimensions.get_org_display_names(self.org_name_keys)
        )

    @cached_property
    def org_directory(self) -> tuple[DataFrame, DataFrame]:
        """``org_names`` and the hot ``org_id`` keys. On a raw snapshot, both are computed in a single pass."""
        if self.is_published("fact_award"):
            return self.org_names, skew.find_hot_keys(
                skew.count_by_key(self.fact_award, "org_id")
            )
        orgs = materialize(
            dimensions.get_org_display_names(self.org_name_keys), "org-directory"
        )
        return orgs, skew.find_hot_keys(
            orgs.select("org_id", col("n_listings").alias("n_rows"))
        )

    @cached_property
    def org_totals(self) -> DataFrame:
        """Organisation totals, with at least the id and metric columns of ``sum_org``."""
        return (
            self.sum_org
            if self.is_published("sum_org")
            else marts.org_totals(self.fact_award)
        )

    @cached_property
    def unit_totals(self) -> DataFrame:
        """The union of ``sum_state_unit`` and ``sum_central_unit``; see ``hierarchy.union_unit_summaries``."""
        if self.is_published("fact_award"):
            return hierarchy.union_unit_summaries(
                self.sum_state_unit, self.sum_central_unit
            )
        return hierarchy.by_unit(self._kept_captures)

    @cached_property
    def awards_in_states(self) -> DataFrame:
        """The rows of ``fact_award`` that have a match in ``state_award``, with ``state`` and ``unit``."""
        if self.is_published("fact_award"):
            return self.fact_award.join(self.state_award, "internal_id")
        return hierarchy.get_state_awards(self._kept_captures)

    @cached_property
    def awards_with_sub_unit(self) -> DataFrame:
        """All rows of ``fact_award`` with the ``sub_unit`` from ``central_award``, or null if unmatched."""
        if self.is_published("fact_award"):
            return self.fact_award.join(self.central_award, "internal_id", "left")
        return hierarchy.with_sub_unit(self._kept_captures)

    @cached_property
    def awards_with_office(self) -> DataFrame:
        """All rows of ``fact_award`` with their procuring unit or sub-unit as ``office``, or null."""
        if self.is_served:
            awards = self.awards_by_org
        elif self.is_published("fact_award"):
            awards = hierarchy.with_hierarchy_columns(
                self.fact_award, self.state_award, self.central_award
            )
        else:
            awards = hierarchy.with_state(hierarchy.with_sub_unit(self._kept_captures))
            awards = awards.withColumn(
                "unit", when(hierarchy.is_in_state(), col("unit"))
            )
        return awards.withColumn("office", coalesce("unit", "sub_unit"))

    @cached_property
    def companies(self) -> DataFrame:
        """The parsed company register. Only available from a snapshot."""
        return crosswalk.parse_register(
            self.snapshot.read_for_parsing("company_register")
        )

    @cached_property
    def company_match_keys(self) -> DataFrame:
        return crosswalk.company_match_keys(self.companies)

    @cached_property
    def vendors_with_company(self) -> DataFrame:
        """Every vendor's id and name with its ``vendor_company`` columns, or nulls if unmatched."""
        if self.is_published("vendor_company"):
            vendors = self.dim_vendor.select("vendor_id", "name_raw")
            return vendors.join(
                self.vendor_company.drop("name_raw"), "vendor_id", "left"
            )
        return crosswalk.look_up_companies(self.dim_vendor, self.company_match_keys)

    def awards_of(self, key: str, value: str | None = None) -> DataFrame:
        """Return the awards for one ``org_id`` or ``vendor_id``, or all awards if ``value`` is None.

        With a drill-down store, the result includes ``serving.SERVING_COLUMNS`` and a lookup reads a single shard.
        """
        table = {"org_id": "awards_by_org", "vendor_id": "awards_by_vendor"}[key]
        if value is None:
            return self.release.read(table) if self.is_served else self.fact_award
        return (
            self.release.look_up(table, [value])
            if self.is_served
            else self.fact_award.where(col(key) == value)
        )

    @cached_property
    def is_served(self) -> bool:
        """Whether the directory contains a drill-down store."""
        return self.is_published("awards_by_org") and self.is_published(
            "awards_by_vendor"
        )

    def with_flags(
        self, awards: DataFrame, org_id: Column | str | None = None
    ) -> DataFrame:
        """Add the flag columns and ``risk_score`` to rows of ``fact_award``, unless already present.

        If all rows belong to one organisation, pass ``org_id`` to avoid reading other organisations' flags.
        """
        if "risk_score" in awards.columns:
            return awards
        if not self.is_published("flag_award"):
            return self._work_out_flags(awards)
        flags_df = (
            self.flag_award
            if org_id is None
            else self.flag_award.where(col("org_id").eqNullSafe(org_id))
        )
        return awards.join(
            flags_df.select("internal_id", *flags.FLAG_COLUMNS, "risk_score"),
            "internal_id",
        )

    def as_ruled(
        self,
        apply_corrections: Callable[[DataFrame, DataFrame], DataFrame],
        df: DataFrame,
    ) -> DataFrame:
        """Apply the release's accepted correction requests, if any, to rows derived from the raw tables."""
        return (
            apply_corrections(df, self.release.read("correction_log"))
            if self.is_published("correction_log")
            else df
        )

    def _if_published(self, name: str) -> DataFrame | None:
        return self.release.read(name) if self.is_published(name) else None

    def _work_out_flags(self, awards: DataFrame) -> DataFrame:
        return flags.with_flags(awards, self.notice_collapse, self.hot_tenders)

    @cached_property
    def _kept_captures(self) -> DataFrame:
        if not self.is_published("stg_award"):
            return facts.with_award_facts(dedup.deduplicate_captures(self.stg_award))
        keyed_df = self.stg_award.withColumn("award_key", dedup.award_key())
        return facts.with_award_facts(dedup.deduplicate_bucketed_captures(keyed_df))


class VendorTables(Tables):
    """Tables for reports that need both vendors and their awards.

    On a raw snapshot, detail pages are parsed once into a narrow materialised table from which both are derived.
    ``fact_award`` then contains only ``VENDOR_FACT_COLUMNS``, the ids and the value columns.
    """

    @cached_property
    def stg_award(self) -> DataFrame:
        if self.is_published("stg_award"):
            return self._narrowed(self.release.read("stg_award"))
        return materialize(self._narrowed(self.derive("stg_award")), "vendor-captures")

    @cached_property
    def fact_award(self) -> DataFrame:
        if self.is_published("fact_award"):
            return self.release.read("fact_award")
        id_columns = {
            "org_id": keys.org_id("org_name_raw"),
            "vendor_id": keys.vendor_id("winner_name_raw"),
        }
        return facts.with_value_tiers(
            dedup.deduplicate_by_award_key(self.stg_award).withColumns(id_columns)
        )

    @staticmethod
    def _narrowed(captures: DataFrame) -> DataFrame:
        return captures.select(
            dedup.award_key().alias("award_key"), *VENDOR_FACT_COLUMNS
        )
