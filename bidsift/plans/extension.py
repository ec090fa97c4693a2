"""Incrementally load new captures into a published release, without reparsing or rewriting unchanged data.

Changes propagate downstream as signed deltas. The delivered captures update the staging tables, which in turn update
the notices, the dimensions and award deduplication. All three affect the awards, from which every summary is derived.
A new notice can therefore raise an existing award's score, and a new spelling can rename a vendor in all its awards.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, md5

from bidsift.functions import keys
from bidsift.operators import (
    corrections,
    crosswalk,
    dedup,
    dimensions,
    facts,
    flags,
    hierarchy,
    upkeep,
)
from bidsift.operators.skew import is_unique_key
from bidsift.operators.tallies import union_with_labels, union_by_name
from bidsift.plans.build import REGISTER, ReleaseBuilder
from bidsift.plans.changes import (
    AwardChange,
    described,
    build_postimage_rows,
    read_preimage_rows,
    open_for_changes,
)
from bidsift.plans.tables import AWARD_MAP_TABLES, STAGING_TABLES
from bidsift.session import materialize_compactly, run_concurrently
from bidsift.sources.layouts import union_bucketed
from bidsift.sources.release import Draft, Selection
from bidsift.sources.schemas import AWARD_TABLES, NOTICE_TABLES, SourceError
from bidsift.sources.snapshot import Snapshot

_RAW_TABLES = {"stg_award": AWARD_TABLES, "stg_tender": NOTICE_TABLES}
_TABLE_KEYS = {
    "dim_org": "org_id",
    "dim_vendor": "vendor_id",
    "vendor_company": "vendor_id",
    "notice_terms": "tender_id",
}
# Columns of each referenced table that are denormalized onto award rows.
_DENORMALIZED_COLUMNS = {
    "dim_org": ("org_name_raw",),
    "dim_vendor": ("name_raw",),
    "notice_terms": flags.NOTICE_TERM_COLUMNS,
}


def extend_release(
    spark: SparkSession,
    delivery_dir: str,
    release_dir: str,
    *,
    register_csv: str | None = None,
) -> DataFrame:
    """Load a directory of raw captures into a release and count the added, changed and removed rows per model table.

    The delivery contains listings and detail pages for awards, notices or both. Captures are upserted by id, so a
    late-arriving page must be delivered with its listing. The result is a single new version equivalent to a full
    refresh from all captures so far: accepted requests are carried forward, and a recaptured award overrides any
    change batch applied to it. Only the delivery is parsed and only files with changed rows are written, but a few
    columns of the staging and fact tables are scanned. Replaying a delivery publishes nothing.

    A release with a company crosswalk needs the register, in the delivery or as ``register_csv``; only new and renamed
    vendors are looked up in it. Raises ``SourceError``, leaving the release unchanged, for a missing table or column.
    """
    delivery = Snapshot(spark, delivery_dir, register_csv)
    if not any(
        delivery.has(table) for tables in _RAW_TABLES.values() for table in tables
    ):
        raise SourceError(f"{delivery_dir} holds neither awards nor notices")
    with open_for_changes(spark, release_dir, *STAGING_TABLES).next_version() as draft:
        deltas = IncrementalLoad(ReleaseBuilder(delivery, draft, has_staged=True)).run()
    return union_with_labels(
        "table_name",
        {
            table: upkeep.count_key_changes(delta, _get_key_column(table))
            for table, delta in deltas.items()
        },
    )


@dataclass(frozen=True)
class IncrementalLoad:
    """Applies a delivery to a draft in steps, passing the signed deltas of the changed tables downstream."""

    build: ReleaseBuilder

    @property
    def draft(self) -> Draft:
        return self.build.release

    def run(self) -> dict[str, DataFrame]:
        """Update every table and return the deltas of the five model tables."""
        draft = self.draft
        self.build.check_sources([REGISTER] if draft.has("vendor_company") else [])
        capture_delta, notice_delta = run_concurrently(
            draft.spark, self._stage, STAGING_TABLES
        )
        steps = (
            lambda: self._copies(capture_delta),
            lambda: self._notices(notice_delta),
            lambda: self._vendors(capture_delta),
        )
        captures, *step_deltas = run_concurrently(
            draft.spark, lambda step: step(), [*steps, self._orgs]
        )
        related_deltas = {
            table: delta for deltas in step_deltas for table, delta in deltas.items()
        }

        award_delta = self._awards(captures, related_deltas)
        del related_deltas["notice_terms"]
        if draft.is_changed:
            AwardChange(draft, award_delta, related_deltas).apply(skip=AWARD_MAP_TABLES)
        net_deltas = {
            table: upkeep.compute_net_delta(award_delta, draft.columns(table))
            for table in ("fact_award", "flag_award")
        }
        return related_deltas | net_deltas

    def _stage(self, table: str) -> DataFrame:
        is_delivered = any(map(self.build.snapshot.has, _RAW_TABLES[table]))
        incoming = (
            self.build.staged(table)
            if is_delivered
            else self.draft.read_files(table, [])
        )
        incoming = self.draft.aligned(incoming.distinct(), f"delivered-{table}")
        id_counts = incoming.groupBy("internal_id").count()
        if invalid := id_counts.where(
            isnull("internal_id") | (col("count") > 1)
        ).first():
            raise SourceError(
                f"each capture in {_RAW_TABLES[table][0]} needs an id of its own: {invalid.internal_id}"
            )
        return self._exchange(
            table, self.draft.select(incoming, "internal_id"), incoming
        )

    def _notices(self, staging_delta: DataFrame) -> dict[str, DataFrame]:
        """Update the notice fact and the representative notice of each tender id whose notices changed."""
        draft = self.draft
        incoming = facts.with_notice_facts(upkeep.get_postimage_rows(staging_delta))
        fact_delta = self._exchange(
            "fact_tender", draft.select(staging_delta, "internal_id"), incoming
        )
        tender_ids = draft.select(fact_delta.where(flags.has_tender_id()), "tender_id")
        terms = flags.collapse_notices(tender_ids.of(draft.read("fact_tender")))
        return {
            "fact_tender": fact_delta,
            "notice_terms": self._exchange("notice_terms", tender_ids, terms),
        }

    def _orgs(self) -> dict[str, DataFrame]:
        """Recompute ``dim_org`` from three staging columns, since any notice can change a buyer's most common type."""
        return {
            "dim_org": self._exchange(
                "dim_org", None, self.build.tables.derive("dim_org")
            )
        }

    def _vendors(self, capture_delta: DataFrame) -> dict[str, DataFrame]:
        """Update the vendor dimension and the company crosswalk.

        A vendor's row holds its minimum name and address, so it can be merged with new captures directly. Only vendors
        that lose a capture need to be recomputed from staging.
        """
        draft = self.draft
        vendor_id = keys.vendor_id("winner_name_raw")
        variant_delta = upkeep.compute_net_delta(
            capture_delta, dimensions.WINNER_COLUMNS
        ).withColumn("vendor_id", vendor_id)
        variant_delta = materialize_compactly(
            variant_delta.dropna(subset="vendor_id"), "changed-spellings"
        )
        affected_ids, recompute_ids = (
            draft.select(rows, "vendor_id")
            for rows in (variant_delta, variant_delta.where("sign < 0"))
        )
        existing = recompute_ids.of(
            draft.rows("dim_vendor", affected_ids), "left_anti"
        ).select("name_raw", "address_raw")
        candidates = [
            existing.toDF(*dimensions.WINNER_COLUMNS),
            upkeep.get_postimage_rows(variant_delta),
        ]
        if recompute_ids:
            staged_variants = dimensions.get_winner_variants(draft.read("stg_award"))
            candidates.append(
                recompute_ids.of(
                    staged_variants.withColumn("vendor_id", md5("name_norm"))
                )
            )
        vendor_delta = self._exchange(
            "dim_vendor",
            affected_ids,
            dimensions.build_vendor_dimension(union_by_name(candidates)),
        )

        name_delta = upkeep.compute_net_delta(vendor_delta, ["vendor_id", "name_raw"])
        if draft.has("vendor_company") and (
            renamed_ids := draft.select(name_delta, "vendor_id")
        ):
            matches = crosswalk.look_up_companies(
                upkeep.get_postimage_rows(name_delta),
                self.build.tables.company_match_keys,
            )
            self._exchange(
                "vendor_company", renamed_ids, crosswalk.exact_matches(matches)
            )
        return {"dim_vendor": vendor_delta}

    def _copies(self, capture_delta: DataFrame) -> DataFrame:
        """Return all captures of the awards whose captures or correction requests changed.

        Also updates the correction log and both award maps.
        """
        draft = self.draft
        affected_keys = capture_delta.select(dedup.award_key().alias("award_key"))
        if draft.has("correction_log") and not capture_delta.isEmpty():
            self.build.carry_requests_forward()
            join_keys = ["request_key", "batch", "internal_id", "applied"]
            changed_entries = draft.read("correction_log").join(
                draft.base.read("correction_log"), join_keys, "left_anti"
            )
            affected_keys = affected_keys.union(changed_entries.select("award_key"))
        staged = draft.read("stg_award").withColumn("award_key", dedup.award_key())
        affected_keys = materialize_compactly(
            affected_keys.distinct(), "touched-awards"
        )
        captures = staged.join(affected_keys, "award_key", "left_semi")
        if is_unique_key(staged, "internal_id"):
            # Shuffle only keys and ids, so the wide rows stay in their buckets.
            captures = staged.join(
                captures.select("internal_id").hint("shuffle_hash"),
                "internal_id",
                "left_semi",
            )
        captures = draft.aligned(captures, "copies")

        ids = draft.select(captures, "internal_id")
        with_hierarchy = hierarchy.with_state(hierarchy.with_sub_unit(captures))
        maps = dict(
            zip(
                AWARD_MAP_TABLES,
                hierarchy.build_award_maps(
                    self.build.tables.as_ruled(
                        corrections.without_removed, with_hierarchy
                    )
                ),
            )
        )
        run_concurrently(
            draft.spark,
            lambda table: self._exchange(table, ids, maps[table]),
            filter(draft.has, maps),
        )
        return captures

    def _awards(
        self, captures: DataFrame, related_deltas: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Return the delta for the deduplicated captures and for awards whose notice, buyer or vendor changed."""
        draft = self.draft
        id_dfs = [captures.select("internal_id")]
        for table, columns in _DENORMALIZED_COLUMNS.items():
            net_delta = upkeep.compute_net_delta(
                related_deltas[table], [_TABLE_KEYS[table], *columns]
            )
            id_dfs.append(
                draft.read("flag_award")
                .join(net_delta, _TABLE_KEYS[table], "left_semi")
                .select("internal_id")
            )
        ids = draft.select(
            draft.aligned(union_by_name(id_dfs).distinct(), "affected-awards"),
            "internal_id",
        )

        deduplicated = facts.with_award_facts(
            dedup.deduplicate_bucketed_captures(captures)
        ).select(*facts.AWARD_FACT_COLUMNS)
        indirectly_affected = draft.rows("fact_award", ids).join(
            captures, "internal_id", "left_anti"
        )
        awards = union_bucketed(
            self.build.tables.as_ruled(corrections.corrected, deduplicated),
            indirectly_affected,
        )
        images = [
            (draft.base, read_preimage_rows(draft.base, ids)),
            (draft, build_postimage_rows(draft, ids, awards)),
        ]
        delta = union_bucketed(
            *run_concurrently(draft.spark, lambda image: described(*image), images)
        )
        return draft.aligned(delta, "signed-awards")

    def _exchange(
        self, table: str, selection: Selection | None, rows: DataFrame
    ) -> DataFrame:
        """Replace the selected rows (all rows if ``None``) and return the delta. Unchanged rows are skipped."""
        draft = self.draft
        existing = (
            draft.read(table) if selection is None else draft.rows(table, selection)
        )
        materialize = materialize_compactly if table in _TABLE_KEYS else draft.aligned
        delta = materialize(
            upkeep.build_replacement_delta(existing, rows), f"{table}-changes"
        )
        draft.patch(
            table,
            draft.select(delta, _get_key_column(table)),
            upkeep.get_postimage_rows(delta),
        )
        return delta


def _get_key_column(table: str) -> str:
    return _TABLE_KEYS.get(table, "internal_id")
