"""Incrementally apply award additions, replacements and withdrawals to a published release."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
)

from bidsift.operators import (
    corrections,
    facts,
    flags,
    hierarchy,
    marts,
    quality,
    serving,
    upkeep,
    word_index,
)
from bidsift.operators.skew import join_preserving_buckets
from bidsift.operators.tallies import union_with_labels, union_by_name
from bidsift.plans.build import INCREMENTAL_STATE, building
from bidsift.plans.tables import AWARD_MAP_TABLES, MODEL_TABLES
from bidsift.session import materialize_compactly, run_concurrently
from bidsift.sources.layouts import LAYOUTS, union_bucketed
from bidsift.sources.release import Draft, Release, Selection

CHANGE_TYPES = ("add", "replace", "withdraw")
HIERARCHY_COLUMNS = ("state", "unit", "sub_unit")
_REPORT_SCHEMA = """
    batch int, mart string, group_id string, vendor_name string, n_awards bigint, total_value decimal(38,2),
    n_single_bid bigint, n_distinct bigint, hhi_count double, hhi_value double
"""


def maintain_summaries(
    spark: SparkSession, release_dir: str, changes_path: str, batch: int
) -> DataFrame:
    """Apply a Parquet table of added, replaced and withdrawn awards as a numbered batch; see ``apply_change_batch``."""
    return apply_change_batch(release_dir, spark.read.parquet(changes_path), batch)


def apply_change_batch(release_dir: str, changes: DataFrame, batch: int) -> DataFrame:
    """Apply a change batch and return the updated summaries for the affected buyers and vendors, plus the overview.

    Each row has an ``internal_id`` and a ``change``: ``withdraw``, or ``add`` or ``replace`` with the ``fact_award``
    columns. If the batch includes ``state``, ``unit`` and ``sub_unit``, it also sets the awards' hierarchy mappings.
    Flags, summaries and serving tables are updated in a single new version; dimensions, notices and accepted
    corrections are preserved. The release records the ``batch`` number, so a replay is a no-op that returns no rows.

    Raises ``ValueError``, leaving the release unchanged, for an unknown change type, a missing column or conflicting
    changes to the same award.
    """
    release = open_for_changes(
        changes.sparkSession, release_dir, "sum_org", "sum_vendor", "sum_overview"
    )
    if batch in release.manifest.batches:
        return release.spark.createDataFrame([], _REPORT_SCHEMA)
    changes = _validate_changes(changes, release)
    with release.next_version() as draft:
        awards = changes.where(col("change") != "withdraw").drop("change")
        if draft.has("correction_log"):
            awards = corrections.corrected(awards, draft.read("correction_log"))
        ids = draft.select(changes, "internal_id")
        delta = replace_awards(draft, ids, awards)
        if draft.has("correction_log"):
            log_entries = ids.of(draft.read("correction_log")).join(
                upkeep.get_postimage_rows(delta), "internal_id", "left_semi"
            )
            draft.patch(
                "award_note", ids, corrections.get_latest_amendments(log_entries)
            )
        draft.manifest.batches = [*draft.manifest.batches, batch]
    return _summarize_affected_groups(draft, delta).select(
        lit(batch).alias("batch"), "*"
    )


def open_for_changes(spark: SparkSession, release_dir: str, *needed: str) -> Release:
    """Open a release, requiring the model and ``needed`` tables. Publish the incremental state first if missing."""
    release = Release(spark, release_dir)
    release.require(*MODEL_TABLES, *needed)
    if all(map(release.has, INCREMENTAL_STATE.tables)):
        return release
    with building(spark, release_dir, release_dir) as builder:
        builder.run(INCREMENTAL_STATE)
    return builder.release


def replace_awards(draft: Draft, ids: Selection, awards: DataFrame) -> DataFrame:
    """Replace the awards selected by ``ids`` with ``awards`` in every table and return the signed delta."""
    images = run_concurrently(
        draft.spark,
        partial(described, draft),
        [read_preimage_rows(draft, ids), build_postimage_rows(draft, ids, awards)],
    )
    delta = draft.aligned(union_bucketed(*images), "signed-awards")
    AwardChange(draft, delta).apply()
    return delta


@dataclass(frozen=True)
class AwardChange:
    """Propagates an award delta to the downstream tables.

    ``signed`` holds the preimage and postimage rows, with every column those tables need. ``others`` holds the deltas
    of the notice fact and the dimensions, if the draft also changed them.
    """

    draft: Draft
    signed: DataFrame
    others: Mapping[str, DataFrame] = field(default_factory=dict)

    def apply(self, skip: Collection[str] = ()) -> None:
        """Concurrently update the tables present in the draft, except those in ``skip``."""
        updates = [
            update
            for table, update in self._updates().items()
            if self.draft.has(table) and table not in skip
        ]
        run_concurrently(self.draft.spark, lambda update: update(), updates)

    def _updates(self) -> dict[str, Callable[[], None]]:
        """Return the update functions keyed by required table. They are independent; the slowest are listed first."""
        table_deltas = {
            **dict.fromkeys(
                ("fact_award", "flag_award", "awards_by_org", "awards_by_vendor"),
                self.signed,
            ),
            "state_award": self.signed.where("in_state"),
            "central_award": self.signed.where("in_centre"),
            "sum_value_anomaly": marts.select_value_anomalies(self.signed, "sign"),
        }
        return {
            "award_tallies": self._retally,
            "word_index": self._reindex,
            **{
                table: partial(self._copy, table, delta)
                for table, delta in table_deltas.items()
            },
            "awards_by_risk": partial(
                self._copy, "awards_by_risk", self.signed, serving.risk_tier()
            ),
            "award_ranks": partial(
                self._copy, "award_ranks", self.signed, word_index.rank_tier("award")
            ),
            "notice_ranks": self._rerank_notices,
            **{
                mart: partial(self._shift, mart, summary)
                for mart, summary in upkeep.ADDITIVE_MARTS.items()
            },
            "sum_overview": partial(
                self._rewrite, "sum_overview", upkeep.shifted_overview
            ),
            "dq_report": partial(self._rewrite, "dq_report", quality.shifted_report),
        }

    def _copy(self, table: str, delta: DataFrame, shard: Column | None = None) -> None:
        """Patch a table with one row per record, skipping records that are unchanged in its columns."""
        net_delta = upkeep.compute_net_delta(delta, self.draft.columns(table))
        ids = self.draft.select(
            net_delta,
            "internal_id",
            shard=LAYOUTS[table].key if shard is None else shard,
        )
        self.draft.patch(table, ids, upkeep.get_postimage_rows(net_delta), shard)

    def _rerank_notices(self) -> None:
        if "fact_tender" in self.others:
            self._copy(
                "notice_ranks",
                self.others["fact_tender"],
                word_index.rank_tier("notice"),
            )

    def _shift(self, table: str, summary: upkeep.AdditiveSummary) -> DataFrame:
        agg_delta = materialize_compactly(summary.shift(self.signed), f"{table}-shift")
        groups = self.draft.select(agg_delta, *summary.keys)
        self.draft.patch(
            table, groups, summary.shifted(self.draft.rows(table, groups), agg_delta)
        )
        return agg_delta

    def _rewrite(self, table: str, apply_delta: Callable[..., DataFrame]) -> None:
        self.draft.write(
            table, apply_delta(self.draft.read(table), self.signed, self.others)
        )

    def _retally(self) -> None:
        draft = self.draft
        agg_delta = self._shift("award_tallies", upkeep.TALLIES)
        stale_owners = union_by_name(
            [
                agg_delta.select(*upkeep.OWNER_KEY),
                *upkeep.get_changed_owners(self.others),
            ]
        )
        tallies = draft.rows(
            "award_tallies", draft.select(stale_owners, *upkeep.OWNER_KEY)
        )
        metrics = materialize_compactly(upkeep.figures(tallies), "figures")
        dimensions = {"org_id": "dim_org", "vendor_id": "dim_vendor"}

        def update_mart(mart: str) -> None:
            summary = upkeep.TALLIED_MARTS[mart]
            affected = stale_owners.where(
                col("ledger") == summary.ledger
            ).withColumnRenamed("owner", summary.owner)
            owners = draft.select(affected, summary.owner)
            rows = summary.rows(metrics)
            if summary.owner in dimensions:
                rows = rows.join(
                    draft.rows(dimensions[summary.owner], owners), summary.owner
                )
            draft.patch(
                mart,
                owners,
                rows.withColumnsRenamed(
                    {"org_name_raw": "org_name", "name_raw": "vendor_name"}
                ),
            )

        run_concurrently(
            draft.spark, update_mart, filter(draft.has, upkeep.TALLIED_MARTS)
        )

    def _reindex(self) -> None:
        draft = self.draft
        posting_key = [*word_index.POSTING_BLOCK_KEY, "internal_id"]
        deltas = {"fact_award": self.signed, **self.others}
        feeds = {
            feed: deltas[table]
            for feed, table in word_index.FEED_TABLES.items()
            if table in deltas
        }
        posting_delta = materialize_compactly(
            upkeep.compute_net_delta(
                word_index.extract_word_occurrences(feeds, "sign"), posting_key
            ),
            "changed-words",
        )
        if not (blocks := draft.select(posting_delta, *word_index.POSTING_BLOCK_KEY)):
            return
        words = Selection(posting_delta.select(*word_index.WORD_KEY), blocks.shards)

        def read_indexed_words(sign: int) -> DataFrame:
            return (
                draft.rows("word_index", words)
                .select(*word_index.WORD_KEY)
                .distinct()
                .withColumn("sign", lit(sign))
            )

        words_before = read_indexed_words(-1)
        existing = draft.rows("word_index", blocks).withColumn(
            "internal_id", explode("internal_ids")
        )
        merged = upkeep.compute_net_delta(
            union_by_name(
                [existing.select(*posting_key, lit(1).alias("sign")), posting_delta]
            ),
            posting_key,
        )
        draft.patch("word_index", blocks, word_index.build_postings(merged))
        word_delta = upkeep.compute_net_delta(
            union_by_name([words_before, read_indexed_words(1)]), word_index.WORD_KEY
        )
        gram_delta = materialize_compactly(
            word_index.dictionary(word_delta), "changed-grams"
        )
        draft.patch(
            "word_grams",
            draft.select(gram_delta, "gram", "tail", "word_id"),
            upkeep.get_postimage_rows(gram_delta),
        )


def read_preimage_rows(release: Release, ids: Selection) -> DataFrame:
    """Read the selected awards as currently stored, with hierarchy columns, ``scores`` and a ``sign`` of -1."""
    stored_flags = release.rows("flag_award", ids).select(
        "internal_id", _scores_struct().alias("scores")
    )
    awards = hierarchy.with_hierarchy_columns(
        release.rows("fact_award", ids), *_read_award_maps(release, ids)
    )
    return awards.join(stored_flags, "internal_id").withColumn("sign", lit(-1))


def build_postimage_rows(
    release: Release, ids: Selection, awards: DataFrame
) -> DataFrame:
    """Return ``awards`` with hierarchy columns and a ``sign`` of +1.

    The awards must be among ``ids``. The release's hierarchy mappings are used unless the awards supply their own.
    """
    maps = (
        hierarchy.build_award_maps(awards)
        if set(HIERARCHY_COLUMNS) <= set(awards.columns)
        else _read_award_maps(release, ids)
    )
    return hierarchy.with_hierarchy_columns(
        awards.select(*facts.AWARD_FACT_COLUMNS), *maps
    ).withColumn("sign", lit(1))


def described(release: Release, rows: DataFrame) -> DataFrame:
    """Enrich preimage and/or postimage rows with flags, and with notice terms and party names from the release."""
    rows = release.aligned(rows, "changed-awards")
    tender_ids, vendor_ids = run_concurrently(
        release.spark, lambda key: release.select(rows, key), ["tender_id", "vendor_id"]
    )
    terms = (
        release.rows("notice_terms", tender_ids)
        .drop("internal_id")
        .withColumn("has_notice", lit(True))
    )
    scores = (
        coalesce("scores", _scores_struct())
        if "scores" in rows.columns
        else _scores_struct()
    )
    with_names = serving.with_party_names(
        rows, release.read("dim_org"), release.rows("dim_vendor", vendor_ids)
    )
    with_terms = join_preserving_buckets(
        with_names, terms, "tender_id", row_id="internal_id", keys=rows
    )
    scored = flags.with_score(with_terms).withColumn("scores", scores)
    return (
        scored.drop(*flags.FLAG_COLUMNS, "risk_score")
        .select("*", "scores.*")
        .drop("scores")
    )


def _read_award_maps(release: Release, ids: Selection) -> list[DataFrame | None]:
    return [
        release.rows(table, ids) if release.has(table) else None
        for table in AWARD_MAP_TABLES
    ]


def _scores_struct() -> Column:
    return struct(*flags.FLAG_COLUMNS, "risk_score")


def _validate_changes(changes: DataFrame, release: Release) -> DataFrame:
    """Cast the changes to the ``fact_award`` schema, then deduplicate, materialize and validate them."""
    string_columns = [
        "change",
        *(name for name in HIERARCHY_COLUMNS if name in changes.columns),
    ]
    dtypes = dict(release.read("fact_award").dtypes) | dict.fromkeys(
        string_columns, "string"
    )
    missing = [name for name in dtypes if name not in changes.columns]
    casts = (
        lit(None if name in missing else col(name)).cast(dtype).alias(name)
        for name, dtype in dtypes.items()
    )
    changes = changes.select(*casts).repartition(
        release.manifest.n_shards, "internal_id"
    )
    changes = release.aligned(changes.distinct(), "changes")

    is_valid = isnotnull("internal_id") & col("change").isin(
        ["withdraw"] if missing else list(CHANGE_TYPES)
    )
    per_award = changes.groupBy("internal_id").agg(
        ((count("*") == 1) & (count_if(is_valid) == 1)).alias("ok")
    )
    if invalid := per_award.where("NOT ok").first():
        hint = (
            f"; only withdrawals can do without {', '.join(missing)}" if missing else ""
        )
        raise ValueError(
            f"award {invalid.internal_id} needs an id and exactly one change among {CHANGE_TYPES}{hint}"
        )
    return changes


def _summarize_affected_groups(release: Release, delta: DataFrame) -> DataFrame:
    def read_summary(mart: str, key: str, distinct_count_column: str) -> DataFrame:
        groups = delta.select(key).dropna().distinct()
        rows = groups.join(release.rows(mart, release.select(delta, key)), key, "left")
        return rows.withColumnsRenamed(
            {key: "group_id", distinct_count_column: "n_distinct"}
        )

    overview = (
        release.read("sum_overview")
        .where(delta.exists())
        .withColumn("group_id", lit("all"))
    )
    groups = union_with_labels(
        "mart",
        {
            "sum_org": read_summary("sum_org", "org_id", "n_vendors"),
            "sum_vendor": read_summary("sum_vendor", "vendor_id", "n_orgs"),
            "sum_overview": overview.withColumnsRenamed(
                {"total_awards": "n_awards", "total_vendors": "n_distinct"}
            ),
        },
    )
    return groups.select(
        "mart",
        "group_id",
        "vendor_name",
        "n_awards",
        "total_value",
        "n_single_bid",
        "n_distinct",
        "hhi_count",
        "hhi_value",
    )
