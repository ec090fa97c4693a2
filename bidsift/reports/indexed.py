"""Index-backed top-N lookups that run a few small jobs against a release instead of a full scan."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import chain, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower

from bidsift.functions.text import contains_all_terms, search_terms
from bidsift.operators import serving, word_index
from bidsift.operators.ranking import SortOrder
from bidsift.operators.tallies import union_with_labels
from bidsift.operators.word_index import (
    FEED_TABLES,
    NGRAM_LENGTH,
    RANK_TABLES,
    SEARCH_COLUMNS,
    SUFFIX_LENGTH,
)
from bidsift.session import LISTED_KEYS
from bidsift.sources.layouts import shard_of_file
from bidsift.sources.release import Release

# Number of tiers in the first batch read from each index.
_FIRST_RISK_TIERS, _FIRST_RANK_TIERS = 16, 3
# Page counts (``LISTED_KEYS`` candidates per page) at which a wildcard search ranks more or falls back to a scan.
_VERIFICATION_PAGE_BOUNDS = (0, 2, 8)
_WILDCARD = re.compile("[%_]")


def find_keyword_matches(
    release: Release,
    feed: str,
    keywords: str,
    order: SortOrder,
    limit: int,
    wildcards: bool = False,
) -> DataFrame:
    """Return a feed's records that contain every term, including at least the top ``limit`` in rank table order.

    Each term, or each fragment between wildcards, is resolved to words using one dictionary shard, then to records
    using those words' postings shards. If one fragment or the intersection of all fragments has few records, they are
    fetched by id and filtered on their text. Otherwise candidates are ranked tier by tier without reading their text,
    and only the top ones are fetched. With wildcards, candidates are fetched page by page until enough match. Only a
    pattern with common fragments but few matches requires a full scan of the fact table's text.

    The driver collects at most ``LISTED_KEYS`` words or ids per fragment or page. Larger sets fall back to joins or a
    scan, with the same result.
    """
    table = FEED_TABLES[feed]
    has_terms = contains_all_terms(SEARCH_COLUMNS[feed], keywords, wildcards=wildcards)
    terms_df = release.spark.createDataFrame(pa.table({"term": search_terms(keywords)}))
    terms = {
        term.strip("%") if wildcards else term
        for (term,) in terms_df.select(lower("term")).collect()
    }
    fragments = (
        {part for term in terms for part in _WILDCARD.split(term) if part}
        if wildcards
        else terms
    )

    def fetch_matches(ids: list[int]) -> DataFrame:
        return release.look_up(table, ids).where(has_terms)

    def filter_postings(fragment: str, blocks: DataFrame) -> DataFrame:
        return blocks.where((col("feed") == feed) & col("word").contains(fragment))

    postings: dict[str, DataFrame] = {}
    # Fragments shorter than an n-gram need a full dictionary scan, so try them only if no longer one is selective.
    short_fragments = {
        fragment for fragment in fragments if len(fragment) < NGRAM_LENGTH
    }
    for group in (fragments - short_fragments, short_fragments):
        word_ids = _collect_small_key_lists(
            {
                fragment: _find_candidate_words(release, feed, fragment)
                for fragment in group
            }
        )
        postings |= {
            fragment: filter_postings(fragment, release.look_up("word_index", ids))
            for fragment, ids in word_ids.items()
        }
        if ids_by_fragment := _collect_small_key_lists(
            {
                fragment: word_index.explode_postings(postings[fragment])
                for fragment in word_ids
            }
        ):
            return fetch_matches(min(ids_by_fragment.values(), key=len))

    is_literal = fragments == terms
    if is_literal:
        postings |= {
            fragment: filter_postings(fragment, release.read("word_index"))
            for fragment in fragments - postings.keys()
        }
    if not postings:
        return release.read(table).where(has_terms)
    candidates = word_index.intersect_postings(postings).persist()
    try:
        if candidate_ids := _collect_small_key_lists({"all": candidates}):
            return fetch_matches(candidate_ids["all"])
        if limit > LISTED_KEYS:
            records = release.read(table)
            return (
                records.join(candidates, "internal_id", "left_semi")
                if is_literal
                else records.where(has_terms)
            )
        get_top_ids = partial(
            _get_top_candidate_ids, release, RANK_TABLES[feed], candidates, order
        )
        ids = (
            get_top_ids(limit)
            if is_literal
            else _get_top_verified_ids(
                get_top_ids, lambda page: fetch_matches(page).orderBy(*order), limit
            )
        )
        return (
            release.read(table).where(has_terms)
            if ids is None
            else release.look_up(table, ids)
        )
    finally:
        candidates.unpersist()


def find_riskiest_matches(
    release: Release,
    apply_filters: Callable[[DataFrame], DataFrame],
    min_score: int,
    limit: int,
) -> DataFrame:
    """Return matching rows from the risk index, including at least the ``limit`` riskiest.

    Every award in a tier outranks all awards in lower tiers, so tiers are read in descending order and the rest are
    skipped once ``limit`` matches are found.
    """

    def read_matches(files: list[str]) -> DataFrame:
        return apply_filters(release.read_files("awards_by_risk", files))

    selected_files, n_remaining = [], limit
    for batch in _iter_tier_batches(
        release,
        "awards_by_risk",
        _FIRST_RISK_TIERS,
        min_score * serving.TIERS_PER_SCORE,
    ):
        if n_remaining <= 0:
            break
        counts = (
            read_matches(list(chain(*batch.values())))
            .groupBy(serving.risk_tier())
            .count()
        )
        for tier, n_matches in sorted(counts.collect(), reverse=True):
            if n_remaining > 0:
                selected_files += batch[tier]
                n_remaining -= n_matches
    return read_matches(selected_files)


def _get_top_candidate_ids(
    release: Release, table: str, candidates: DataFrame, order: SortOrder, limit: int
) -> list[int]:
    """Return the ids of the top ``limit`` candidates, reading rank table tiers only until enough are found."""
    ids: list[int] = []
    for batch in _iter_tier_batches(release, table, _FIRST_RANK_TIERS):
        if len(ids) >= limit:
            break
        ranked = release.read_files(table, list(chain(*batch.values()))).join(
            candidates, "internal_id", "left_semi"
        )
        ids += [
            row.internal_id for row in ranked.orderBy(*order).take(limit - len(ids))
        ]
    return ids


def _get_top_verified_ids(
    get_top_ids: Callable[[int], list[int]],
    fetch_matches: Callable[[list[int]], DataFrame],
    limit: int,
) -> list[int] | None:
    """Return the top ``limit`` ids whose text matches, or None if ``_VERIFICATION_PAGE_BOUNDS`` is exhausted first."""
    verified_ids: list[int] = []
    for start, stop in pairwise(
        n_pages * LISTED_KEYS for n_pages in _VERIFICATION_PAGE_BOUNDS
    ):
        ids = get_top_ids(stop)
        for offset in range(start, len(ids), LISTED_KEYS):
            verified_ids += [
                row.internal_id
                for row in fetch_matches(ids[offset : offset + LISTED_KEYS]).take(
                    limit - len(verified_ids)
                )
            ]
            if len(verified_ids) == limit:
                return verified_ids
        if len(ids) < stop:
            return verified_ids
    return None


def _iter_tier_batches(
    release: Release, table: str, length: int, min_tier: int = 0
) -> Iterator[dict[int, list[str]]]:
    """Yield files grouped by tier, from the highest tier down to ``min_tier``, doubling the batch size each time."""
    files_by_tier = defaultdict(list)
    for file in release.files(table):
        files_by_tier[shard_of_file(file)].append(file)
    pending_tiers = sorted(
        (tier for tier in files_by_tier if tier >= min_tier), reverse=True
    )
    while pending_tiers:
        yield {tier: files_by_tier[tier] for tier in pending_tiers[:length]}
        pending_tiers, length = pending_tiers[length:], 2 * length


def _find_candidate_words(release: Release, feed: str, term: str) -> DataFrame:
    """Return ids for a superset of the words containing ``term``. A term shorter than an n-gram needs a full scan."""
    has_ngram = len(term) >= NGRAM_LENGTH
    entries = (
        release.look_up("word_grams", [term[:NGRAM_LENGTH]])
        if has_ngram
        else release.read("word_grams")
    )
    matches = entries.where(
        (col("feed") == feed) & col("tail").startswith(term[:SUFFIX_LENGTH])
    )
    return matches.select("word_id")


def _collect_small_key_lists(columns: Mapping[str, DataFrame]) -> dict[str, list[int]]:
    """Collect, in one job, the distinct values of each single-column DataFrame with at most ``LISTED_KEYS`` rows."""
    keys_by_name: dict[str, list[int]] = {name: [] for name in columns}
    if columns:
        limited_keys = union_with_labels(
            "name", {name: df.limit(LISTED_KEYS + 1) for name, df in columns.items()}
        )
        for name, value in limited_keys.collect():
            keys_by_name[name].append(value)
    return {
        name: sorted(set(values))
        for name, values in keys_by_name.items()
        if len(values) <= LISTED_KEYS
    }
