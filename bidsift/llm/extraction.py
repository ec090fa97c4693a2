"""Main text extraction from web pages, using a per-host consensus on the content's DOM path.

Each page scores its containers and votes for the generalised tag-and-class path of the highest-scoring one. Spark
aggregates the votes per host, and a second pass extracts every page using its host's winning paths. This corrects
pages where a long comment thread or teaser would otherwise outscore a short article.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from bidsift.llm.batches import map_texts, slice_batches
from bidsift.llm.corpus import look_up, or_empty
from bidsift.llm.html_page import Page
from bidsift.llm.url_filter import url_host
from bidsift.operators.skew import salted_join
from bidsift.session import Batches, materialize


def select_host_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.001
) -> DataFrame:
    """Return the winning ``paths`` for each ``host``, ordered by descending votes and then alphabetically.

    A host may use any number of templates. A path wins if it gets votes from at least half of the pages with text at
    that path, at least ``min_votes`` votes, and at least ``min_share`` of the host's votes. Pages with no host or no
    text do not vote. Votes are pre-aggregated before the shuffle, so skew by host is not a problem.
    """
    host_pages = pages.select(url_host("url").alias("host"), or_empty("html")).where(
        col("host") != ""
    )
    batch_counts = map_texts(
        host_pages,
        _count_path_votes,
        "host string, key long, path string, n_pages long",
    )
    votes = batch_counts.groupBy("host", "key").agg(
        F.min("path").alias("path"),
        F.sum(when(isnotnull("path"), col("n_pages"))).alias("votes"),
        F.sum("n_pages").alias("n_pages"),
    )
    votes = materialize(votes.dropna(), "path-votes")
    host_totals = votes.groupBy("host").agg(F.sum("votes").alias("turnout"))
    threshold = greatest(lit(min_votes), col("n_pages") / 2, min_share * col("turnout"))
    winners = salted_join(votes, host_totals, "host", row_id="key").where(
        col("votes") >= threshold
    )
    ranked = sort_array(collect_list(struct(-col("votes"), "path")))
    return winners.groupBy("host").agg(ranked["path"].alias("paths"))


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Extract the main ``text`` from each row's ``html``, and return it with ``page_id``, ``url`` and ``n_chars``.

    Text blocks are joined with newlines, with character references decoded and whitespace collapsed. ``path`` is where
    the text was found, and ``by_consensus`` is whether that is a winning path. Each page uses its highest-scoring
    winning path, falling back to its own best container. ``paths`` may be the saved ``select_host_paths`` output of
    an earlier crawl.

    Null, empty or boilerplate-only HTML yields empty text. Malformed markup is parsed on a best-effort basis, and each
    page is held in memory in full by one task. IDs do not affect extraction, duplicate rows each vote, and empty input
    returns an empty result.
    """
    host_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        url_host("url").alias("host"),
        or_empty("html"),
    )
    paths = (
        materialize(select_host_paths(pages), "host-paths") if paths is None else paths
    )
    pages_with_paths = look_up(host_pages, paths, "host", row_id="page_id", how="left")
    schema = "page_id long, url string, text string, n_chars long, path string, by_consensus boolean"
    return map_texts(pages_with_paths, _extract_batches, schema)


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    tag_cache: dict = {}
    return (Page(html, tag_cache) for html in batch["html"].to_pylist())


def _count_path_votes(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "html"):
        # Emit the full path only for the container a page votes for, and just the key for its other containers.
        page_counts: Counter[tuple[str, int, str | None]] = Counter()
        for host, page in zip(batch["host"].to_pylist(), _parse_pages(batch)):
            if best := page.best():
                keys = {
                    container.key for container in page.containers if container.weight
                }
                page_counts.update(
                    (host, key, best.path if key == best.key else None) for key in keys
                )
        if page_counts:
            hosts, keys, paths = map(list, zip(*page_counts))
            yield pa.record_batch(
                {
                    "host": hosts,
                    "key": keys,
                    "path": paths,
                    "n_pages": list(page_counts.values()),
                }
            )


def _select_main_text(
    page: Page, winners: Sequence[str] | None
) -> tuple[str, str | None, bool]:
    best = page.best()
    if matches := [
        containers for containers in map(page.matching, winners or ()) if containers
    ]:
        selected = max(
            matches,
            key=lambda containers: sum(container.score for container in containers),
        )
        # A template too rare to win may have a teaser at the winning path, so prefer an explicitly marked article.
        if (
            not (best and best.article)
            or selected[0].article
            or any(map(best.lies_in, selected))
        ):
            return page.text(selected), selected[0].path, True
    return (page.text([best]), best.path, False) if best else ("", None, False)


def _extract_batches(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "html"):
        texts, paths, by_consensus = zip(
            *map(_select_main_text, _parse_pages(batch), batch["paths"].to_pylist())
        )
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": pa.array(texts, pa.string()),
                "n_chars": pa.array(map(len, texts), pa.int64()),
                "path": pa.array(paths, pa.string()),
                "by_consensus": pa.array(by_consensus),
            }
        )
