"""Batch top-k BM25 search that shares computation across queries.

A term contributes the same amount to a document's score in every query that contains it. Shared term sets are therefore
mined into a ``SharingDag``; each task scores every shared set once for its documents and combines the partial scores
along the graph. The corpus is scanned twice per query block, once for term weights and once for scores. It is never
shuffled, so frequent terms do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from bidsift.llm.arrays import positions_within_rows
from bidsift.llm.batches import map_texts, slice_batches
from bidsift.llm.corpus import or_empty, select_texts
from bidsift.llm.sharing_dag import SharingDag
from bidsift.llm.terms import LETTERS_AND_DIGITS, TermCounts
from bidsift.operators.ranking import top_n_per_group
from bidsift.session import Batches, materialize

BLOCK_BYTES = 2 << 20
# Per-query overhead added to the text size, so that blocks of very short queries are also bounded.
_QUERY_BYTES = 256
_ACCUMULATOR_CELLS = 1 << 21
# Extra rows after the document frequencies: the number of documents with any terms, and the total term count.
_DOCUMENTS_ROW, _TERMS_ROW = -2, -1


@dataclass(frozen=True)
class Bm25:
    """BM25 using integer arithmetic, so that scores do not depend on summation order."""

    k1_tenths: int = 8
    b_hundredths: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_hundredths <= 100:
            raise ValueError("k1 must not be negative, and b must lie between 0 and 1")

    @staticmethod
    def weights(doc_freqs: np.ndarray, n_documents: int) -> np.ndarray:
        """Return each term's inverse document frequency, in thousandths."""
        ratios = (
            (2 * n_documents + 2) / (2 * doc_freq + 1)
            for doc_freq in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def saturations(
        self, term_counts: TermCounts, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return saturated, length-normalized term frequencies in millionths, given the corpus totals."""
        relative_lengths = [
            self.b_hundredths * length * n_documents // n_terms
            for length in term_counts.lengths.tolist()
        ]
        norms = 100 - self.b_hundredths + np.array(relative_lengths, np.int64)
        return (
            10**9
            * term_counts.counts
            // (1000 * term_counts.counts + self.k1_tenths * norms[term_counts.texts])
        )


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    limit: int = 10,
    bm25: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``limit`` documents (``rank``, ``doc_id``, ``score``) for each item (``item_id``, ``text``).

    Terms are runs of letters, digits and non-ASCII characters, and count once per item. Only positive scores are
    returned; ties are broken by ascending ``doc_id``, nulls last. Items are processed in blocks of about
    ``block_bytes``, which bounds driver and task memory without affecting the result.

    Null or empty text has no terms: such items match nothing, and such documents are excluded from results and corpus
    statistics. Rows of ``docs`` are not deduplicated. Rows of ``items`` are, but different texts with the same id, or
    with a null id, are ranked separately. Each text is loaded in full by one task, regardless of length.
    The result is empty if either table is empty.
    """
    if limit < 1 or block_bytes < 1:
        raise ValueError("limit and block_bytes must be positive")
    texts = select_texts(docs)
    results = (
        materialize(_search_block(texts, block, limit, bm25), "hits")
        for block in _build_query_blocks(items, block_bytes)
    )
    empty_df = docs.sparkSession.range(0).selectExpr(
        "id AS item_id", "int(id) AS rank", "id AS doc_id", "id AS score"
    )
    return reduce(DataFrame.union, results, empty_df)


@dataclass(frozen=True)
class QueryBlock:
    """A batch of queries evaluated together: their item ids, combined vocabulary, and a DAG with one output each."""

    item_ids: pa.Array
    vocabulary: pa.Array
    dag: SharingDag


def _build_query_blocks(items: DataFrame, block_bytes: int) -> Iterator[QueryBlock]:
    distinct = items.select(col("item_id").cast("long"), or_empty("text")).distinct()
    n_blocks = -(
        -(distinct.agg(F.sum(octet_length("text") + _QUERY_BYTES)).first()[0] or 0)
        // block_bytes
    )
    for block_id in range(n_blocks):
        block = distinct.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        ).toArrow()
        term_counts = TermCounts.of(block["text"].combine_chunks(), LETTERS_AND_DIGITS)
        if len(term_counts.terms):
            rows_with_terms, queries = np.unique(term_counts.texts, return_inverse=True)
            item_ids = block["item_id"].combine_chunks().take(rows_with_terms)
            yield QueryBlock(
                item_ids,
                term_counts.vocabulary,
                SharingDag.mine(queries, term_counts.terms),
            )


def _search_block(
    texts: DataFrame, block: QueryBlock, limit: int, bm25: Bm25
) -> DataFrame:
    partial_counts = map_texts(
        texts.select("text"),
        partial(_count_document_frequencies, block.vocabulary),
        "term long, n long",
    )
    totals = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    corpus_stats = np.zeros(len(block.vocabulary) + 2, np.int64)
    corpus_stats[totals["term"].to_numpy()] = totals["n"].to_numpy()

    schema = "query long, item_id long, doc_id long, score long"
    candidates = map_texts(
        texts, partial(_partition_top_k, block, corpus_stats, limit, bm25), schema
    )
    ranked = top_n_per_group(
        candidates, ["query"], [desc("score"), asc_nulls_last("doc_id")], limit
    )
    return ranked.select("item_id", col("rank_no").alias("rank"), "doc_id", "score")


def _count_document_frequencies(vocabulary: pa.Array, batches: Batches) -> Batches:
    counts = np.zeros(len(vocabulary) + 2, np.int64)
    for batch in slice_batches(batches, "text"):
        term_counts = TermCounts.of(batch["text"], LETTERS_AND_DIGITS, vocabulary)
        counts += np.bincount(term_counts.terms, minlength=len(counts))
        counts[_DOCUMENTS_ROW] += np.count_nonzero(term_counts.lengths)
        counts[_TERMS_ROW] += term_counts.lengths.sum()
    yield pa.record_batch({"term": np.flatnonzero(counts), "n": counts[counts > 0]})


def _partition_top_k(
    block: QueryBlock, census: np.ndarray, limit: int, bm25: Bm25, batches: Batches
) -> Batches:
    n_documents = int(census[_DOCUMENTS_ROW])
    n_terms = max(1, int(census[_TERMS_ROW]))
    weights = bm25.weights(census[:_DOCUMENTS_ROW], n_documents)
    top_k = TopKResults(len(block.item_ids), limit)
    step = max(1, _ACCUMULATOR_CELLS // (block.dag.n_nodes + len(block.item_ids)))
    for batch in slice_batches(batches, "text"):
        term_counts = TermCounts.of(batch["text"], LETTERS_AND_DIGITS, block.vocabulary)
        term_scores = weights[term_counts.terms] * bm25.saturations(
            term_counts, n_documents, n_terms
        )
        for start in range(0, len(batch), step):
            doc_ids = batch["doc_id"].slice(start, step)
            chunk = slice(*term_counts.texts.searchsorted([start, start + step]))
            scores = block.dag.sums(
                term_counts.texts[chunk] - start,
                term_counts.terms[chunk],
                term_scores[chunk],
                len(doc_ids),
            )
            top_k.admit(scores, doc_ids)
    queries, scores, is_null_id, doc_ids = top_k.entries
    yield pa.record_batch(
        {
            "query": queries,
            "item_id": block.item_ids.take(queries),
            "doc_id": pa.array(doc_ids, mask=is_null_id > 0),
            "score": scores,
        }
    )


class TopKResults:
    """Running top-k documents per query. The rows of ``entries`` are query, score, null-id flag, and document id."""

    def __init__(self, n_queries: int, limit: int) -> None:
        self.entries = np.zeros((4, 0), np.int64)
        self._limit = limit
        self._least_scores = np.ones(n_queries, np.int64)

    def admit(self, scores: np.ndarray, doc_ids: pa.Array) -> None:
        queries, documents = np.nonzero(scores >= self._least_scores[:, None])
        ids = doc_ids.take(documents)
        candidates = [
            queries,
            scores[queries, documents],
            ids.is_null().to_numpy(False),
            ids.fill_null(0).to_numpy(),
        ]
        queries, scores, is_null_id, ids = entries = np.hstack(
            [self.entries, candidates]
        )
        entries = entries[:, np.lexsort((ids, is_null_id, -scores, queries))]
        ranks = positions_within_rows(np.bincount(queries))
        self.entries = entries[:, ranks < self._limit]
        full_queries, cutoff_scores = entries[:2, ranks == self._limit - 1]
        self._least_scores[full_queries] = cutoff_scores
