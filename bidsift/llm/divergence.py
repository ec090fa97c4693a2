"""Term distribution divergence between the sources of each language, and each source's most distinctive terms.

The metric is triangular discrimination between smoothed term distributions, in fixed point (scaled by 10**9) so that
it is exact. Each language's counts form a sparse source-by-term matrix. Spark partitions it into bounded tiles, each
covering one band of terms for one or two blocks of sources, and a task compares all rows of a tile in one quadtree
traversal. This avoids joining pairs of sources on terms and skips terms that are absent from both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from bidsift.llm.batches import SLICE_BYTES, map_texts, slice_batches
from bidsift.llm.corpus import look_up, or_empty
from bidsift.llm.quadtree import QuadForest
from bidsift.llm.terms import LETTERS, TermCounts
from bidsift.operators.ranking import top_n_per_group
from bidsift.session import Batches, map_groups, materialize

PROBABILITY_SCALE = 10**9
PSEUDO_COUNT = 2
_DIVERGENCE_EXPR = "(p - q) * (p - q) div (p + q) AS value"


class SourceDivergence:
    """Compare the term distributions of documents grouped by ``lang`` and ``source``.

    Terms are runs of letters and non-ASCII characters. A language's vocabulary is the terms that occur in at least
    ``min_documents`` of its documents. A term's probability in a group or language is its relative frequency over the
    vocabulary after adding ``PSEUDO_COUNT`` to every count, scaled by ``PROBABILITY_SCALE``, plus one. The divergence
    between probabilities p and q is ``(p - q) ** 2 // (p + q)``.

    A null text, language or source is treated as empty. A group with no terms has a uniform distribution, and all
    divergences are 0 in a language with an empty vocabulary. Duplicate rows are all counted, IDs are ignored, and each
    text is held in memory in full by one task. Ties are broken by the byte order of ``item``. Empty input returns no
    rows.
    """

    def __init__(self, docs: DataFrame, min_documents: int = 10) -> None:
        texts = docs.select(*map(or_empty, ("lang", "source", "text")))
        batch_counts = map_texts(
            texts,
            _count_terms,
            "lang string, source string, term string, n long, n_holders long",
        )
        cells = batch_counts.groupBy("lang", "source", "term").agg(
            *(F.sum(name).alias(name) for name in ("n", "n_holders"))
        )
        # Each window partition holds one row per source of a language, only the square root of the pairwise output.
        term_window = Window.partitionBy("lang", "term")
        lang_window = Window.partitionBy("group.lang")
        cells = cells.select(
            _group_key(),
            "term",
            "n",
            F.sum("n").over(term_window).alias("lang_n"),
            (col("source") == F.min("source").over(term_window)).alias("is_first"),
            (F.sum("n_holders").over(term_window) >= min_documents).alias("is_kept"),
        )
        cells = materialize(cells.where("is_kept").drop("is_kept"), "term-counts")

        group_rows = cells.unionByName(
            texts.select(_group_key()), allowMissingColumns=True
        )
        group_totals = group_rows.groupBy("group").agg(
            zeroifnull(F.sum("n")).alias("total"), count_if("is_first").alias("n_first")
        )
        groups = group_totals.select(
            "group",
            "total",
            F.sum("total").over(lang_window).alias("lang_total"),
            F.sum("n_first").over(lang_window).alias("n_terms"),
            F.count("*").over(lang_window).alias("n_sources"),
            # Order sources by size so that small ones are adjacent and leave whole quadrants empty.
            (row_number().over(lang_window.orderBy(desc("total"), "group")) - 1).alias(
                "row"
            ),
        )
        self._groups = materialize(groups, "source-groups")
        self._cells = look_up(cells, self._groups, "group", row_id="term").withColumn(
            "p", _smoothed_probability(col("n"), "total")
        )

    def pairs(self, tile_sources: int = 32, tile_terms: int = 8192) -> DataFrame:
        """Rank all other sources (``item``) by divergence for each ``lang`` and ``source``.

        A task holds at most ``2 * tile_sources`` rows by about ``tile_terms`` columns. Neither affects the result.
        """
        n_bands = greatest(ceil(col("n_terms") / tile_terms), lit(1))
        layout_cols = ("group.lang", "group.source", "row", "n_sources", "n_terms")
        cells = self._cells.select(
            *layout_cols, "p", pmod(xxhash64("term"), n_bands).alias("band"), "term"
        )
        all_bands = explode(sequence(lit(0), n_bands - 1)).alias("band")
        sources = self._groups.select(
            *layout_cols, _smoothed_probability(lit(0), "total").alias("p"), all_bands
        )
        tiles = (
            sources.unionByName(
                cells.drop("source", "n_terms"), allowMissingColumns=True
            )
            .withColumn("block", floor(col("row") / tile_sources))
            .withColumn(
                "partner",
                explode(sequence(lit(0), floor((col("n_sources") - 1) / tile_sources))),
            )
            .withColumns(
                {
                    "upper": least("block", "partner"),
                    "lower": greatest("block", "partner"),
                }
            )
            .drop("n_sources", "partner")
        )
        schema = "lang string, one string, other string, value long, n_columns long, n_terms long, blank_price long"
        partial_sums = map_groups(
            tiles.groupBy("lang", "band", "upper", "lower"), _compare_tile, schema
        )

        unseen_divergence = (F.max("n_terms") - F.sum("n_columns")) * F.max(
            "blank_price"
        )
        sums = partial_sums.groupBy("lang", "one", "other").agg(
            (F.sum("value") + unseen_divergence).alias("value")
        )
        symmetric_pairs = sums.selectExpr(
            "lang", "stack(2, one, other, other, one) AS (source, item)", "value"
        )
        rank_window = Window.partitionBy("lang", "source").orderBy(
            desc("value"), "item"
        )
        return symmetric_pairs.withColumn("rank", row_number().over(rank_window))

    def terms(self, limit: int = 10) -> DataFrame:
        """Return the terms (``item``) most overrepresented in each ``source`` relative to its ``lang``."""
        overrepresented = self._cells.withColumn(
            "q", _smoothed_probability(col("lang_n"), "lang_total")
        ).where("p > q")
        scored = overrepresented.selectExpr("group.*", "term AS item", _DIVERGENCE_EXPR)
        top_terms = top_n_per_group(
            scored, ["lang", "source"], [desc("value"), "item"], limit
        )
        return top_terms.withColumnRenamed("rank_no", "rank")

    def contrast(self, source: str, other_source: str, limit: int = 10) -> DataFrame:
        """Return the terms (``item``) contributing most to two sources' divergence, for each ``lang`` that has both.

        ``p`` and ``q`` are the term's probabilities in the two sources. Terms absent from both contribute equally
        and are omitted.
        """

        def select_source(name: str, prob_col: str) -> tuple[DataFrame, DataFrame]:
            is_source = col("group.source") == name
            default_prob = _smoothed_probability(lit(0), "total").alias(
                f"blank_{prob_col}"
            )
            cells = self._cells.where(is_source).select(
                "group.lang", col("term").alias("item"), col("p").alias(prob_col)
            )
            return cells, self._groups.where(is_source).select(
                "group.lang", default_prob
            )

        (left_cells, left_defaults), (right_cells, right_defaults) = select_source(
            source, "p"
        ), select_source(other_source, "q")
        joined = left_cells.join(right_cells, ["lang", "item"], "outer")
        probs = look_up(
            joined, left_defaults.join(right_defaults, "lang"), "lang", row_id="item"
        )
        probs = probs.selectExpr(
            "lang", "item", "ifnull(p, blank_p) AS p", "ifnull(q, blank_q) AS q"
        )
        scored = probs.selectExpr("*", _DIVERGENCE_EXPR)
        return top_n_per_group(
            scored, ["lang"], [desc("value"), "item"], limit
        ).withColumnRenamed("rank_no", "rank")


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _group_key() -> Column:
    return struct("lang", "source").alias("group")


def _smoothed_probability(count: Column, total_col: str) -> Column:
    # Cast to decimal because a count of 10**10 scaled by 10**9 overflows a signed 64-bit integer.
    scaled = (count + PSEUDO_COUNT).cast("decimal(19, 0)") * PROBABILITY_SCALE
    return 1 + call_function(
        "div", scaled, greatest(col(total_col) + PSEUDO_COUNT * col("n_terms"), lit(1))
    )


def _count_terms(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", 4 * SLICE_BYTES):
        term_counts = TermCounts.of(batch["text"], LETTERS)
        langs, sources = (
            batch[name].dictionary_encode().indices.to_numpy()
            for name in ("lang", "source")
        )
        _, first_rows, group_ids, _ = np.unique_all(
            langs.astype(np.int64) * len(batch) + sources
        )
        vocab_size = max(1, len(term_counts.vocabulary))
        cells, cell_idx = np.unique_inverse(
            group_ids[term_counts.texts] * vocab_size + term_counts.terms
        )
        counts = np.zeros(len(cells), np.int64)
        np.add.at(counts, cell_idx, term_counts.counts)
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(first_rows[cells // vocab_size])
                    for name in ("lang", "source")
                },
                "term": term_counts.vocabulary.take(cells % vocab_size),
                "n": counts,
                "n_holders": np.bincount(cell_idx),
            }
        )


def _compare_tile(tile: pa.Table) -> pa.Table:
    """Sum each source pair's divergence over a tile's terms. Null-term rows hold a source's zero-count probability."""
    sources = tile.filter(tile["term"].is_null()).sort_by("row")
    cells = tile.filter(tile["term"].is_valid())
    terms = cells["term"].combine_chunks().dictionary_encode()
    rows = cells["row"].to_numpy()
    columns = terms.indices.to_numpy()
    n_columns = len(terms.dictionary)
    # Make terms that occur in the same sources adjacent, so that the zeros cluster together.
    source_signatures = np.bincount(
        columns,
        np.exp2(np.searchsorted(sources["row"].to_numpy(), rows) - len(sources)),
        n_columns,
    )
    columns = np.argsort(np.argsort(source_signatures, kind="stable"))[columns]

    blocks = [
        sources.filter(pc.equal(sources["block"], block_id))
        for block_id in pc.unique(sources["block"])
    ]
    depth = (len(blocks[0]) - 1).bit_length()
    forests = []
    for block in blocks:
        in_block = cells["block"].to_numpy() == block["block"][0].as_py()
        entries = (
            rows[in_block] - block["row"][0].as_py(),
            columns[in_block],
            cells["p"].to_numpy()[in_block],
        )
        forests.append(
            QuadForest.build(*entries, block["p"].to_numpy(), n_columns, depth)
        )
    sums = forests[0].pair_sums(forests[-1], difference)

    left_idx, right_idx = np.nonzero(
        blocks[0]["row"].to_numpy()[:, None] < blocks[-1]["row"].to_numpy()
    )
    return pa.table(
        {
            "lang": blocks[0]["lang"].take(left_idx),
            "one": blocks[0]["source"].take(left_idx),
            "other": blocks[-1]["source"].take(right_idx),
            "value": sums[left_idx, right_idx],
            "n_columns": np.full(len(left_idx), n_columns),
            "n_terms": blocks[0]["n_terms"].take(left_idx),
            "blank_price": difference(
                forests[0].background[left_idx], forests[-1].background[right_idx]
            ),
        }
    )
