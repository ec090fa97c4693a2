"""Exact Jaccard similarity self-join of word-shingle sets, implemented as a metric-space join.

Regions are partitioned into Voronoi cells around pivots, sets near a boundary are replicated, and the cells are joined
recursively (``regions`` across tasks, ``voronoi`` within a task). Pivots alone cannot produce the initial partitioning
because unrelated texts are all at distance 1 from every pivot. The initial regions are instead seeded from rare
shingles, using two filters that have no false negatives:

1. Unique-shingle prefilter: a set's slack is the maximum number of its shingles that a matching set can lack. A set
   with more corpus-unique shingles than its slack cannot match. Counting the shingles in one hash range is enough to
   prune most of a corpus this way.
2. Prefix filter: two matching sets share a shingle that is among the ``slack + 1`` rarest of each. For each of these
   shingles, a remaining set is assigned to the region keyed by the smallest set id containing that shingle. This
   co-locates matching sets and skips passages that are common to many texts.

The only approximation is that shingles are compared by 64-bit hash.
"""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    ifnull,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)

from bidsift.linkage.components import with_component
from bidsift.llm.arrays import RaggedArray
from bidsift.llm.batches import map_texts, slice_batches
from bidsift.llm.corpus import doc_key, look_up, select_texts
from bidsift.llm.regions import TASK_LOAD, RegionJoin
from bidsift.llm.shingles import shingle_sets
from bidsift.llm.voronoi import JaccardSpace
from bidsift.operators.skew import find_hot_keys, count_by_key, salted_join
from bidsift.session import Batches, materialize

# The sampled hash range is this multiple of the slack, to allow for sampling variance and shared passages.
_PREFILTER_MARGIN = 1.6
# Number of hash bits in a shingle's count key. Collisions only inflate counts, so they cannot drop a match.
_COUNT_KEY_BITS = 48


class JaccardJoin:
    """Match documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are compared after ASCII lowercasing. A text with fewer than ``width`` words is a single shingle. A null or
    blank text has an empty set and matches nothing. All rows are included, even those with null or duplicate ids, and
    duplicate rows match like any other identical texts. ``task_load`` is the approximate maximum number of shingles
    joined per task; a text that exceeds it is still loaded in full. Empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        task_load: int = TASK_LOAD,
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and the threshold above 0 and at most 1"
            )
        self._texts = select_texts(docs)
        self._width = width
        self._space = JaccardSpace(Fraction(threshold).limit_denominator())
        self._task_load = task_load

    def components(self) -> DataFrame:
        """Return each input row's connected component, using its smallest document id as ``component_id``.

        The other columns are ``doc_id``, ``n_shingles``, ``component_size``, ``doc_key`` and ``kept``, which flags
        exactly one row with the smallest id in each component.
        """
        classes = materialize(
            with_component(self._classes, "set_id", self._edges(all_links=False)),
            "linked-classes",
        )
        totals = classes.groupBy("component").agg(
            F.min("first").alias("first"), F.sum("n_rows").alias("n_rows")
        )
        assignments = salted_join(
            classes.select("digest", "component"), totals, "component", row_id="digest"
        )
        return self._rows_with(assignments).select(
            "doc_id",
            "n_shingles",
            coalesce("first.doc_id", "doc_id").alias("component_id"),
            coalesce("n_rows", lit(1)).alias("component_size"),
            ifnull(col("row") == col("first.row"), lit(True)).alias("kept"),
            "doc_key",
        )

    def members(self) -> DataFrame:
        """Map each ``doc_id`` to its ``class_id``, the smallest id with the same non-empty shingle set."""
        return self._rows_with(self._classes).select(
            "doc_id", coalesce("first.doc_id", "doc_id").alias("class_id")
        )

    def links(self) -> DataFrame:
        """Return each matching pair of distinct sets once, as ``class_id`` and the larger ``other_class_id``."""
        edges = self._edges(all_links=True).where("a != b")
        pairs = edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
        for side in ("a", "b"):
            pairs = pairs.join(
                self._classes.select("set_id", "first.doc_id").toDF(side, f"id_{side}"),
                side,
            )
        return pairs.select(least("id_a", "id_b"), greatest("id_a", "id_b")).toDF(
            "class_id", "other_class_id"
        )

    def _rows_with(self, digest_lookup: DataFrame) -> DataFrame:
        hot_keys = find_hot_keys(self._classes.select("digest", "n_rows"))
        return salted_join(
            self._sets.drop("shingles"),
            digest_lookup,
            "digest",
            row_id="row",
            how="left",
            hot=hot_keys,
        )

    @cached_property
    def _sets(self) -> DataFrame:
        """Each ``row`` with its ``n_shingles``, plus ``shingles`` and their ``digest`` if it passes the prefilter."""
        sample_rate = min(1.0, _PREFILTER_MARGIN * float(1 - self._space.threshold))
        sampled = map_texts(
            self._texts,
            partial(_sample_shingles, self._width, sample_rate),
            "doc_id long, shingle long",
        )
        singletons = (
            sampled.groupBy("shingle")
            .agg(count("*").alias("n"), F.min("doc_id").alias("doc_id"))
            .where("n = 1")
        )
        unique_ids = count_by_key(self._texts, "doc_id").where(col("n_rows") == 1)
        singleton_counts = singletons.groupBy("doc_id").agg(count("*").alias("n_sole"))
        singleton_counts = materialize(
            singleton_counts.join(unique_ids, "doc_id", "left_semi"), "sole-shingles"
        )

        docs = look_up(
            self._texts.withColumn("doc_key", doc_key()),
            singleton_counts,
            "doc_id",
            row_id="doc_key",
            how="left",
        )
        schema = f"{docs.select('doc_id', 'doc_key').schema.toDDL()}, n_shingles long, digest binary, shingles binary"
        sets = map_texts(
            docs, partial(_candidate_sets, self._width, self._space), schema
        )
        return materialize(
            sets.withColumn("row", monotonically_increasing_id()), "shingle-sets"
        )

    @cached_property
    def _classes(self) -> DataFrame:
        """Candidate sets deduplicated by digest. Only the ``first`` row of each is used in the join."""
        representative = F.min(
            struct(isnull("doc_id").alias("is_null"), "doc_id", "row")
        ).alias("first")
        classes = (
            self._sets.where(isnotnull("digest"))
            .groupBy("digest")
            .agg(representative, count("*").alias("n_rows"))
        )
        return materialize(
            classes.withColumn("set_id", col("first.row")), "set-classes"
        )

    def _edges(self, all_links: bool) -> DataFrame:
        sets = self._sets.where(isnotnull("digest")).select(
            col("row").alias("set_id"), "n_shingles", "shingles"
        )
        distinct_sets = look_up(
            sets, self._classes.select("set_id"), "set_id", row_id="set_id"
        )
        members = look_up(
            sets,
            materialize(self._seed_regions(distinct_sets), "members"),
            "set_id",
            row_id="set_id",
        )
        return RegionJoin(self._space, all_links, self._task_load).edges(members)

    def _seed_regions(self, sets: DataFrame) -> DataFrame:
        """Assign sets to initial regions so that every matching pair shares a region.

        Returns ``region``, ``set_id`` and ``n_rarer``, the number of the set's shingles that rank as rarer than
        those that assigned it to the region.
        """
        postings = map_texts(
            sets.select("set_id", "shingles"),
            _explode_shingles,
            "set_id long, shingle long",
        )
        frequencies = postings.groupBy("shingle").agg(
            count("*").alias("n_rows"), F.min("set_id").alias("region")
        )
        shared = materialize(frequencies.where(col("n_rows") > 1), "shared-shingles")
        joined = salted_join(
            postings,
            shared,
            "shingle",
            row_id="set_id",
            hot=find_hot_keys(shared.drop("region")),
        )
        # Shingles with the same frequency and smallest set id map to the same region, so only their count is needed.
        groups = (
            joined.groupBy("set_id", "n_rows", "region")
            .count()
            .join(sets.select("set_id", "n_shingles"), "set_id")
        )
        suffix_size = F.sum("count").over(
            Window.partitionBy("set_id").orderBy(desc("n_rows"), desc("region"))
        )
        prefixes = groups.withColumn("n_rarer", col("n_shingles") - suffix_size)
        prefixes = prefixes.where(
            col("n_rarer") <= self._space.slack(col("n_shingles"))
        )
        seeds = prefixes.groupBy(
            col("region").cast("string").alias("region"), "set_id", "n_shingles"
        )
        seeds = materialize(
            seeds.agg(F.min("n_rarer").alias("n_rarer")), "seed-regions"
        )

        # Positional filter: sets whose first common region is this one share none of their rarer shingles. Drop a set
        # if that puts it below the threshold even against the smallest set in the region.
        regions = seeds.groupBy("region").agg(
            count("*").alias("n_rows"), F.min("n_shingles").alias("smallest")
        )
        max_overlap = col("n_shingles") - col("n_rarer")
        min_union = col("smallest") + col("n_rarer")
        return (
            salted_join(
                seeds, regions.where(col("n_rows") > 1), "region", row_id="set_id"
            )
            .where(self._space.linked(max_overlap, min_union))
            .select("region", "set_id", "n_rarer")
        )


def _to_count_keys(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & ((1 << _COUNT_KEY_BITS) - 1)


def _sample_shingles(width: int, share: float, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        sets = shingle_sets(batch["text"], width)
        in_range = sets.values <= np.uint64(max(0, int(share * 2**64) - 1))
        doc_ids = batch["doc_id"].take(sets.owners()[in_range])
        yield pa.record_batch(
            {"doc_id": doc_ids, "shingle": _to_count_keys(sets.values[in_range])}
        )


def _candidate_sets(width: int, space: JaccardSpace, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        sets = shingle_sets(batch["text"], width)
        candidate_mask = (sets.lengths > 0) & (
            batch["n_sole"].fill_null(0).to_numpy() <= space.slack(sets.lengths)
        )
        serialized = [
            sets[row].tobytes() if is_candidate else None
            for row, is_candidate in enumerate(candidate_mask)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "doc_key": batch["doc_key"],
                "n_shingles": sets.lengths,
                "digest": pa.array(
                    [shingles and sha256(shingles).digest() for shingles in serialized],
                    pa.binary(),
                ),
                "shingles": pa.array(serialized, pa.binary()),
            }
        )


def _explode_shingles(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "shingles"):
        sets = RaggedArray.of(batch["shingles"], "u8")
        yield pa.record_batch(
            {
                "set_id": batch["set_id"].take(sets.owners()),
                "shingle": _to_count_keys(sets.values),
            }
        )
