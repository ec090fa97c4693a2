"""Exact similarity join within regions of any size, split by pivots (or traits as a fallback) to fit in a task."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    ifnull,
    isnotnull,
    isnull,
    least,
    lit,
    mode,
    pmod,
    sequence,
    when,
    xxhash64,
)

from bidsift.linkage.components import label_components
from bidsift.llm.arrays import RaggedArray
from bidsift.llm.corpus import look_up
from bidsift.llm.traits import with_trait_cells
from bidsift.llm.voronoi import MAX_SPLIT_FRACTION, JaccardSpace
from bidsift.operators.ranking import top_n_per_group
from bidsift.session import map_groups, materialize

# Per-set overhead added to the shingle count when estimating load, so that a task's pairwise matrix is also bounded.
SET_LOAD = 512
TASK_LOAD = 1 << 19
_MEMBER_COLUMNS = ("region", "set_id", "n_rarer", "n_shingles", "shingles")
_LOCATED_SCHEMA = """
    region string, set_id long, n_rarer long, n_shingles long, shingles binary,
    cells array<long>, linked_pivots array<long>, family long
"""


@dataclass(frozen=True)
class RegionJoin:
    """Finds similarity edges between the members of each region.

    When ``all_links`` is false, it returns only enough edges to preserve the connected components. A family
    (a cluster of sets that all match a pivot) is then processed in linear time, regardless of its size.
    """

    space: JaccardSpace
    all_links: bool
    task_load: int = TASK_LOAD

    def edges(self, members: DataFrame) -> DataFrame:
        """Return set id pairs (``a``, ``b``) from rows of ``region``, ``set_id``, ``n_shingles`` and ``shingles``.

        The ``n_rarer`` column only guides pivot selection: lower values mean a set is more typical of its region.
        """
        edge_dfs = []
        while True:
            sizes = members.groupBy("region").agg(
                self._n_blocks(_estimate_load()).alias("n_blocks")
            )
            large_regions = materialize(
                sizes.where(col("n_blocks") > 2), "large-regions"
            )
            if large_regions.isEmpty():
                return reduce(DataFrame.union, [self._joined(members), *edge_dfs])
            members = look_up(
                members, large_regions, "region", row_id="set_id", how="left"
            )
            located = self._judged(
                self._located(members.where(isnotnull("n_blocks"))), try_traits=True
            )
            tasks = (
                members.where(isnull("n_blocks"))
                .select(*_MEMBER_COLUMNS)
                .union(self._tiles(located.where("NOT splits")))
            )
            pivot_edges = located.select("set_id", explode("linked_pivots"))
            edge_dfs.append(
                materialize(self._joined(tasks).union(pivot_edges), "links")
            )
            cells = located.where("splits").withColumn("cell", explode("cells"))
            members = cells.withColumn(
                "region", concat_ws("/", "region", "cell")
            ).select(*_MEMBER_COLUMNS)

    def _n_blocks(self, load: Column) -> Column:
        """Return the block count needed for two blocks to fit in one task, capped at the number of sets."""
        return least(ceil(F.sum(load) * 2 / self.task_load), count(load))

    def _joined(self, members: DataFrame) -> DataFrame:
        join_fn = partial(_join_region, self.space, self.all_links)
        return map_groups(members.groupBy("region"), join_fn, "a long, b long")

    def _located(self, members: DataFrame) -> DataFrame:
        """Add each member's ``cells``, its ``linked_pivots``, and the ``family`` of those pivots."""
        # Typical sets match most of a family, while random pivots cover the other families.
        sample_order = [xxhash64("region", "set_id"), "set_id"]
        n_typical = self.space.n_pivots // 3
        typical_pivots = top_n_per_group(
            members, ["region"], ["n_rarer", *sample_order], n_typical
        )
        random_pivots = top_n_per_group(
            members, ["region"], sample_order, self.space.n_pivots - n_typical
        )
        pivots = typical_pivots.union(
            random_pivots.withColumn("rank_no", col("rank_no") + n_typical)
        )
        replicated_pivots = pivots.withColumn(
            "block", explode(sequence(lit(0), col("n_blocks") - 1))
        )
        bucketed = members.withColumn("block", pmod(xxhash64("set_id"), "n_blocks"))
        blocks = bucketed.unionByName(
            replicated_pivots, allowMissingColumns=True
        ).groupBy("region", "block")
        return map_groups(blocks, partial(_locate_block, self.space), _LOCATED_SCHEMA)

    def _judged(self, located: DataFrame, try_traits: bool) -> DataFrame:
        """Add each region's split decision, retrying with traits if it neither splits nor is mostly a family."""
        located = materialize(located, "located-sets")
        decisions = materialize(self._outcomes(located), "splits")
        needs_traits = ~col("splits") & ~col("is_family")
        with_decisions = look_up(located, decisions, "region", row_id="set_id")
        if not try_traits or decisions.where(needs_traits).isEmpty():
            return with_decisions
        reassigned = with_trait_cells(
            with_decisions.where(needs_traits).select(*located.columns), self.space
        )
        return with_decisions.where(~needs_traits).unionByName(
            self._judged(reassigned, try_traits=False)
        )

    def _outcomes(self, located: DataFrame) -> DataFrame:
        """Return whether each region is worth splitting, and the family whose internal edges can be skipped."""
        cell_sizes = (
            located.select("region", explode("cells").alias("cell"))
            .groupBy("region", "cell")
            .count()
        )
        after = cell_sizes.groupBy("region").agg(
            F.sum(F.pow("count", 2)).alias("after")
        )
        settled_family = (
            lit(None).cast("long") if self.all_links else mode("family", True)
        )
        before = located.groupBy("region").agg(
            F.pow(count("*"), 2).alias("before"),
            settled_family.alias("settled_family"),
            (2 * count("family") >= count("*")).alias("is_family"),
        )
        should_split = col("after") <= MAX_SPLIT_FRACTION * col("before")
        return before.join(after, "region").select(
            "region", should_split.alias("splits"), "settled_family", "is_family"
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Tile unsplittable regions into one task per block pair, skipping pairs within the ``settled_family``."""
        is_open = ~ifnull(col("family") == col("settled_family"), lit(False))
        layout = members.groupBy("region").agg(
            self._n_blocks(when(is_open, _estimate_load())).alias("n_open"),
            self._n_blocks(when(~is_open, _estimate_load())).alias("n_settled"),
        )
        n_open = col("n_open")
        n_settled = col("n_settled")
        set_hash = xxhash64("set_id")
        block = when(is_open, pmod(set_hash, n_open)).otherwise(
            n_open + pmod(set_hash, n_settled)
        )
        partner_blocks = sequence(
            lit(0), n_open - 1 + when(is_open, n_settled).otherwise(0)
        )
        return (
            look_up(
                members,
                materialize(layout.where(n_open > 0), "tile-layouts"),
                "region",
                row_id="set_id",
            )
            .withColumn("partner", explode(partner_blocks))
            .where((col("partner") != block) | (n_open + n_settled == 1))
            .withColumn(
                "region",
                concat_ws(
                    ":", "region", least(block, "partner"), greatest(block, "partner")
                ),
            )
            .select(*_MEMBER_COLUMNS)
        )


def _estimate_load() -> Column:
    return col("n_shingles") + SET_LOAD


def _join_region(space: JaccardSpace, all_links: bool, members: pa.Table) -> pa.Table:
    ids = members["set_id"].to_numpy()
    a, b = space.join(RaggedArray.of(members["shingles"], "u8")).T
    if not all_links:
        a, b = np.arange(len(ids)), label_components(a, b, len(ids))
    return pa.table({"a": ids[a[a != b]], "b": ids[b[a != b]]})


def _locate_block(space: JaccardSpace, block: pa.Table) -> pa.Table:
    members = block.filter(block["rank_no"].is_null())
    pivots = block.filter(block["rank_no"].is_valid()).sort_by("rank_no")
    pivot_sets = RaggedArray.of(pivots["shingles"], "u8")
    families = label_components(
        *np.nonzero(space.locate(pivot_sets, pivot_sets)[1]), len(pivots)
    )
    cells, linked = space.locate(RaggedArray.of(members["shingles"], "u8"), pivot_sets)
    return pa.table(
        {
            **{name: members[name] for name in _MEMBER_COLUMNS},
            "cells": _select_by_mask(np.arange(cells.shape[1]), cells),
            "linked_pivots": _select_by_mask(pivots["set_id"].to_numpy(), linked),
            "family": pa.array(
                families[linked.argmax(axis=1)], mask=~linked.any(axis=1)
            ),
        }
    )


def _select_by_mask(values: np.ndarray, mask: np.ndarray) -> pa.Array:
    """Return the list of ``values`` selected by each row of ``mask``."""
    return RaggedArray.of_lengths(
        values[np.nonzero(mask)[1]], mask.sum(axis=1)
    ).to_list()
