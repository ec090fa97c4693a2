"""Partition regions whose sets are roughly equidistant, such as pages generated from the same template.

No pivot can split such a region, but its sets differ in traits: groups of shingles that always co-occur, like those
around one substituted word. Near-duplicate sets differ in few shingles, and so in few traits. If the traits are split
into more parts than that, near-duplicates agree exactly on at least one part (pigeonhole principle), so each part's
signature can serve as a cell, i.e. a blocking key.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, percentile_approx, xxhash64

from bidsift.llm.arrays import RaggedArray
from bidsift.llm.batches import map_texts, slice_batches
from bidsift.llm.corpus import look_up
from bidsift.llm.voronoi import MAX_SPLIT_FRACTION, JaccardSpace
from bidsift.operators.ranking import top_n_per_group
from bidsift.session import Batches, map_groups, materialize

# How many of a region's most discriminative traits are used. The rest could only make the partitioning finer.
_N_TRAITS = 256
# Parts are planned for sets up to this size quantile. Larger sets are also assigned to a shared overflow cell.
_USUAL_SIZE, _OVERSIZED_CELL = 0.99, -1


def with_trait_cells(members: DataFrame, space: JaccardSpace) -> DataFrame:
    """Reassign the ``cells`` of materialized ``members`` so any two near-duplicate sets in a region share a cell."""
    exploded = map_texts(
        members.select("region", "set_id", "shingles"),
        _explode_member_shingles,
        "region string, set_id long, shingle long",
    )
    shingle_stats = exploded.groupBy("region", "shingle").agg(
        count("*").alias("n_holders"), bit_xor(xxhash64("set_id")).alias("holders")
    )
    traits = shingle_stats.groupBy("region", "n_holders", "holders").agg(
        count("*").alias("weight"), F.min("shingle").alias("witness")
    )
    region_sizes = members.groupBy("region").agg(
        count("*").alias("n_sets"),
        percentile_approx("n_shingles", _USUAL_SIZE).alias("usual_size"),
    )
    traits = look_up(
        traits, materialize(region_sizes, "region-sizes"), "region", row_id="witness"
    )
    frequency = col("n_holders") / col("n_sets")
    traits = traits.withColumn(
        "agreement", frequency**2 + (1 - frequency) ** 2
    ).where("n_holders < n_sets")
    top_traits = top_n_per_group(
        traits, ["region"], ["agreement", "witness"], _N_TRAITS
    )

    schema = "region string, usual_size long, n_parts long, witnesses array<long>"
    plans = materialize(
        map_groups(
            top_traits.groupBy("region"), partial(_plan_partitioning, space), schema
        ),
        "trait-parts",
    )
    members_with_plans = look_up(members, plans, "region", row_id="set_id", how="left")
    return map_texts(
        members_with_plans,
        partial(_with_cells, members.columns),
        members.schema.toDDL(),
    )


def _explode_member_shingles(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "shingles"):
        sets = RaggedArray.of(batch["shingles"], "i8")
        yield batch.select(["region", "set_id"]).take(sets.owners()).append_column(
            "shingle", pa.array(sets.values)
        )


def _plan_partitioning(space: JaccardSpace, traits: pa.Table) -> pa.Table:
    """Choose the traits and number of parts that minimize the estimated fraction of candidate pairs remaining.

    Returns no rows if that fraction exceeds ``MAX_SPLIT_FRACTION``. Traits with more shingles need fewer parts.
    """
    traits = traits.sort_by("rank_no")
    weights = traits["weight"].to_numpy()
    agreements = traits["agreement"].to_numpy()
    candidate_plans = []
    for min_weight in np.unique(weights).tolist():
        eligible = np.flatnonzero(weights >= min_weight)
        n_parts = (
            space.most_differences(traits["usual_size"][0].as_py()) // min_weight + 1
        )
        if n_parts <= len(eligible):
            pair_fraction = sum(
                agreements[eligible[part::n_parts]].prod() for part in range(n_parts)
            )
            candidate_plans.append(
                (pair_fraction, n_parts, traits["witness"].take(eligible).to_pylist())
            )
    pair_fraction, n_parts, witnesses = min(candidate_plans, default=(1, 1, [0]))
    plan = {
        **traits.select(["region", "usual_size"])[:1].to_pydict(),
        "n_parts": [n_parts],
        "witnesses": [witnesses],
    }
    return pa.table(plan)[: int(pair_fraction <= MAX_SPLIT_FRACTION)]


def _cells(
    shingles: np.ndarray,
    usual_size: int | None,
    n_parts: int | None,
    witnesses: list[int] | None,
) -> list[int]:
    if n_parts is None:
        return [0]
    signatures = np.arange(n_parts)
    trait_indices = np.flatnonzero(np.isin(witnesses, shingles))
    np.bitwise_xor.at(
        signatures, trait_indices % n_parts, np.take(witnesses, trait_indices)
    )
    return [
        *set(signatures.tolist()),
        *[_OVERSIZED_CELL] * (len(shingles) > usual_size),
    ]


def _with_cells(columns: list[str], batches: Batches) -> Batches:
    for batch in slice_batches(batches, "shingles"):
        plan_columns = (
            batch[name].to_pylist() for name in ("usual_size", "n_parts", "witnesses")
        )
        cells = pa.array(
            map(_cells, RaggedArray.of(batch["shingles"], "i8"), *plan_columns),
            pa.list_(pa.int64()),
        )
        yield pa.record_batch(
            {name: cells if name == "cells" else batch[name] for name in columns}
        )
