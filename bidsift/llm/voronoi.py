"""Voronoi partitioning by Jaccard distance, and an in-memory similarity join for a region that fits in one task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

from bidsift.llm.arrays import RaggedArray

Numbers = TypeVar("Numbers", np.ndarray, Column)

# Split only if at most this fraction of the region's comparisons remains, so every cell is smaller than the region.
MAX_SPLIT_FRACTION = 0.75
# Shingles that occur in more sets than this are counted by matrix multiplication; the rest are counted pairwise.
_MAX_SPARSE_FREQUENCY = 8
_MAX_DENSE_CELLS = 1 << 22
_EPSILON = 1e-9


@dataclass(frozen=True)
class JaccardSpace:
    """Metric space of non-empty sorted sets. Two sets are linked if their Jaccard similarity meets the threshold."""

    threshold: Fraction
    n_pivots: int = 6
    leaf_size: int = 24

    def slack(self, size: Numbers) -> Numbers:
        """Return the maximum number of a set's elements that can be missing from a linked set."""
        numerator = size * (self.threshold.denominator - self.threshold.numerator)
        denominator = self.threshold.denominator
        return (numerator - numerator % denominator) / denominator

    def most_differences(self, size: int) -> int:
        """Return the maximum symmetric difference size between a set of up to ``size`` elements and a linked set."""
        return int(size * (1 - self.threshold) / self.threshold)

    def linked(self, intersection: Numbers, union: Numbers) -> Numbers:
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def locate(
        self, sets: RaggedArray, pivots: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of each set's assigned cells and linked pivots. Linked sets always share a cell.

        A set's primary cell is that of its nearest pivot. If it is within the link radius of a set in a later
        cell, the triangle inequality puts it at most two radii farther from that cell's pivot than from its own,
        so all sets in this window are replicated to that cell. Outliers, which are beyond the cutoff distance of
        every pivot and roughly equidistant from all of them, form one final cell. They are replicated to another
        cell only if they are within one radius of its cutoff.
        """
        intersection = np.column_stack(
            [_pivot_intersection_sizes(sets, pivot) for pivot in pivots]
        )
        union = sets.lengths[:, None] + pivots.lengths - intersection
        distances = 1 - intersection / union
        radius = float(1 - self.threshold) + _EPSILON
        cutoff = (1 - radius) / 2
        nearest_pivot = distances.argmin(axis=1, keepdims=True)
        min_distance = distances.min(axis=1, keepdims=True)
        is_outlier = min_distance > cutoff
        in_window = (np.arange(len(pivots)) >= nearest_pivot) & (
            distances <= min_distance + 2 * radius
        )
        in_cell = (is_outlier | in_window) & (distances <= cutoff + radius)
        return np.hstack([in_cell, is_outlier]), self.linked(intersection, union)

    def join(self, sets: RaggedArray) -> np.ndarray:
        """Return the indices of all linked pairs as rows ``(i, j)`` with ``i < j``."""
        is_linked = np.zeros((len(sets), len(sets)), bool)
        for members in self._leaves(sets, np.arange(len(sets))):
            leaf = sets.take(members)
            intersection = _pairwise_intersection_sizes(leaf)
            is_linked[np.ix_(members, members)] = self.linked(
                intersection, leaf.lengths[:, None] + leaf.lengths - intersection
            )
        return np.argwhere(is_linked)

    def _leaves(self, sets: RaggedArray, members: np.ndarray) -> Iterator[np.ndarray]:
        """Yield leaf cells, recursively partitioning the members while doing so saves comparisons."""
        if len(members) > self.leaf_size:
            pivot_indices = np.random.default_rng(len(members)).permutation(members)[
                : self.n_pivots
            ]
            cells, _ = self.locate(sets.take(members), sets.take(pivot_indices))
            if (cells.sum(axis=0) ** 2).sum() <= MAX_SPLIT_FRACTION * len(members) ** 2:
                for cell in cells.T:
                    yield from self._leaves(sets, members[cell])
                return
        if len(members) > 1:
            yield members


def _pivot_intersection_sizes(sets: RaggedArray, pivot: np.ndarray) -> np.ndarray:
    in_pivot = (
        pivot.take(np.searchsorted(pivot, sets.values), mode="clip") == sets.values
    )
    return np.add.reduceat(in_pivot, sets.bounds[:-1], dtype=np.int64)


def _pairwise_intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Return pairwise intersection sizes as a strictly upper triangular matrix."""
    order = np.argsort(sets.values, kind="stable")
    shingles = sets.values[order]
    set_ids = sets.owners()[order]
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    columns = np.cumsum(is_first) - 1
    is_dense = np.bincount(columns)[columns] > _MAX_SPARSE_FREQUENCY
    counts = np.zeros((len(sets), len(sets)), np.int32)

    sparse_columns = columns[~is_dense]
    sparse_set_ids = set_ids[~is_dense]
    for offset in range(1, min(_MAX_SPARSE_FREQUENCY, len(sets))):
        matches = np.flatnonzero(sparse_columns[offset:] == sparse_columns[:-offset])
        np.add.at(
            counts.reshape(-1),
            sparse_set_ids[matches] * len(sets) + sparse_set_ids[matches + offset],
            np.int32(1),
        )

    dense_columns = np.cumsum(is_first[is_dense]) - 1
    dense_set_ids = set_ids[is_dense]
    n_dense = dense_columns[-1] + 1 if len(dense_columns) else 0
    block_width = max(1, min(n_dense, _MAX_DENSE_CELLS // len(sets)))
    for start in range(0, n_dense, block_width):
        lo, hi = np.searchsorted(dense_columns, [start, start + block_width])
        incidence = np.zeros((len(sets), block_width), np.float32)
        incidence[dense_set_ids[lo:hi], dense_columns[lo:hi] - start] = 1
        counts += np.triu(incidence @ incidence.T, 1).astype(np.int32)
    return counts.astype(np.int64)
