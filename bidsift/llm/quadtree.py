"""Sparse matrix stored as k^2-trees with k = 2 (Brisaboa, Ladra and Navarro, 2009), with pairwise row aggregation."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

LEAF_WIDTH = 16
_EMPTY = -1
# Number of node pairs processed per batch.
_FRONTIER = 1 << 15
# Child pairs to compare for a node pair, indexed by each node's row half and their shared column half.
_OWN_ROWS, _OTHER_ROWS, _COLUMNS = np.indices((2, 2, 2)).reshape(3, -1)


@dataclass(frozen=True)
class QuadForest:
    """Sparse matrix split by column range into quadtrees. Each leaf holds ``LEAF_WIDTH`` cells of one row.

    Each tree spans all rows and is ``2 ** depth`` leaves wide. The first bitmap marks the non-empty trees. Each later
    bitmap has four bits, one per quadrant, for every set bit in the previous level, so a node is addressed by the rank
    of its bit. Empty quadrants are not stored. A zero cell represents its row's ``background`` value.
    """

    bitmaps: list[np.ndarray]
    leaves: np.ndarray
    background: np.ndarray
    n_columns: int

    @classmethod
    def build(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        background: np.ndarray,
        width: int,
        depth: int,
    ) -> QuadForest:
        """Build a forest from the non-zero entries of a matrix with at most ``2 ** depth`` rows."""
        leaf_columns = columns // LEAF_WIDTH
        bitmaps = []
        slots = leaf_columns >> depth
        n_slots = -(-width // (LEAF_WIDTH << depth))
        for shift in reversed(range(-1, depth)):
            bitmaps.append(np.bincount(slots, minlength=n_slots) > 0)
            nodes = np.cumsum(bitmaps[-1])[slots] - 1
            n_nodes = np.count_nonzero(bitmaps[-1])
            if shift >= 0:
                slots = (
                    4 * nodes + 2 * (rows >> shift & 1) + (leaf_columns >> shift & 1)
                )
                n_slots = 4 * n_nodes
        # The extra all-zero leaf is the sentinel that the empty node indexes.
        leaves = np.zeros((n_nodes + 1, LEAF_WIDTH), np.int64)
        leaves[nodes, columns % LEAF_WIDTH] = values
        return cls(bitmaps, leaves, background, width)

    @property
    def depth(self) -> int:
        return len(self.bitmaps) - 1

    def pair_sums(
        self, other: QuadForest, cost_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum ``cost_fn`` over the columns for every pair of a row in this forest and a row in ``other``.

        The forests must have the same depth and columns, and are traversed together for all row pairs at once. When
        both quadrants are empty, the branch is pruned and each row pair gets the quadrant width times the cost of its
        background values. If ``other`` is this forest, only the entries above the diagonal are filled.
        """
        sums = np.zeros((len(self.background), len(other.background)), np.int64)
        padding = (len(self.bitmaps[0]) * LEAF_WIDTH << self.depth) - self.n_columns
        n_empty_columns = np.full_like(sums, -padding)
        row_pairs = np.indices(sums.shape)
        root_rows = np.zeros(len(self.bitmaps[0]), np.int64)
        stack = [
            (
                0,
                np.array(
                    [
                        _ranks(self.bitmaps[0]),
                        _ranks(other.bitmaps[0]),
                        root_rows,
                        root_rows,
                    ]
                ),
            )
        ]
        while stack:
            level, frontier = stack.pop()
            shift = self.depth - level
            is_empty = (frontier[:2] == _EMPTY).all(axis=0)
            n_empty = np.bincount(
                frontier[2, is_empty] << level | frontier[3, is_empty],
                minlength=4**level,
            )
            n_empty_columns += n_empty[
                row_pairs[0] >> shift << level | row_pairs[1] >> shift
            ] * (LEAF_WIDTH << shift)

            own_nodes, other_nodes, own_rows, other_rows = frontier[:, ~is_empty]
            if shift == 0:
                costs = cost_fn(
                    self._cells(own_nodes, own_rows),
                    other._cells(other_nodes, other_rows),
                )
                np.add.at(sums, (own_rows, other_rows), costs.sum(axis=1))
                continue
            children = np.reshape(
                [
                    self._children[level][own_nodes][:, _OWN_ROWS, _COLUMNS],
                    other._children[level][other_nodes][:, _OTHER_ROWS, _COLUMNS],
                    2 * own_rows[:, None] + _OWN_ROWS,
                    2 * other_rows[:, None] + _OTHER_ROWS,
                ],
                (4, -1),
            )
            own_start, other_start, height = (
                *(children[2:] << shift - 1),
                1 << shift - 1,
            )
            in_bounds = (own_start < len(self.background)) & (
                other_start < len(other.background)
            )
            children = children[
                :,
                (
                    in_bounds & (own_start < other_start + height - 1)
                    if other is self
                    else in_bounds
                ),
            ]
            stack += [
                (level + 1, children[:, i : i + _FRONTIER])
                for i in range(0, children.shape[1], _FRONTIER)
            ]

        sums += n_empty_columns * cost_fn(self.background[:, None], other.background)
        return np.triu(sums, 1) if other is self else sums

    @cached_property
    def _children(self) -> list[np.ndarray]:
        """Child indices of each node, by level. The last entry of each level belongs to the empty node."""
        return [
            np.append(_ranks(bitmap), [_EMPTY] * 4).reshape(-1, 2, 2)
            for bitmap in self.bitmaps[1:]
        ]

    def _cells(self, leaf_indices: np.ndarray, rows: np.ndarray) -> np.ndarray:
        values = self.leaves[leaf_indices]
        return np.where(values == 0, self.background[rows, None], values)


def _ranks(bitmap: np.ndarray) -> np.ndarray:
    return np.where(bitmap, np.cumsum(bitmap) - 1, _EMPTY)
