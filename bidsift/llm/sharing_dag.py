"""Compute sums over many sets of terms at once, evaluating each common subexpression only once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from bidsift.llm.arrays import RaggedArray

# How many of the most used nodes are considered for pairing, and the maximum DAG depth.
# Both limit how much work is saved but never affect the results.
_PAIRED_NODES, _MAX_LEVELS = 512, 48


@dataclass(frozen=True)
class SharingDag:
    """A DAG whose nodes are sets of terms. Each query is a union of disjoint nodes, listed in ``outputs``.

    A leaf groups all terms used by exactly the same queries. Each entry in ``levels`` lists the pair of earlier
    nodes merged by each node in that level. Leaves are numbered first, then the other nodes level by level.
    """

    leaf_of: np.ndarray
    n_leaves: int
    levels: list[np.ndarray]
    outputs: RaggedArray

    @classmethod
    def mine(cls, query_ids: np.ndarray, term_ids: np.ndarray) -> SharingDag:
        """Build the DAG from distinct (query, term) pairs. Both sets of ids must be contiguous and start at 0."""
        n_queries = int(query_ids.max()) + 1
        queries_by_term = RaggedArray.of_lengths(
            query_ids[np.lexsort((query_ids, term_ids))], np.bincount(term_ids)
        )
        leaves = queries_by_term.to_binary().dictionary_encode()
        queries_by_node = [
            set(row.tolist())
            for row in RaggedArray.of(leaves.dictionary, query_ids.dtype)
        ]

        levels: list[np.ndarray] = []
        while len(levels) < _MAX_LEVELS and (
            pairs := _most_shared_pairs(queries_by_node, n_queries)
        ):
            levels.append(np.array(pairs))
            for left, right in pairs:
                queries_by_node.append(queries_by_node[left] & queries_by_node[right])
                queries_by_node[left] -= queries_by_node[-1]
                queries_by_node[right] -= queries_by_node[-1]

        node_queries = RaggedArray.of_lists(queries_by_node, np.int64)
        outputs = RaggedArray.of_lengths(
            node_queries.owners()[np.argsort(node_queries.values, kind="stable")],
            np.bincount(node_queries.values),
        )
        return cls(
            leaves.indices.to_numpy().astype(np.int64),
            len(leaves.dictionary),
            levels,
            outputs,
        )

    @property
    def n_nodes(self) -> int:
        return self.n_leaves + sum(map(len, self.levels))

    @property
    def n_additions(self) -> int:
        """Additions needed for a document containing every term. Without sharing, each (query, term) pair needs one."""
        return (
            len(self.leaf_of)
            - self.n_leaves
            + sum(map(len, self.levels))
            + len(self.outputs.values)
        )

    def sums(
        self,
        doc_indices: np.ndarray,
        term_ids: np.ndarray,
        values: np.ndarray,
        n_documents: int,
    ) -> np.ndarray:
        """Sum each document's values over each query's terms, returning a query-by-document matrix."""
        accumulators = np.zeros((self.n_nodes, n_documents), np.int64)
        np.add.at(
            accumulators.reshape(-1),
            self.leaf_of[term_ids] * n_documents + doc_indices,
            values,
        )
        offset = self.n_leaves
        for pairs in self.levels:
            np.add(
                accumulators[pairs[:, 0]],
                accumulators[pairs[:, 1]],
                out=accumulators[offset : offset + len(pairs)],
            )
            offset += len(pairs)

        sums = accumulators[self.outputs.values[self.outputs.bounds[:-1]]]
        n_operands = self.outputs.lengths
        for position in range(1, n_operands.max()):
            active_queries = np.flatnonzero(n_operands > position)
            sums[active_queries] += accumulators[
                self.outputs.values[self.outputs.bounds[active_queries] + position]
            ]
        return sums


def _most_shared_pairs(
    queries_by_node: list[set[int]], n_queries: int
) -> list[tuple[int, int]]:
    """Greedily select disjoint node pairs used by two or more queries, with at least half the top pair's support."""
    nodes = np.argsort([-len(queries) for queries in queries_by_node], kind="stable")[
        :_PAIRED_NODES
    ].tolist()
    node_queries = RaggedArray.of_lists(
        [queries_by_node[node] for node in nodes], np.int64
    )
    incidence = np.zeros((len(nodes), n_queries), np.float32)
    incidence[node_queries.owners(), node_queries.values] = 1
    support = np.triu(incidence @ incidence.T, 1)
    left_indices, right_indices = np.nonzero(support >= max(2, support.max() / 2))

    pairs, paired_nodes = [], set()
    for candidate in np.argsort(-support[left_indices, right_indices], kind="stable"):
        pair = nodes[left_indices[candidate]], nodes[right_indices[candidate]]
        if paired_nodes.isdisjoint(pair):
            pairs.append(pair)
            paired_nodes.update(pair)
    return pairs
