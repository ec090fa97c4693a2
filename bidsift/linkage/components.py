"""Connected components by iterative graph contraction.

Edges are partitioned evenly across tasks, so high-degree nodes do not cause skew. Each task contracts every
component in its partition to the smallest node, its local root. If a node has different roots in different
partitions, edges between those roots form the next, smaller graph. IDs are hashes and therefore randomly
ordered, so even a single long path shrinks by a constant factor in each iteration.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, col, collect_set, explode

from bidsift.operators.skew import salted_join
from bidsift.session import Batches, map_batches, materialize

EDGES_PER_TASK_SETTING = "spark.bidsift.edgesPerTask"
EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int | None = None
) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the smallest node ID in its ``component``.

    ``edges_per_task`` bounds per-task memory and defaults to the ``spark.bidsift.edgesPerTask`` setting.
    """
    edges_per_task = edges_per_task or int(
        edges.sparkSession.conf.get(EDGES_PER_TASK_SETTING, str(EDGES_PER_TASK))
    )
    edges = edges.toDF("a", "b")
    id_type = edges.schema["a"].dataType.simpleString()
    root_mappings = []
    while True:
        edges = materialize(edges.where(col("a") != col("b")).distinct(), "edges")
        n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
        contracted = map_batches(
            edges.repartition(n_tasks, "a", "b"),
            _contract_edges,
            f"node {id_type}, component {id_type}",
        )
        if n_tasks == 1:
            break
        # A node has at most one local root per task, which bounds the size of the collected set.
        nodes = materialize(
            contracted.groupBy("node").agg(collect_set("component").alias("stand_ins")),
            "nodes",
        )
        root_mappings.append(
            nodes.select("node", array_min("stand_ins").alias("stand_in"))
        )
        edges = nodes.select(
            explode("stand_ins").alias("a"), array_min("stand_ins").alias("b")
        )

    components = materialize(contracted, "components")
    for nodes in reversed(root_mappings):
        resolved = salted_join(
            nodes,
            components.toDF("stand_in", "component"),
            "stand_in",
            row_id="node",
            how="left",
        )
        component = coalesce("component", "stand_in").alias("component")
        components = materialize(resolved.select("node", component), "components")
    return components


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each ID in ``node_col``. An isolated node is its own component."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    return df.join(components, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )


def label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's component, given edges from ``src`` to ``dst``."""
    parent = np.arange(n_nodes)
    while (parent[src] != parent[dst]).any():
        # Union-find: attach each edge's larger root to its smaller root, then compress paths.
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def _contract_edges(batches: Batches) -> Batches:
    edge_batches = list(batches)
    if edge_batches:
        endpoints = pa.chunked_array(
            [batch[column] for column in ("a", "b") for batch in edge_batches]
        )
        nodes = endpoints.unique().sort()
        src, dst = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes.take(label_components(src, dst, len(nodes))),
            }
        )
