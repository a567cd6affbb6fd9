"""Connected components by iterative local contraction.

Each task merges its partition's edges into trees using union-find. A node that appears in several
partitions can get several roots, and the edges between those roots form the next, smaller graph.
Roots are chosen with a new hash seed in every iteration, so even a long path shrinks by a constant
factor. No task needs to hold a whole component or all the edges of one node.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.arrow import rebatch
from tallyhouse.runtime import materialise

MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label the nodes of an undirected graph given as an edge list of two non-null string columns.

    Returns `node` and `component`, an arbitrary representative node shared by the whole component.
    """
    edges = edges.toDF("one", "other")
    label_history = []
    for iteration in count():
        contract_fn = partial(
            _contract_partition, seed=iteration, limit=edges_in_memory
        )
        local_roots_df = materialise(
            edges.repartitionByRange("one", "other").mapInArrow(
                contract_fn, "node string, root string"
            )
        )
        labels_df = local_roots_df.groupBy("node").agg(F.min("root").alias("component"))
        label_history.append(labels_df)
        root_edges_df = local_roots_df.join(labels_df, "node").where(
            "root != component"
        )
        edges = materialise(
            root_edges_df.selectExpr("component AS one", "root AS other").distinct()
        )
        if edges.isEmpty():
            break

    labels_df = label_history.pop()
    for previous_labels_df in reversed(label_history):
        merge_mapping_df = labels_df.toDF("component", "merged_into").hint("rebalance")
        labels_df = previous_labels_df.join(
            merge_mapping_df, "component", "left"
        ).selectExpr("node", "coalesce(merged_into, component) AS component")
    return labels_df


def union_edges(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Apply union-find to the edges in `endpoints`, a 2 x N array of node indices, and return each node's root.

    The smallest node index in a component is its root.
    """
    roots, endpoints = roots.copy(), roots[endpoints]
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots


def _contract_partition(
    batches: Iterator[pa.RecordBatch], seed: int, limit: int
) -> Iterator[pa.RecordBatch]:
    return (_contract_edges(edges, seed) for edges in rebatch(batches, limit))


def _contract_edges(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Map each node in `edges` to its root, the connected node with the smallest seeded hash."""
    endpoints, nodes = pd.factorize(
        np.concatenate([column.to_numpy() for column in edges.columns])
    )
    hash_order = np.argsort(pd.util.hash_array(nodes, hash_key=f"{seed:016d}"))
    nodes = nodes[hash_order]
    endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
    roots = union_edges(np.arange(len(nodes)), endpoints)
    return pa.record_batch(
        [pa.array(nodes, pa.string()), pa.array(nodes[roots], pa.string())],
        ["node", "root"],
    )
