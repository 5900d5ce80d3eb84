"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020. Each step
assigns new pseudo-random ranks and merges every node into its lowest-ranked neighbour. This removes
a constant fraction of the nodes in expectation, so even a long chain takes a logarithmic number
of steps, each on a smaller graph. No step collects a node's neighbours into a single partition.

To reduce the number of steps, all nodes connected within one Arrow batch of edges are treated as
neighbours. Once the edge count is at most `LAST_EDGES`, the remaining graph is solved in one batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from spendwatch.operators.joins import lookup
from spendwatch.sources import scratch

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LAST_EDGES = 100_000
_CHOICES = "node bigint, choice bigint, rank bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given its edges as two bigint columns.

    Returns `node` and `component` for every node with an edge to another node. `component` is
    the id of a representative node, shared by all nodes in the component.
    """
    edges = scratch.stage(edges.toDF("a", "b").filter("a <> b"))
    merge_mappings = []
    while edges.count() > LAST_EDGES:
        merge_mappings.append(
            scratch.checkpoint(_choose_merge_targets(edges, step=len(merge_mappings)))
        )
        edges = scratch.stage(_contract_edges(edges, merge_mappings[-1]))

    final_mapping = (
        _with_node_ranks(edges, len(merge_mappings))
        .coalesce(1)
        .mapInArrow(_label_partition_components, _CHOICES)
    )
    labels = scratch.stage(final_mapping.selectExpr("node", "choice AS component"))
    while merge_mappings:
        parent_labels = labels.toDF("component", "final")
        labels = lookup(
            merge_mappings.pop(), parent_labels, "component", row_id="node", how="left"
        )
        labels = scratch.stage(
            labels.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels


def min_connected_node(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the lowest node in each node's component, given 2 x n `edges` of 0-based indices."""
    root = np.arange(num_nodes)
    # Union-find: link each edge's higher root to its lower root, then compress paths.
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return root


def _with_node_ranks(edges: DataFrame, step: int) -> DataFrame:
    # Hashing a single bigint is a bijection, so node ranks never collide.
    ranks = (f"xxhash64({step}, {endpoint}) AS rank_{endpoint}" for endpoint in "ab")
    return edges.selectExpr("a", "b", *ranks)


def _choose_merge_targets(edges: DataFrame, step: int) -> DataFrame:
    candidates = _with_node_ranks(edges, step).mapInArrow(
        _label_batch_components, _CHOICES
    )
    return candidates.groupBy("node").agg(min_by("choice", "rank").alias("component"))


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        yield from _label_batch_components([pa.Table.from_batches(all_batches)])


def _label_batch_components(
    batches: Iterable[pa.RecordBatch | pa.Table],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-ranked node reachable through the edges in its batch."""
    for batch in batches:
        a, b, rank_a, rank_b = (column.to_numpy() for column in batch.columns)
        unique = np.unique(
            np.r_[rank_a, rank_b], return_index=True, return_inverse=True
        )
        ranks = unique[0]
        nodes = np.r_[a, b][unique[1]]
        edges = unique[2].reshape(2, -1)
        root = min_connected_node(len(nodes), edges)
        yield pa.record_batch(
            {"node": nodes, "choice": nodes[root], "rank": ranks[root]}
        )


def _contract_edges(edges: DataFrame, merge_mapping: DataFrame) -> DataFrame:
    remapped = lookup(edges, merge_mapping.toDF("a", "new_a"), "a", row_id="b")
    remapped = lookup(
        remapped, merge_mapping.toDF("b", "new_b"), "b", row_id="a", frequency=edges
    )
    return (
        remapped.filter("new_a <> new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
