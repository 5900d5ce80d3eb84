"""Isolation Forest (Liu, Ting and Zhou, ICDM 2008) on DataFrames.

Spark samples rows for each tree and fits the trees in parallel tasks, producing a table of nodes.
Scoring is one map over Arrow batches with no shuffle. Sampling uses a hash of the seed and a row
id, so the forest is deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from spendwatch import rules

# Pickle this module's helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TREES = 100
SAMPLE_SIZE = 256

# The root is node 1 and node k has children 2k and 2k + 1. Leaves have no feature or split.
NODE_SCHEMA = "tree int, node int, depth int, feature string, split double, size int"


def fit_forest(
    training_df: DataFrame,
    features: Sequence[str],
    row_id: str,
    row_count: int,
    num_trees: int = TREES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = rules.SEED,
) -> DataFrame:
    """Fit a forest and return its nodes, at most `num_trees` x 2 x `sample_size` rows.

    Each tree takes a uniform sample without replacement. To avoid pairing every row with every
    tree, the table is first downsampled to a random pool the size of all samples combined.

    Args:
        training_df: Rows with a unique `row_id` and non-null double `features`.
        row_count: The number of training rows, which callers know from fitting the scaler.
    """
    if row_count < 2:
        raise ValueError(f"a forest needs at least two training rows, not {row_count}")
    sample_size = min(sample_size, row_count)
    # Oversample so the probability of a tree getting fewer than `sample_size` rows is below 1e-18.
    oversample_size = sample_size + 9 * math.sqrt(sample_size) + 50
    pool_size = min(row_count, max(num_trees * sample_size, oversample_size))
    feature_names = list(features)

    def fit_tree(candidates: pa.Table) -> pa.Table:
        sample = candidates.sort_by([("draw", "ascending"), (row_id, "ascending")])[
            :sample_size
        ]
        points = np.column_stack([sample[name].to_numpy() for name in feature_names])
        return _grow_tree(candidates["tree"][0].as_py(), points, feature_names, seed)

    return (
        training_df.select(row_id, *feature_names)
        .filter(_seeded_uniform(seed, "'pool'", row_id) < pool_size / row_count)
        .withColumn("tree", expr(f"explode(sequence(0, {num_trees - 1}))"))
        .withColumn("draw", _seeded_uniform(seed, "tree", row_id))
        .filter(F.col("draw") < oversample_size / pool_size)
        .repartition(
            min(num_trees, training_df.sparkSession.sparkContext.defaultParallelism),
            "tree",
        )
        .groupBy("tree")
        .applyInArrow(fit_tree, NODE_SCHEMA)
    )


def forest_score(nodes: DataFrame, features: dict[str, Column]) -> Column:
    """Return the anomaly score of each row: -2^(-mean path length / expected path length).

    Scores range from -1 to 0, and lower is more anomalous. `nodes` is broadcast; its size is
    bounded by the forest's hyperparameters.
    """
    packed = nodes.sparkSession.sparkContext.broadcast(
        _pack_trees(nodes.toArrow(), list(features))
    )

    @arrow_udf("double")
    def isolation_score(*columns: pa.Array) -> pa.Array:
        points = np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
        return pa.array(-np.exp2(-_relative_path_length(points, *packed.value)))

    return isolation_score(*features.values())


def _seeded_uniform(seed: int, *keys: str) -> Column:
    """Hash the seed and the SQL expressions `keys` to a deterministic uniform value in [0, 1)."""
    return expr(
        f"shiftrightunsigned(xxhash64({seed}, {', '.join(keys)}), 11) / {2**53}"
    )


def _grow_tree(
    tree_id: int, points: np.ndarray, feature_names: list[str], seed: int
) -> pa.Table:
    rng = np.random.default_rng([seed, tree_id])
    max_depth = math.ceil(math.log2(len(points)))
    nodes, stack = [], [(1, points)]
    while stack:
        node, node_points = stack.pop()
        depth = node.bit_length() - 1
        low = node_points.min(axis=0)
        high = node_points.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or not splittable_features.size:
            nodes.append((tree_id, node, depth, None, None, len(node_points)))
            continue
        feature = splittable_features[rng.integers(splittable_features.size)]
        split = min(
            rng.uniform(low[feature], high[feature]),
            np.nextafter(high[feature], low[feature]),
        )
        left_mask = node_points[:, feature] <= split
        nodes.append(
            (tree_id, node, depth, feature_names[feature], split, len(node_points))
        )
        stack += [
            (2 * node, node_points[left_mask]),
            (2 * node + 1, node_points[~left_mask]),
        ]

    int32 = pa.int32()
    types = dict(
        tree=int32,
        node=int32,
        depth=int32,
        feature="string",
        split="double",
        size=int32,
    )
    return pa.table(
        {name: pa.array(col, types[name]) for name, col in zip(types, zip(*nodes))}
    )


def _expected_depth(size: np.ndarray) -> np.ndarray:
    """Return the expected depth at which random splits isolate one of `size` points."""
    harmonic = np.log(np.maximum(size - 1, 1)) + np.euler_gamma
    return np.where(size > 2, 2 * harmonic - 2 * (size - 1) / size, size - 1)


def _pack_trees(
    nodes: pa.Table, feature_names: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack nodes into feature index, split and path length arrays, indexed by tree and node.

    Trees are padded to equal depth: below a leaf the split is infinite, so every point goes left
    to the bottom level, where the leaf's path length is stored. Lengths are normalised so that
    their sum across trees gives the exponent of the score.
    """
    tree, node, depth, size = (
        nodes[x].to_numpy() for x in ("tree", "node", "depth", "size")
    )
    shape = (tree.max() + 1, 2 << depth.max())
    feature = np.zeros(shape, np.intp)
    split = np.full(shape, np.inf)
    length = np.zeros(shape)
    feature[tree, node] = [
        feature_names.index(x) if x else 0 for x in nodes["feature"].to_pylist()
    ]
    split[tree, node] = nodes["split"].fill_null(np.inf).to_numpy()
    length[tree, node << (depth.max() - depth)] = depth + _expected_depth(size)
    return feature, split, length / (shape[0] * _expected_depth(size.max()))


def _relative_path_length(
    points: np.ndarray, feature: np.ndarray, split: np.ndarray, length: np.ndarray
) -> np.ndarray:
    """Sum normalised path lengths for a batch (features x rows), traversing each tree by level."""
    row_count = points.shape[1]
    values = points.ravel()
    row_idx = np.arange(row_count)
    total = np.zeros(row_count)
    for offsets, splits, lengths in zip(feature * row_count, split, length):
        node = np.ones(row_count, np.intp)
        for _ in range(len(splits).bit_length() - 2):
            # Indices are always in range; `wrap` is only used to skip the bounds check.
            feature_values = values.take(
                offsets.take(node, mode="wrap") + row_idx, mode="wrap"
            )
            right_mask = feature_values > splits.take(node, mode="wrap")
            node += node
            node += right_mask
        total += lengths.take(node)
    return total
