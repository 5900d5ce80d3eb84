"""Tests for isolation forest tree structure, scoring, and independence from partitioning."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from spendwatch.operators.forest import fit_forest, forest_score
from spendwatch.operators.model import (
    fit_and_score,
    flag_below_cutoff,
    compute_score_cutoff,
)
from spendwatch.schema import AMOUNT, ZSCORE
from tests.plain_forest import average_path_length
from tests.support import rows_of, create_df_from_tuples

FEATURES = ["x", "y", "constant"]


def create_points_df(spark, count):
    rng = np.random.default_rng(count)
    rows = [(n, rng.lognormal(), float(rng.integers(3)), 1.0) for n in range(count)]
    return create_df_from_tuples(
        spark, rows, id="bigint", **dict.fromkeys(FEATURES, "double")
    )


def collect_nodes_by_key(nodes_df):
    return {(node.tree, node.node): node for node in nodes_df.collect()}


@pytest.mark.parametrize("count", [2, 3, 100, 3000])
def test_trees_are_well_formed(spark, count):
    nodes = collect_nodes_by_key(
        fit_forest(create_points_df(spark, count), FEATURES, "id", count)
    )
    sample_size = min(256, count)
    assert [nodes[tree, 1]["size"] for tree in range(100)] == [sample_size] * 100
    for (tree, node_id), node in nodes.items():
        children = [
            nodes[tree, i] for i in (2 * node_id, 2 * node_id + 1) if (tree, i) in nodes
        ]
        assert node.depth == int(math.log2(node_id))
        assert node["size"] > 0
        if node.depth == math.ceil(math.log2(sample_size)) or node["size"] == 1:
            assert (node.feature, node.split, children) == (None, None, [])
        else:
            assert node.feature in ("x", "y")
            assert len(children) == 2
            assert sum(child["size"] for child in children) == node["size"]


@pytest.mark.parametrize(
    ("count", "trees", "sample"), [(2, 3, 256), (400, 100, 256), (2000, 7, 1500)]
)
def test_scores_match_reference_tree_traversal(spark, count, trees, sample):
    train_df = create_points_df(spark, count)
    nodes_df = fit_forest(train_df, FEATURES, "id", count, trees, sample)
    nodes = collect_nodes_by_key(nodes_df)

    def get_path_length(row, tree):
        node = nodes[tree, 1]
        while node.feature:
            node = nodes[tree, 2 * node.node + (row[node.feature] > node.split)]
        return node.depth + average_path_length(node["size"])

    boundary_df = (
        nodes_df.filter("depth < 2")
        .dropna()
        .selectExpr("-1L", "split", "split", "split")
    )
    score = forest_score(nodes_df, {name: col(name) for name in FEATURES})
    for row in train_df.union(boundary_df).withColumn("score", score).collect():
        mean_length = sum(get_path_length(row, tree) for tree in range(trees)) / trees
        exponent = -mean_length / average_path_length(min(count, sample))
        assert row.score == pytest.approx(-(2**exponent))


def test_trees_sample_uniformly_when_table_exceeds_sample_pool(spark):
    train_df = spark.range(500_000).selectExpr("id", "double(id >= 400000) AS late")
    nodes_df = fit_forest(train_df, ["late"], "id", 500_000)
    late_row_counts = np.array(rows_of(nodes_df.filter("node = 3"), "size"))
    assert late_row_counts.mean() == pytest.approx(256 * 0.2, rel=0.05)
    assert late_row_counts.std() == pytest.approx(math.sqrt(256 * 0.2 * 0.8), rel=0.25)


def test_forest_depends_on_seed_but_not_partitioning(spark):
    train_df = create_points_df(spark, 1000)
    baseline = rows_of(fit_forest(train_df.coalesce(1), FEATURES, "id", 1000))
    assert (
        rows_of(fit_forest(train_df.repartition(13, "x"), FEATURES, "id", 1000))
        == baseline
    )
    assert rows_of(fit_forest(train_df, FEATURES, "id", 1000, seed=1)) != baseline


def test_identical_rows_produce_single_leaf_trees_and_neutral_score(spark):
    train_df = create_points_df(spark, 50)
    nodes_df = fit_forest(train_df, ["constant"], "id", 50)
    scores_df = train_df.select(
        forest_score(nodes_df, {"constant": col("constant")})
    ).distinct()
    assert nodes_df.count() == 100
    assert rows_of(scores_df) == [(pytest.approx(-0.5),)]


def test_fit_requires_at_least_two_rows(spark):
    with pytest.raises(ValueError, match="at least two"):
        fit_forest(create_points_df(spark, 1), FEATURES, "id", 1)


def test_injected_anomalies_are_flagged_but_excluded_from_training(spark):
    rng = np.random.default_rng(42)
    randint = rng.integers
    real_rows = [
        (n, False, rng.lognormal(11, 1), rng.normal(), randint(1, 20), randint(1, 365))
        for n in range(100)
    ]
    injected_rows = [
        (n, True, rng.lognormal(16, 1), rng.uniform(5, 15), 200, randint(243, 273))
        for n in range(100, 110)
    ]
    columns = {
        "record_id": "bigint",
        "labelled": "boolean",
        AMOUNT: "double",
        ZSCORE: "double",
    }

    def score_and_flag(rows):
        features_df = create_df_from_tuples(
            spark, rows, **columns, vendor_frequency="bigint", award_day_of_year="int"
        )
        _, scored_df = fit_and_score(features_df)
        flagged_df = flag_below_cutoff(scored_df, compute_score_cutoff(scored_df))
        return rows_of(flagged_df, "record_id", "if_score", "if_flagged")

    predictions = score_and_flag(real_rows + injected_rows)
    assert predictions[:100] == score_and_flag(real_rows)
    assert sum(is_flagged for *_, is_flagged in predictions[:100]) == 5
    assert sum(is_flagged for *_, is_flagged in predictions[100:]) >= 5
