"""Tests for the general-purpose distributed operators, compared with local reference results."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given as given_values
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies
from pyspark.sql.functions import col, spark_partition_id

from spendwatch.operators import quantiles, sieve
from spendwatch.operators.components import connected_components
from spendwatch.operators.histogram import compute_histogram
from spendwatch.operators.joins import lookup, prefilter_by_batch_keys
from spendwatch.operators.ranking import first_per_group, with_row_number
from spendwatch.sources import scratch
from tests.support import physical_plan, rows_of, settings, create_df_from_tuples

PROBABILITIES = [0, 0.01, 0.05, 0.5, 0.99, 1]


def create_skewed_df(spark, hot_key: str):
    key_expr = f"IF(id % 3 = 0, {hot_key}, id % 1000) AS key"
    return spark.range(0, 60_000, numPartitions=4).selectExpr("id", key_expr)


class TestLookup:
    @pytest.mark.parametrize("how", ["inner", "left"])
    @pytest.mark.parametrize(
        ("hot", "null_safe"), [("7", False), ("NULL", False), ("NULL", True)]
    )
    def test_salting_preserves_join_results(
        self, spark, as_if_large, how, hot, null_safe
    ):
        skewed_df = create_skewed_df(spark, hot)
        lookup_df = spark.range(-1, 900).selectExpr(
            "nullif(id, -1) AS key", "id * 2 AS value"
        )
        value_by_key = dict(rows_of(lookup_df if null_safe else lookup_df.dropna()))
        expected_rows = [
            (row_id, key)
            for row_id, key in rows_of(skewed_df)
            if how == "left" or key in value_by_key
        ]
        joined_df = lookup(
            skewed_df, lookup_df, "key", row_id="id", how=how, null_safe=null_safe
        )
        assert rows_of(joined_df, "id", "key", "value") == [
            (*row, value_by_key.get(row[1])) for row in expected_rows
        ]

    def test_hot_key_is_distributed_across_partitions(self, spark, as_if_large):
        lookup_df = spark.range(1000).selectExpr("id AS key")
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            joined_df = lookup(
                create_skewed_df(spark, "7"), lookup_df, "key", row_id="id"
            )
            partition_sizes = Counter(rows_of(joined_df.select(spark_partition_id())))
        assert max(partition_sizes.values()) < 0.2 * 60_000

    @pytest.mark.parametrize(("keys", "broadcast"), [(1000, True), (2_000_000, False)])
    def test_broadcasts_only_when_measured_size_is_small(self, spark, keys, broadcast):
        underestimated_df = spark.range(1).selectExpr(
            f"explode(sequence(id, {keys})) AS key"
        )
        lookup_df = scratch.checkpoint(underestimated_df)
        df = spark.range(5_000_000).selectExpr("id", "id % 1000 AS key")
        joined_df = lookup(df, lookup_df, "key", row_id="id", how="left", measure=True)
        assert ("BroadcastHashJoin" in physical_plan(joined_df)) == broadcast


@pytest.mark.parametrize(("batch_rows", "kept"), [(100, 100), (1_000_000, 5_000_000)])
def test_prefilters_large_table_only_when_batch_is_small(spark, batch_rows, kept):
    assert (
        prefilter_by_batch_keys(
            spark.range(5_000_000), "id", spark.range(batch_rows), "id"
        ).count()
        == kept
    )


class TestRanking:
    def test_numbers_rows_within_groups_across_partitions(self, spark, as_if_large):
        rng = random.Random(0)
        rows = [
            (rng.choice(["hot", "hot", None, "", f"g{n % 70}"]), n * 37)
            for n in range(5000)
        ]
        group_counts = Counter()
        expected = [
            (sort_key, group_counts.update([group]) or group_counts[group])
            for group, sort_key in rows
        ]
        rng.shuffle(rows)
        numbered_df = with_row_number(
            create_df_from_tuples(spark, rows, name="string", at="bigint"),
            ["at"],
            "name",
        )
        assert rows_of(numbered_df, "at", "position") == expected

    def test_numbers_nulls_first_without_single_partition_shuffle(
        self, spark, as_if_large
    ):
        df = spark.range(3000).selectExpr("id", "nullif(id % 3, 2) AS rank")
        numbered_df = with_row_number(df, ["rank", "id"])
        sorted_ids = sorted(range(3000), key=lambda n: ((n + 1) % 3, n))
        assert rows_of(numbered_df, "position", "id") == list(enumerate(sorted_ids, 1))
        assert "SinglePartition" not in physical_plan(numbered_df)

    def test_first_per_group_reduces_rows_before_shuffle(self, spark):
        plan = physical_plan(
            first_per_group(create_skewed_df(spark, "7"), ["key"], "id")
        )
        assert "Partial" in plan.split("Exchange")[1]


class TestQuantiles:
    @pytest.mark.parametrize(
        "make",
        [
            pytest.param(
                lambda rng: rng.lognormal(9, 3, 50_000).round(2), id="long tail"
            ),
            pytest.param(
                lambda rng: -0.5 + rng.random(50_000) * 1e-9, id="one narrow cell"
            ),
            pytest.param(
                lambda rng: rng.choice([1.0, 1.0, 1.0001, 7], 50_000), id="heavy ties"
            ),
            pytest.param(
                lambda rng: 1 + 0.5 ** rng.integers(10, 52, 50_000), id="nested cells"
            ),
        ],
    )
    def test_matches_numpy(self, spark, make):
        values = make(np.random.default_rng(0))
        df = create_df_from_tuples(spark, zip([*values, None]), x="double")
        result = quantiles.exact_quantiles(df, "x", PROBABILITIES)
        assert result.count == len(values)
        assert result.values == {rank: np.sort(values)[rank] for rank in result.values}
        expected = np.quantile(values, PROBABILITIES)
        assert [result.quantile(p) for p in PROBABILITIES] == pytest.approx(
            expected, rel=1e-12
        )

    @given_values(
        strategies.lists(strategies.floats(-1e16, 1e16), min_size=1, max_size=40)
    )
    @hypothesis_settings(
        max_examples=20, deadline=None, derandomize=True, database=None
    )
    def test_matches_local_sort_for_arbitrary_small_inputs(self, spark, values):
        result = quantiles.exact_quantiles(
            create_df_from_tuples(spark, zip(values), x="double"), "x", [0.3]
        )
        assert result.values == {rank: sorted(values)[rank] for rank in result.values}

    def test_computes_quantiles_per_group(self, spark):
        df = spark.range(30_001).selectExpr("nullif(id % 3, 0) AS name", "id AS x")
        results_by_group = quantiles.exact_quantiles_by(df, col("name"), "x", [0.5])
        medians = {
            group: result.quantile(0.5) for group, result in results_by_group.items()
        }
        assert medians == {None: 15_000, 1: 14_999.5, 2: 15_000.5}

    def test_returns_none_for_all_null_column(self, spark):
        assert (
            quantiles.exact_quantiles(
                create_df_from_tuples(spark, [(None,)], x="double"), "x", [0.5]
            )
            is None
        )

    def test_nth_smallest_is_exact_for_integers_beyond_double_precision(self, spark):
        df = spark.range(2**62, 2**62 + 20_000)
        assert quantiles.nth_smallest(df, "id", 12_345) == 2**62 + 12_344
        assert quantiles.nth_smallest(df, "id", 50_000) == 2**62 + 19_999


class TestHistogram:
    def test_bins_are_left_closed_and_last_bin_includes_maximum(self, spark):
        df = create_df_from_tuples(spark, zip([0.1, 0.2, 0.3, 0.3, 0.7]), x="double")
        histogram_df = compute_histogram(df, col("x"), 6, (0.1, 0.7), decimals=1)
        assert rows_of(histogram_df, "bin", "records") == list(
            enumerate([1, 1, 2, 0, 0, 1], 1)
        )

    def test_constant_column_uses_unit_width_range(self, spark):
        histogram_df = compute_histogram(
            create_df_from_tuples(spark, zip([2.0, 2.0]), x="double"),
            col("x"),
            2,
            (2.0, 2.0),
        )
        assert rows_of(histogram_df) == [(1, 1.5, 2.0, 0), (2, 2.0, 2.5, 2)]


class TestComponents:
    @pytest.mark.parametrize("batch_edges", [1, 7, 10_000])
    def test_labels_chain_star_and_pair_components(
        self, spark, monkeypatch, batch_edges
    ):
        monkeypatch.setattr("spendwatch.operators.components.LAST_EDGES", batch_edges)
        chain, star = range(1000), range(1000, 3000)
        pairs = [(n, n + 1) for n in range(3000, 3100, 2)]
        edges = [
            *zip(chain, chain[1:]),
            *((star[-1], n) for n in star),
            *pairs,
            *pairs,
            (-5, -5),
        ]
        with settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_edges)}
        ):
            labels_df = connected_components(
                create_df_from_tuples(spark, edges, a="bigint", b="bigint")
            )
        nodes_by_component = {}
        for node, component in rows_of(labels_df):
            nodes_by_component.setdefault(component, []).append(node)
        assert sorted(nodes_by_component.values()) == [
            list(chain),
            list(star),
            *map(list, pairs),
        ]
        assert all(
            component in nodes for component, nodes in nodes_by_component.items()
        )


@pytest.mark.parametrize(("words", "most"), [(sieve.MAX_WORDS, 1500), (2, 20_000)])
def test_bloom_filter_split_preserves_all_rows_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    df = spark.range(20_000).selectExpr("id", "string(nullif(id, 0)) AS key")
    lookup_df = df.filter("id % 20 = 0")
    candidate_rows, unmatched_rows = map(
        rows_of, sieve.split_by_bloom_filter(df, lookup_df, "key")
    )
    assert (
        set(rows_of(lookup_df)) <= set(candidate_rows) and len(candidate_rows) <= most
    )
    assert sorted(candidate_rows + unmatched_rows) == rows_of(df)
