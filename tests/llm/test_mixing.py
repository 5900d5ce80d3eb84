"""Test per-source budget allocation and document ordering in curriculum mixing."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from spendwatch.llm import mixing
from tests.llm import corpus
from tests.support import rows_of


def test_excess_budget_is_redistributed_within_source_limits():
    weights = np.array([5, 2, 1, 0])
    limits = np.array([10, 50, 99, 99])
    assert mixing.allocate_budget(100, weights, limits).tolist() == [10, 50, 40, 0]
    assert mixing.allocate_budget(900, weights, limits).tolist() == [10, 50, 99, 0]


def test_plan_approximates_targets_and_is_partition_invariant_on_edge_case_rows(
    spark, monkeypatch
):
    sources = {n: "hot" if n % 3 else "Zé"[n % 2] for n in range(20, 900)}
    rows = [(n, "w " * (1 + n % 17), None, source) for n, source in sources.items()]
    rows += [*corpus.make_edge_case_rows(), (901, None, None, "silent")]
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    weights = mixing.assign_schedules_round_robin(
        docs_df, [(7, 3), (0.01, 0.01), (0, 0.1)]
    )
    assert list(weights) == ["Z", "hot", "silent", "é", None]
    curriculum = mixing.Curriculum(weights, budget=0.15, max_epochs=2)
    columns = (
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "taken",
        "positions",
    )
    plan_rows = mixing.plan_mix(docs_df, curriculum).select(*columns).collect()

    assert len(plan_rows) == len(rows)
    targets = {row.source: row.target for row in plan_rows}
    total_words = sum(len(corpus.split_words(row[1])) for row in rows)
    assert sum(targets.values()) == pytest.approx(0.15 * total_words)
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert (
            target
            <= 2 * source_rows[0].source_size
            == 2 * sum(row.size for row in source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken == row.size * len(row.positions) <= 2 * row.size
            for row in source_rows
        )

    monkeypatch.setattr(mixing, "MIN_SLICE_ROWS", 7)
    repartitioned_plan_df = mixing.plan_mix(docs_df.repartition(5), curriculum)
    assert rows_of(repartitioned_plan_df, *columns) == corpus.sort_rows(
        map(tuple, plan_rows)
    )


def test_row_order_follows_schedule(spark):
    rows = [(n, "w " * 10, None, "abcx"[n % 4]) for n in range(2400)]
    schedules = {"a": (2, 0, 0), "b": (0, 2, 0), "c": (0, 0, 2)}
    curriculum = mixing.Curriculum(
        schedules, knots=(0, 0.5, 1), budget=2 / 3, max_epochs=2
    )
    mixed_rows = mixing.mix(
        corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows)),
        curriculum,
    ).collect()

    counts_by_quarter = [
        Counter(row.source for row in mixed_rows[i : i + 400])
        for i in range(0, 1600, 400)
    ]
    expected = [
        {"a": 300, "b": 100},
        {"a": 100, "b": 300},
        {"b": 300, "c": 100},
        {"b": 100, "c": 300},
    ]
    assert counts_by_quarter == [pytest.approx(counts, abs=1) for counts in expected]
    assert [row.position for row in mixed_rows] == pytest.approx(
        range(5, 16_000, 10), abs=15
    )
    assert Counter(row.epoch for row in mixed_rows) == {0: 1400, 1: 200}


def test_parquet_round_trip_preserves_row_order(spark, tmp_path):
    spark.range(0, 500, numPartitions=7).write.parquet(f"{tmp_path}/mix")
    stored_df = mixing.with_stored_order(spark.read.parquet(f"{tmp_path}/mix"))
    assert rows_of(stored_df) == [(n, n) for n in range(500)]
    assert rows_of(mixing.with_stored_order(spark.range(1))) == [(0, None)]


def test_handles_empty_input_and_rejects_invalid_curriculum(spark):
    assert mixing.mix(
        corpus.create_documents_df(spark, []), mixing.Curriculum({})
    ).isEmpty()
    with pytest.raises(ValueError, match="per knot"):
        mixing.Curriculum({"a": (1, -1)})
