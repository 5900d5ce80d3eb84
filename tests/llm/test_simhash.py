"""Test SimHash grouping and pigeonhole Hamming search against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from spendwatch.llm import pigeonhole, simhash
from tests.llm import corpus
from tests.support import rows_of, create_df_from_tuples


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in corpus.split_words(text)]
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(fingerprints), 2)
    return [(i, j) for (i, a), (j, b) in pairs if (a ^ b).bit_count() <= max_distance]


def test_groups_match_brute_force_on_edge_case_rows(spark):
    originals = [corpus.generate_text(n, 400) for n in range(8)]
    variants = [corpus.edited(text, n, n) for text in originals for n in range(5)]
    rows = corpus.make_edge_case_rows(
        [*originals, *variants, originals[0].upper().replace(" ", "\n ")]
    )
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    edges = find_near_duplicate_pairs(fingerprints, 4)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)

    groups_df = simhash.near_duplicate_groups(
        corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    )
    expected = zip(
        ids, map(signed, fingerprints), corpus.compute_component_ids(ids, edges)
    )
    assert rows_of(
        groups_df, "doc_id", "fingerprint", "component_id"
    ) == corpus.sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c = (corpus.generate_text(seed) for seed in "abc")
    rows = [
        (None, a),
        (5, a),
        (3, a),
        (3, a),
        (3, a.upper()),
        (None, b),
        (None, b),
        (3, c),
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, [*rows, (8, None), (7, "")])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = corpus.sort_rows([(None, b), (3, a), (3, c), (7, "")])
    assert rows_of(deduplicated_df.selectExpr("doc_id", "lower(text)")) == expected


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(
        corpus.create_documents_df(spark, [])
    ).isEmpty()


@pytest.mark.parametrize(("distance", "partitions"), [(4, None), (4, 3), (2, 6)])
def test_components_are_exact_for_dense_and_skewed_values(
    spark, monkeypatch, distance, partitions
):
    monkeypatch.setattr(pigeonhole, "TILE_SIDE", 128)
    monkeypatch.setattr(pigeonhole, "PROBE_COST", 1)
    rng = random.Random(distance)
    base_values = [rng.getrandbits(rng.choice([12, 30, 64])) for _ in range(500)]
    flipped_values = (
        x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6)))
        for x in base_values
    )
    values = sorted({*base_values, *flipped_values})
    values_df = create_df_from_tuples(
        spark, [(signed(value),) for value in values], value="bigint"
    ).coalesce(2)

    edge_rows = rows_of(pigeonhole.find_hamming_edges(values_df, distance, partitions))
    index_by_value = {signed(value): i for i, value in enumerate(values)}
    edges = [(index_by_value[a], index_by_value[b]) for a, b in edge_rows]
    expected = corpus.compute_component_ids(
        values, find_near_duplicate_pairs(values, distance)
    )
    assert corpus.compute_component_ids(values, edges) == expected
    assert len(edges) < 3 * len(values)


def test_threshold_allocation_minimises_cost_under_sum_constraint():
    costs = np.random.default_rng(0).random((3, 50, 6)).cumsum(axis=2)
    thresholds = pigeonhole.allocate_thresholds(list(costs))
    valid_allocations = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for value in range(50):
        expected = min(
            valid_allocations,
            key=lambda allocation: costs[range(3), value, allocation].sum(),
        )
        assert tuple(thresholds[:, value] + 1) == expected


def test_correlated_bits_share_a_partition(spark):
    rng = random.Random(0)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    values = (
        rng.getrandbits(64) & ~correlated_mask | rng.choice([0, correlated_mask])
        for _ in range(500)
    )
    values_df = create_df_from_tuples(
        spark, [(signed(value),) for value in values], value="bigint"
    )
    row_count, correlation = pigeonhole.bit_correlation(values_df.coalesce(2))
    assert row_count == 500
    assert sorted(pigeonhole.partition_bits(correlation, 4)[0]) == list(range(0, 64, 4))


def test_bit_partition_count_decreases_with_input_size():
    counts = [pigeonhole.choose_partition_count(10**power, 4) for power in (4, 8, 11)]
    assert counts == [5, 3, 2]
