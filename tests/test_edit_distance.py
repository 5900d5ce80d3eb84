"""Test the self-join on edit distance <= 2 against brute force. All names are synthetic."""

from __future__ import annotations

import random
import re
from functools import cache
from itertools import combinations, product
from unittest import mock

import pytest

from spendwatch.operators import edit_distance, vendor_names
from spendwatch.operators.edit_distance import find_similar_text_pairs
from spendwatch.schema import VENDORS
from spendwatch.sources import scratch
from tests.support import (
    create_table_df,
    rows_of,
    settings,
    create_df_from_tuples,
    work_done,
)


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@cache
def sample_texts() -> list[str]:
    """Generate variants of random strings of 1 to 40 characters, each with up to three edits."""
    rng, alphabet = random.Random(0), "AAB7É𠮷"
    texts = {
        "".join(chars) for length in (1, 2, 3) for chars in product("AÉ", repeat=length)
    }
    for length in [*range(1, 15), 23, 24, 25, 40] * 2:
        base = rng.choices(alphabet, k=length)
        for _ in range(9):
            variant = list(base)
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(variant) + 1)
                variant[pos : pos + rng.randrange(2)] = rng.choice(
                    ["", rng.choice(alphabet)]
                )
            texts.add("".join(variant))
    return sorted(texts - {""})


@cache
def all_close_pairs() -> list[tuple]:
    pairs = combinations(enumerate(sample_texts()), 2)
    candidates = ((i, j, a, b) for (i, a), (j, b) in pairs if abs(len(a) - len(b)) <= 2)
    distances = (
        (i, j, levenshtein(a, b), max(len(a), len(b))) for i, j, a, b in candidates
    )
    return [
        (i, j, edits, 1 - edits / max_length)
        for i, j, edits, max_length in distances
        if edits <= 2
    ]


def create_texts_df(spark, texts):
    return scratch.checkpoint(
        create_df_from_tuples(spark, enumerate(texts), id="bigint", text="string")
    )


def components_and_best_matches(pairs):
    components, max_similarity = {}, {}
    for a, b, _, similarity in pairs:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
        max_similarity.update(
            {node: max(max_similarity.get(node, 0), similarity) for node in (a, b)}
        )
    return components, max_similarity


@pytest.mark.parametrize(
    "max_block", [1, 4, 10_000], ids=["patterns", "mixed", "blocks"]
)
def test_pairs_match_brute_force(spark, max_block):
    pairs_df = find_similar_text_pairs(
        create_texts_df(spark, sample_texts()), max_block=max_block, pattern_cost=0
    )
    assert rows_of(pairs_df) == all_close_pairs()


@pytest.mark.parametrize("max_block", [1, 4])
def test_reduced_edges_preserve_components_and_best_matches(spark, max_block):
    edges = rows_of(
        find_similar_text_pairs(
            create_texts_df(spark, sample_texts()), False, max_block, pattern_cost=0
        )
    )
    assert set(edges) < set(all_close_pairs())
    assert components_and_best_matches(edges) == components_and_best_matches(
        all_close_pairs()
    )


def test_edge_count_is_linear_for_mutually_similar_texts(spark):
    similar_texts = [f"NORTHERNHOLDINGS{chr(0x4E00 + n)}LLC" for n in range(3000)]
    assert (
        find_similar_text_pairs(
            create_texts_df(spark, similar_texts), every_pair=False
        ).count()
        == len(similar_texts) - 1
    )


def test_small_block_of_long_texts_skips_pattern_expansion(spark):
    middle = "".join(random.Random(0).choices("ABCDEFGH", k=494))
    affixes = [chr(0x4E00 + n) * 3 for n in range(40)]
    texts_df = create_texts_df(spark, [affix + middle + affix for affix in affixes])
    with work_done(spark) as stats:
        assert find_similar_text_pairs(texts_df).isEmpty()
    assert 0 < stats.shuffled_rows < 100_000


def test_duplicate_names_form_one_cluster(spark):
    duplicates = [
        {"vendor_id": n, "recipient_name": "Acme, L.L.C."} for n in range(10, 20_000)
    ]
    other_names = ["ACNE LLC", "?!", "!?", "ZENITH"]
    rows = duplicates + [
        {"vendor_id": n, "recipient_name": name}
        for n, name in enumerate(other_names, 1)
    ]
    clusters_df = vendor_names.name_clusters(create_table_df(spark, VENDORS, rows))
    assert rows_of(clusters_df.groupBy("cluster_id").count()) == [
        (1, len(duplicates) + 1)
    ]


def test_partition_count_scales_with_input_size(spark):
    texts_df = create_texts_df(spark, sample_texts())
    with mock.patch.object(edit_distance, "ENTRIES_PER_TASK", 400), work_done(
        spark
    ) as stats:
        assert (
            rows_of(find_similar_text_pairs(texts_df, max_block=10_000))
            == all_close_pairs()
        )
    min_partitions = edit_distance._generate_blocking_keys(texts_df).count() / 400
    for exchange_pattern in (
        r"RoundRobinPartitioning\((\d+)\)",
        r"hashpartitioning\(block.*, (\d+)\)",
    ):
        assert (
            max(map(int, re.findall(exchange_pattern, "\n".join(stats.plans))))
            >= min_partitions
        )


def test_block_counted_across_partitions_keeps_all_pairs(spark, as_if_large):
    similar_texts = [f"NORTHERNHOLDINGS{chr(0x4E00 + n)}LLC" for n in range(60)]
    pairs = rows_of(
        find_similar_text_pairs(create_texts_df(spark, similar_texts)), "id_a", "id_b"
    )
    assert pairs == list(combinations(range(len(similar_texts)), 2))


def test_names_without_candidates_are_filtered_before_join(spark):
    rng = random.Random(0)
    names = ["".join(rng.choices("ABCDEFGHIJKLMNOP", k=24)) for _ in range(1000)]
    names.append(names[0] + "X")
    rows = [{"vendor_id": n, "recipient_name": name} for n, name in enumerate(names)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), work_done(
        spark
    ) as stats:
        pairs_df = vendor_names.find_similar_vendor_pairs(
            create_table_df(spark, VENDORS, rows)
        )
        assert rows_of(pairs_df, "vendor_id_a", "vendor_id_b") == [(0, 1000)]
    assert (
        stats.shuffled_rows
        < 1.5
        * edit_distance._generate_blocking_keys(create_texts_df(spark, names)).count()
    )
