"""Test token attribution against a brute-force comparison of every token and section."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from spendwatch.llm import token_counts
from tests.llm import corpus
from tests.support import rows_of, create_df_from_tuples

SECTIONED_TEXT_SCHEMA = (
    "text string, parts array<struct<kind string, start int, end int>>"
)


def reference_token_counts(
    encoder, text: str, sections: list[tuple], rule: str
) -> list[float]:
    byte_to_char = [i for i, character in enumerate(text) for _ in character.encode()]
    counts = [0.0] * len(sections)
    for token in encoder.decode_tokens_bytes(encoder.encode_ordinary(text)):
        char_offsets, byte_to_char = (
            set(byte_to_char[: len(token)]),
            byte_to_char[len(token) :],
        )
        overlaps = [
            len(char_offsets & set(range(start, end))) for _, start, end in sections
        ]
        if overlapping_indices := [i for i, size in enumerate(overlaps) if size]:
            majority_index = overlaps.index(max(overlaps))
            index_by_rule = {
                "first": overlapping_indices[0],
                "last": overlapping_indices[-1],
                "majority": majority_index,
            }
            for i in overlapping_indices:
                counts[i] += (
                    i == index_by_rule[rule]
                    if rule in index_by_rule
                    else overlaps[i] / sum(overlaps)
                )
    return counts


@pytest.mark.parametrize("rule", token_counts.ATTRIBUTION_RULES)
def test_cross_section_tokens_follow_attribution_rule(
    spark, vocabulary, independent_encoder, rule
):
    rng, rows = random.Random(0), []
    for seed in range(30):
        text = (
            f"international 𠮷👩 {corpus.generate_text(seed, 12, 'bb')} understanding"
        )
        boundaries = sorted(rng.sample(range(len(text) + 1), 20))
        rows.append(
            (
                text,
                [
                    ("part", a, b)
                    for a, b in zip(boundaries, boundaries[1:])
                    if rng.random() < 0.8
                ],
            )
        )
    docs_df = spark.createDataFrame(rows, SECTIONED_TEXT_SCHEMA).coalesce(1)
    results = token_counts.attribute_tokens(
        docs_df, vocabulary, col("parts"), rule=rule
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        section_counts = [section.tokens for section in row.sections]
        assert section_counts == pytest.approx(
            reference_token_counts(independent_encoder, row.text, row.parts, rule)
        )
        assert sum(section_counts) + row.outside_tokens == pytest.approx(row.n_tokens)
        assert any(section.crossing for section in row.sections)


def test_line_tokens_sum_to_document_total_on_edge_case_rows(
    spark, vocabulary, independent_encoder
):
    rows = corpus.make_edge_case_rows(["\n\n", "a\n" * 3000])
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    lines = token_counts.line_sections()
    counts_df = token_counts.attribute_tokens(docs_df, vocabulary, lines)
    total_expr = "aggregate(sections.tokens, 0d, (a, b) -> a + b)"
    reference_counts = [
        (n, len(independent_encoder.encode_ordinary(text or ""))) for n, text in rows
    ]
    expected = corpus.sort_rows((n, count, count, 0) for n, count in reference_counts)
    assert (
        rows_of(
            counts_df.selectExpr("doc_id", "n_tokens", total_expr, "outside_tokens")
        )
        == expected
    )
    assert token_counts.attribute_tokens(docs_df.limit(0), vocabulary, lines).isEmpty()


def test_malformed_sections_are_sorted_and_clipped(spark, vocabulary):
    sections = [
        ("c", 8, 99),
        None,
        ("x", None, 2),
        ("a", -4, 5),
        ("b", 3, 7),
        ("d", 4, 2),
    ]
    docs_df = spark.createDataFrame(
        [("one two three", sections), ("four", None)], SECTIONED_TEXT_SCHEMA
    ).coalesce(1)
    first, second = token_counts.attribute_tokens(
        docs_df, vocabulary, col("parts")
    ).collect()
    assert [s[:3] for s in first.sections] == [
        ("a", 0, 5),
        ("b", 5, 7),
        ("d", 7, 7),
        ("c", 8, 13),
    ]
    assert (second.sections, second.outside_tokens) == ([], second.n_tokens)


def test_counts_tokens_per_field_in_concatenated_text(spark, vocabulary):
    docs_df = create_df_from_tuples(
        spark, [("The title", None, "and the body")], a="string", b="string", c="string"
    )
    text, sections = token_counts.concat_fields_with_sections(["a", "b", "c"])
    result = token_counts.attribute_tokens(docs_df, vocabulary, sections, text).first()
    assert [(s.kind, s.tokens) for s in result.sections] == [
        ("a", 2),
        ("b", 0),
        ("c", 3),
    ]
    assert result.outside_tokens == 2
