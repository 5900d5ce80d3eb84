"""Test quality metrics against plain Python, and the false rejection bound, on synthetic data."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from spendwatch.llm import quality
from tests.llm import corpus
from tests.support import rows_of, create_df_from_tuples


def reference_quality_counts(text: str | None) -> tuple[int, ...]:
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def create_labels_df(spark, rows):
    return create_df_from_tuples(spark, rows, doc_id="bigint", quality="int")


def test_counts_match_reference_on_edge_case_rows(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "é<\n", "\n", " "], k=n)) for n in range(120)
    ]
    rows = corpus.make_edge_case_rows(texts)
    metrics_df = quality.compute_quality_metrics(
        corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    )
    expected = corpus.sort_rows(
        (doc_id, *reference_quality_counts(text)) for doc_id, text in rows
    )
    assert rows_of(metrics_df, "doc_id", *quality.COUNTS[:5]) == expected


@pytest.mark.parametrize("trials", [0, 1, 58, 59, 200, 900])
def test_binomial_bound_is_exact(trials):
    pmf = [
        math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k) for k in range(trials + 1)
    ]
    assert (
        quality.max_allowed_rejections(trials, 0.05, 0.05)
        == (np.cumsum(pmf) <= 0.05).sum() - 1
    )


def test_calibrated_thresholds_apply_only_to_strata_with_enough_labels(spark):
    def make_text(n: int) -> str:
        clean_text = corpus.generate_text(n)
        return {0: clean_text.upper(), 1: clean_text.replace(" ", " | ")}.get(
            n % 10, clean_text
        )

    strata = ["aa"] * 400 + [None] * 400 + ["rare"] * 30
    rows = [(100 + n, make_text(n), lang) for n, lang in enumerate(strata)]
    labels = [(100 + n, int(n % 10 > 1)) for n in range(len(strata))]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows + corpus.make_edge_case_rows())
    )
    metrics_df = quality.compute_quality_metrics(docs_df)
    thresholds = quality.calibrate_thresholds(
        metrics_df, create_labels_df(spark, labels * 2 + [(0, None), (None, 1)])
    )
    reasons = dict(
        rows_of(
            quality.apply_quality_rules(metrics_df, thresholds), "doc_id", "rejected_by"
        )
    )

    expected_reasons = {0: "upper_case", 1: "letterless_words"}
    assert [reasons[n] for n, *_ in rows] == [
        expected_reasons.get(n % 10) for n in range(800)
    ] + [None] * 30
    assert [reasons[n] for n in (0, 1, 2, 6, 9000, None)] == ["base"] * 3 + [None] * 3


def test_false_rejection_bound_holds_for_overlapping_classes(spark):
    rng = np.random.default_rng(0)
    is_good = rng.random(40_000) < 0.4
    symbol_counts = rng.normal(np.where(is_good, 100, 130), 20).astype(int)
    base_counts = dict.fromkeys(quality.COUNTS, 0) | {
        "n_words": 200,
        "word_chars": 1000,
    }
    rows = [
        (n, str(n % 8), *(base_counts | {"n_symbols": x}).values())
        for n, x in enumerate(symbol_counts)
    ]
    column_types = dict.fromkeys(base_counts, "bigint")
    metrics_df = create_df_from_tuples(
        spark, rows, doc_id="bigint", lang="string", **column_types
    )
    thresholds = quality.calibrate_thresholds(
        metrics_df, create_labels_df(spark, enumerate(is_good[:16_000].astype(int)))
    )
    is_kept = np.array(
        rows_of(quality.apply_quality_rules(metrics_df, thresholds), "doc_id", "kept")
    )[:, 1]
    for stratum in range(8):
        held_out = slice(16_000 + stratum, None, 8)
        assert (
            is_kept[held_out][is_good[held_out]].mean()
            >= 1 - quality.MAX_FALSE_REJECTION
        )
        assert is_kept[held_out][~is_good[held_out]].mean() < 0.95


def test_handles_empty_input(spark):
    metrics_df = quality.compute_quality_metrics(corpus.create_documents_df(spark, []))
    assert quality.apply_quality_rules(
        metrics_df,
        quality.calibrate_thresholds(metrics_df, create_labels_df(spark, [])),
    ).isEmpty()
