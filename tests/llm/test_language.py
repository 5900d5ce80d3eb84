"""Test language identification on three synthetic languages."""

from __future__ import annotations

import numpy as np
import pytest

from spendwatch.llm import language
from tests.llm import corpus
from tests.support import rows_of

LANGUAGES = list(corpus.SYLLABLES)


def examples(doc_ids: range, length: int = 8) -> list[tuple]:
    return [
        (n, corpus.generate_text(n, length, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None, "aa"),
        (1, "123", "bb"),
        (2, "text", None),
        *examples(range(3)) * 50,
    ]
    docs_df = corpus.create_documents_df(spark, examples(range(300)) + edge_cases)
    return language.fit(
        corpus.with_conflicting_columns(docs_df), examples_per_language=100
    )


def test_sparse_model_classifies_held_out_texts(spark, model):
    predictions_df = language.identify_language(
        corpus.create_documents_df(spark, examples(range(500, 800), 3)), model
    )
    assert (
        predictions_df.filter(
            "language = lang AND probability BETWEEN 0.5 AND 1"
        ).count()
        >= 297
    )
    seen_features = model.idf < model.idf.max()
    assert 0 < np.count_nonzero(model.weights) < model.weights[seen_features].size


def test_handles_edge_case_rows(spark, model):
    mixed_language_text = (
        corpus.generate_text(0, 300) + " " + corpus.generate_text(0, 30_000, "cc")
    )
    rows = corpus.make_edge_case_rows([mixed_language_text, "12 + 3 = 15 👍"])
    predictions_df = language.identify_language(
        corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows)), model
    )
    results = rows_of(predictions_df, "doc_id", "language", "probability")
    assert len(results) == len(rows) and results[-1] == results[-2]
    assert [row for row in results if row[1] == "und"] == [
        (n, "und", 0) for n in range(1, 5)
    ]
    assert [row[:2] for row in results[:2]] == [(None, "aa"), (0, "cc")]


def test_probabilities_reflect_label_noise_and_are_partition_invariant(spark):
    noisy_rows = [
        (n, t, LANGUAGES[(n + (n % 10 < 2)) % 3]) for n, t, _ in examples(range(1500))
    ]
    docs_df = corpus.create_documents_df(spark, noisy_rows)
    model, repartitioned_model = (
        language.fit(docs_df.repartition(num_partitions)) for num_partitions in (1, 3)
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)
    predictions_df = language.identify_language(
        corpus.create_documents_df(spark, examples(range(2000, 2300))), model
    )
    assert predictions_df.selectExpr("avg(probability)").first()[0] == pytest.approx(
        0.8, abs=0.07
    )


def test_learns_language_dominated_by_duplicates(spark):
    duplicates = [
        (n, corpus.generate_text("copied", 8, "bb"), "bb") for n in range(1000, 21_000)
    ]
    docs_df = corpus.create_documents_df(
        spark, examples(range(120)) + duplicates
    ).coalesce(2)
    model = language.fit(docs_df, examples_per_language=50)
    predictions_df = language.identify_language(
        corpus.create_documents_df(spark, examples(range(500, 800))), model
    )
    assert predictions_df.filter("language = lang").count() == 300


def test_predicts_undetermined_without_training_data(spark):
    model = language.fit(empty_df := corpus.create_documents_df(spark, []))
    assert language.identify_language(empty_df, model).isEmpty()
    assert (
        language.identify_language(corpus.create_documents_df(spark, [(1, "a")]), model)
        .first()
        .language
        == "und"
    )
