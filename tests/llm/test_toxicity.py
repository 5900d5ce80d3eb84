"""Test the block-max index against brute force, and toxicity scoring on synthetic toxic words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from spendwatch.llm import toxicity
from spendwatch.llm.block_max import BlockMaxIndex
from tests.llm import corpus
from tests.support import rows_of, create_df_from_tuples

TOXIC_WORDS = ["Grumbok!", "snarfle", "blurghy", "blurgha", "zod"]


def text(number: int) -> str:
    rng = random.Random(number)
    words = corpus.generate_text(number, 80).split()
    for toxic_word in rng.sample(TOXIC_WORDS, 2) if number % 7 == 0 else ():
        words.insert(rng.randrange(80), toxic_word)
    return " ".join(words)


def create_labels_df(spark, rows):
    return create_df_from_tuples(spark, rows, doc_id="bigint", toxic="int")


@pytest.mark.parametrize("k", [1, 15, 5000])
def test_index_returns_exact_top_k_with_ties(k):
    rng = np.random.default_rng(k)
    nonzero_mask = rng.random((2000, 300)) < 1 / np.arange(2, 302)
    dense = nonzero_mask * rng.integers(1, 4, nonzero_mask.shape).astype(float)
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(vectors, 300)
    for query_id in range(0, 2000, 20):
        scores = dense @ dense[query_id]
        expected_ids = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores))
        ]
        actual_ids, dot_products = index.nearest(vectors[query_id], k)
        assert (actual_ids.tolist(), dot_products.tolist()) == (
            expected_ids.tolist(),
            scores[expected_ids].tolist(),
        )


def test_unlabelled_and_edge_case_rows_are_scored_with_evidence(spark):
    rows = corpus.make_edge_case_rows(
        [*map(text, range(700)), corpus.LONG_TEXT + " snarfle ZOD"]
    )
    labels = [(n, int(n % 7 == 0)) for n in range(450)]
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    model = toxicity.fit(
        docs_df,
        create_labels_df(
            spark, [*labels, *labels[:9], (500, None), (None, 1), (-1, 1)]
        ),
    )
    scored_df = toxicity.score(docs_df, model).select(
        "doc_id", "toxicity", "toxic_terms", "examples"
    )

    results = scored_df.collect()
    assert len(results) == len(rows)
    for doc_id, score, terms, examples in results:
        if doc_id is not None and doc_id <= 700 and doc_id % 7 == 0:
            assert 0.5 < score <= 1 and terms
            assert all(
                example.label == 1 and int(example.id) < 450 for example in examples
            )
        else:
            assert 0 <= score < 0.1


@pytest.mark.parametrize(
    "ids", [range(1000, 1400), [1000] * 400], ids=["copies", "repeated rows"]
)
def test_duplicated_toxic_text_does_not_dominate_training(spark, ids):
    rows = list(enumerate(map(text, range(700))))
    duplicates = [(n, f"{corpus.generate_text('copied', 400)} zod") for n in ids]
    labels = [(n, int(n % 7 == 0)) for n in range(450)] + [(n, 1) for n in ids]
    model = toxicity.fit(
        corpus.create_documents_df(spark, rows + duplicates).coalesce(2),
        create_labels_df(spark, labels),
    )
    scored_df = toxicity.score(corpus.create_documents_df(spark, rows[450:]), model)
    assert rows_of(scored_df.filter("toxicity >= 0.5"), "doc_id") == [
        (n,) for n in range(455, 700, 7)
    ]


def test_selects_toxic_term_that_only_cooccurs_with_more_frequent_terms(spark):
    toxic_rows = [
        ("grumbok snarfle zod" if n < 20 else "grumbok snarfle", 1) for n in range(50)
    ]
    labelled_df = create_df_from_tuples(
        spark, toxic_rows + [("be", 0)] * 200, text="string", label="int"
    ).coalesce(2)
    expected = ["grum*", "grumb*", "grumbok", "snar*", "snarf*", "snarfle", "zod"]
    assert sorted(toxicity.select_terms(labelled_df)) == expected


def test_does_not_select_benign_terms_from_toxic_near_duplicates(spark):
    original = f"{corpus.generate_text('edited', 200, 'cc')} zod"
    variants = [(n, corpus.edited(original, n)) for n in range(1000, 1100)]
    docs_df = corpus.create_documents_df(
        spark, [*enumerate(map(text, range(450))), *variants]
    ).coalesce(2)
    labels = [(n, int(n % 7 == 0)) for n in range(450)] + [(n, 1) for n, _ in variants]
    terms = toxicity.fit(docs_df, create_labels_df(spark, labels)).terms
    assert {"grumbok", "snarfle", "blurghy", "blurgha", "zod"} <= set(terms)
    assert all(term.isascii() for term in terms)


def test_deduplicates_examples_using_majority_label(spark):
    labels_by_text = {"zod a": [0, 1, 1], "zod b": [1, 0, 0], "zod c": [1, 0]}
    rows = list(
        enumerate(
            (doc_text, label)
            for doc_text, labels in labels_by_text.items()
            for label in labels
        )
    )
    docs_df = corpus.create_documents_df(
        spark, [(n, doc_text) for n, (doc_text, _) in rows]
    ).coalesce(2)
    model = toxicity.fit(
        docs_df,
        create_labels_df(spark, [(n, label) for n, (_, label) in rows]),
        terms=["zod"],
    )
    assert dict(zip(model.example_ids, model.example_labels)) == {
        "0": 1,
        "3": 0,
        "6": 0,
    }


def test_ambiguous_term_score_matches_empirical_toxicity_rate(spark):
    rows = [
        (n, f"{corpus.generate_text(n, 9)} {'zod' if n % 4 == 0 else ''}")
        for n in range(2000)
    ]
    docs_df = corpus.create_documents_df(spark, rows).coalesce(2)
    labels_df = create_labels_df(
        spark, [(n, int(n % 4 == 0 and n % 40 < 12)) for n, _ in rows]
    )
    model = toxicity.fit(docs_df, labels_df, terms=["zod"], examples_per_label=900)
    scores = rows_of(toxicity.score(docs_df, model).select("toxicity").distinct())
    assert [score for (score,) in scores] == pytest.approx([0, 0.3], abs=0.05)


def test_does_not_select_common_term_with_significant_but_small_effect(spark):
    toxic_rows = [("zod to" if n % 10 < 7 else "zod", 1) for n in range(1000)]
    clean_rows = [("to" if n % 10 < 5 else "be", 0) for n in range(4000)]
    labelled_df = create_df_from_tuples(
        spark, toxic_rows + clean_rows, text="string", label="int"
    ).coalesce(2)
    assert toxicity.select_terms(labelled_df) == ["zod"]


def test_scores_are_zero_without_labels(spark):
    model = toxicity.fit(
        empty_df := corpus.create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert toxicity.score(empty_df, model).isEmpty()
    assert (
        toxicity.score(corpus.create_documents_df(spark, [(1, "zod")]), model)
        .first()
        .toxicity
        == 0
    )
