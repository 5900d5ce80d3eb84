"""Test MinHash estimates and near-duplicate classes against exact pairwise Jaccard similarity."""

from __future__ import annotations

from itertools import combinations

import pytest

from spendwatch.llm import frames, minhash
from spendwatch.operators import components
from tests.llm import corpus
from tests.support import rows_of, create_df_from_tuples


def shingle_set(text: str | None) -> set[tuple]:
    words = corpus.split_words((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / (len(left) + len(right) - len(left & right))


def test_signatures_estimate_jaccard_similarity(spark):
    text = corpus.generate_text(0, 500)
    pairs = [(text, corpus.edited(text, n, n)) for n in range(0, 200, 10)]
    pairs += [(None, " "), (None, "a"), ("A  b", "a b"), ("a b", "b a")]
    docs_df = create_df_from_tuples(
        spark, pairs, text="string", other="string"
    ).coalesce(1)
    for row in minhash.fingerprint(docs_df, ["text", "other"]).collect():
        exact_similarity = jaccard(shingle_set(row.text), shingle_set(row.other))
        assert row.other_similarity == pytest.approx(exact_similarity, abs=0.15)
        assert (row.text_signature == row.other_signature) == (exact_similarity == 1)


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_classes_match_brute_force_on_edge_case_rows(spark, monkeypatch, as_if_huge):
    if as_if_huge:
        monkeypatch.setattr(minhash, "BLOCK_TEXTS", 4)
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(components, "LAST_EDGES", 10)
    edit_chain = [corpus.generate_text("chain", 200)]
    boilerplate = corpus.generate_text("stock", 100)
    for step in range(25):
        edit_chain.append(corpus.edited(edit_chain[-1], step, 3 + step % 3))
    variants = [
        corpus.edited(corpus.generate_text("star", 200), n, n % 8) for n in range(30)
    ]
    boilerplate_texts = [
        f"{boilerplate} {corpus.generate_text(n, 10 + n)}" for n in range(25)
    ]
    rows = corpus.make_edge_case_rows([*edit_chain, *variants, *boilerplate_texts])
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingle_set(text) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if jaccard(a, b) >= 0.8
    ]

    classes_df = minhash.near_duplicate_classes(
        corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    )
    expected = corpus.sort_rows(zip(ids, corpus.compute_component_ids(ids, edges)))
    assert rows_of(classes_df, "doc_id", "class_id") == expected


def test_empty_input_returns_no_classes(spark):
    assert minhash.near_duplicate_classes(
        corpus.create_documents_df(spark, [])
    ).isEmpty()
