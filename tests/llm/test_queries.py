"""Test the built-in queries and pipeline on the shared tables, and the pipeline on edge cases."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

import corpus_pipeline
from spendwatch.llm import queries
from spendwatch.sources import scratch
from tests.llm import corpus
from tests.llm.test_personal_data import (
    reference_entity_spans,
    reference_revealing_spans,
)
from tests.llm.test_quality import reference_quality_counts
from tests.llm.test_secret_scan import reference_secret_spans
from tests.llm.test_simhash import find_near_duplicate_pairs, reference_simhash
from tests.support import rows_of, create_df_from_tuples


@pytest.fixture(scope="module")
def texts(spark, given):
    return dict(rows_of(queries.read_documents(spark, given), "doc_id", "text"))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_simhash_groups(spark, given, texts):
    ids = list(texts)
    fingerprints = [reference_simhash(text) for text in texts.values()]
    component_ids = corpus.compute_component_ids(
        ids, find_near_duplicate_pairs(fingerprints, 4)
    )
    expected = list(
        zip(ids, (f"{value:016x}" for value in fingerprints), component_ids)
    )
    assert [
        row[:3] for row in rows_of(queries.simhash_groups(spark, given))
    ] == expected


def test_document_and_line_token_counts_match_reference(
    spark, given, texts, independent_encoder
):
    expected = [
        (n, len(independent_encoder.encode_ordinary(text))) for n, text in texts.items()
    ]
    assert (
        rows_of(queries.bpe_round_trip(spark, given), "doc_id", "n_tokens") == expected
    )
    lines_df = queries.tokens_per_line(spark, given)
    assert rows_of(lines_df.groupBy("doc_id").sum("n_tokens")) == expected


def test_personal_data_spans(spark, given, texts):
    rows = queries.personal_data_spans(spark, given).collect()
    assert len(rows) == len(texts) and any("generalised" in row.spans for row in rows)
    revealing_spans_by_doc = dict(
        zip(texts, reference_revealing_spans(list(texts.values())))
    )
    for row in rows:
        entity_spans = reference_entity_spans(texts[row.doc_id])
        assert (row.n_email, row.base_sha256) == (
            entity_spans.count("email"),
            sha256(entity_spans),
        )
        revealing_spans = revealing_spans_by_doc[row.doc_id]
        assert row.spans.startswith(entity_spans) and bool(row.spans) == bool(
            entity_spans or revealing_spans
        )
        assert (
            set(re.findall("(?:generalised|removed):([0-9:]+)", row.spans))
            == revealing_spans
        )


def test_detects_revealing_name_in_document_without_ip_address(spark, tmp_path):
    # The name and IP address are fake test data.
    input_texts = [f"Qwertz at 10.0.0.1 said {n}" for n in range(9)] + [
        "so said Qwertz"
    ]
    input_texts += [f"at {n} it said so" for n in range(90)]
    corpus.create_documents_df(spark, enumerate(input_texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = rows_of(
        queries.personal_data_spans(spark, str(tmp_path)), "doc_id", "spans"
    )
    assert actual == list(
        enumerate(["ip:10:18,removed:0:6"] * 9 + ["removed:8:14"] + [""] * 90)
    )


def test_secret_spans(spark, given, texts):
    rows = queries.secret_spans(spark, given).collect()
    assert len(rows) == len(texts) and any("random" in row.spans for row in rows)
    for row in rows:
        expected = ",".join(
            "{}:{}:{}".format(*span)
            for span in reference_secret_spans(texts[row.doc_id])
        )
        assert (row.n_hex, row.base_sha256) == (expected.count("hex"), sha256(expected))
        assert bool(row.spans) == bool(expected)


def test_quality_verdicts(spark, given, texts):
    verdicts_df = queries.quality_verdicts(spark, given)
    expected = [
        (doc_id, *reference_quality_counts(text)) for doc_id, text in texts.items()
    ]
    assert [row[:6] for row in rows_of(verdicts_df)] == expected
    rejected_df = verdicts_df.filter("NOT (kept OR base_failed)")
    label_counts = Counter(
        rows_of(
            rejected_df.join(queries.read_labels(spark, given), "doc_id"), "quality"
        )
    )
    assert label_counts[0,] >= 10 and label_counts[1,] <= 2


def test_language_predictions_on_held_out_set(spark, given):
    predictions_df = queries.language_predictions(spark, given).filter("held_out")
    joined_df = predictions_df.join(queries.read_documents(spark, given), "doc_id")
    assert joined_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97


def test_toxicity_predictions_on_held_out_set(spark, given):
    predictions_df = queries.toxicity_scores(spark, given).filter("held_out")
    joined_df = predictions_df.join(queries.read_labels(spark, given), "doc_id")
    confusion_matrix = Counter(rows_of(joined_df, "toxic", "predicted"))
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0] and confusion_matrix[0, 1] <= 1
    )


def test_each_pipeline_stage_produces_expected_output(spark, given, texts):
    stage_dfs = [queries.read_documents(spark, given)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(scratch.stage(stage(spark, stage_dfs[-1], given)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    filtered, deduplicated, redacted, mixed = (
        rows_of(df, "doc_id", "text") for df in stage_dfs[1:-1]
    )

    accepted_df = queries.quality_verdicts(spark, given).filter("kept")
    assert filtered == [(n, texts[n]) for (n,) in rows_of(accepted_df, "doc_id")]
    ids = [n for n, _ in filtered]
    fingerprints = [reference_simhash(text) for _, text in filtered]
    component_ids = set(
        corpus.compute_component_ids(ids, find_near_duplicate_pairs(fingerprints, 4))
    )
    assert deduplicated == [(n, texts[n]) for n in sorted(component_ids)]
    for (doc_id, original_text), redacted_row in zip(
        deduplicated, redacted, strict=True
    ):
        assert (redacted_row != (doc_id, original_text)) == bool(
            reference_secret_spans(original_text)
        )
        assert not reference_secret_spans(redacted_row[1])
    assert set(mixed) <= set(redacted) and set(Counter(mixed).values()) == {1, 2}
    assert rows_of(stage_dfs[-1], "doc_id", "decoded_sha256") == [
        (n, sha256(t)) for n, t in mixed
    ]


@pytest.mark.parametrize(
    "rows", [[], corpus.make_edge_case_rows()], ids=["empty", "odd"]
)
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, rows):
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    create_df_from_tuples(spark, [], doc_id="bigint", quality="int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    expected = {
        (n, sha256(text)) for n, text in rows if re.fullmatch("[a-z ]{99,}", text or "")
    }
    assert set(rows_of(encoded_df, "doc_id", "decoded_sha256")) == expected
