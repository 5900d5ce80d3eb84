"""Predefined corpus queries. Each takes a SparkSession and a directory with `documents` and `labels`."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    posexplode_outer,
    sha2,
)

from spendwatch.llm import (
    bpe,
    language,
    minhash,
    mixing,
    personal_data,
    quality,
    secret_scan,
    simhash,
    spans,
    token_counts,
    toxicity,
)
from spendwatch.llm.words import word_count
from spendwatch.operators.frames import ensure_min_partitions
from spendwatch.sources import scratch

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Source weights at the start and end of training, averaging 5, 2 and 1. High-weight sources are
# front-loaded, and low-weight sources ramp up later.
ROTATING_SCHEDULES = ((7.0, 3.0), (2.0, 2.0), (0.5, 1.5))
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_texts(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read `doc_id`, `text` and `extra_cols`, with enough partitions to use every core."""
    return ensure_min_partitions(
        read_documents(spark, data_dir).select("doc_id", "text", *extra_cols)
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `quality` and `toxic` labels, which cover a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual 50k vocabulary from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    vocabulary_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocabulary_dir:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return bpe.Vocabulary.read(os.path.join(vocabulary_dir, VOCABULARY_FILE))


def rotating_curriculum(docs_df: DataFrame) -> mixing.Curriculum:
    """Build a curriculum with round-robin source weights 5, 2 and 1, a 1.5x budget and a 2-epoch cap."""
    weights = mixing.assign_schedules_round_robin(docs_df, ROTATING_SCHEDULES)
    return mixing.Curriculum(weights, budget=MIX_BUDGET, max_epochs=MIX_MAX_EPOCHS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash, with the minimum id and size of its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_texts(spark, data_dir))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    encoded_df = bpe.round_trip(
        read_texts(spark, data_dir), multilingual_vocabulary(), keep=["doc_id"]
    )
    return encoded_df.drop("token_ids")


def tokens_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-line token counts with the document total. An empty document produces one row."""
    docs_df = read_texts(spark, data_dir)
    lines = token_counts.line_sections()
    counts_df = token_counts.attribute_tokens(
        docs_df, multilingual_vocabulary(), lines, keep=["doc_id"]
    )
    return counts_df.select(
        "*", posexplode_outer("sections").alias("line", "section")
    ).selectExpr(
        "doc_id",
        "n_tokens AS document_tokens",
        "line",
        "section.start AS line_start",
        "section.end AS line_end",
        "bigint(coalesce(section.tokens, 0)) AS n_tokens",
        "coalesce(section.crossing, 0) AS n_crossing",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of PII and of terms that could re-identify PII in any document."""
    redacted_df = personal_data.redact_personal_data(
        read_documents(spark, data_dir), everywhere=True, keep=["doc_id"]
    )
    return redacted_df.select(
        "doc_id", *_span_report("personal_data", personal_data.PATTERN_KINDS)
    )


def minhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, linking texts transitively at 80% shingle overlap."""
    return minhash.near_duplicate_classes(read_texts(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, detected by pattern or entropy."""
    scanned_df = secret_scan.scan_secrets(
        read_documents(spark, data_dir), keep=["doc_id"]
    )
    return scanned_df.select(
        "doc_id", *_span_report("secrets", secret_scan.PATTERN_KINDS)
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the rotating curriculum samples from each document, in training order."""
    docs_df = read_documents(spark, data_dir)
    doc_sizes_df = scratch.stage(
        docs_df.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan_df = mixing.plan_mix(
        doc_sizes_df, rotating_curriculum(doc_sizes_df), col("size")
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "array_min(positions) AS first_position",
        "array_max(positions) AS last_position",
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes its language's calibrated cutoffs."""
    docs_df = read_texts(spark, data_dir, "lang")
    metrics_df = scratch.stage(
        quality.compute_quality_metrics(docs_df, keep=["doc_id", "lang"])
    )
    results_df = quality.apply_quality_rules(
        metrics_df,
        quality.calibrate_thresholds(metrics_df, read_labels(spark, data_dir)),
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "rejected_by"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked `held_out` are excluded from training."""
    docs_df = read_texts(spark, data_dir, "lang").withColumn(
        "held_out", _evaluation_fold(4) == 2
    )
    model = language.fit(docs_df.filter("NOT held_out"))
    predictions_df = language.identify_language(
        docs_df, model, keep=["doc_id", "held_out"]
    )
    return predictions_df.withColumnsRenamed(
        {"language": "lang_pred", "probability": "score"}
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with evidence. Training excludes labels of the 20% `held_out`."""
    docs_df = read_texts(spark, data_dir).withColumn(
        "held_out", _evaluation_fold(5) == 0
    )
    model = toxicity.fit(
        docs_df, read_labels(spark, data_dir).filter(_evaluation_fold(5) != 0)
    )
    return toxicity.score(docs_df, model, keep=["doc_id", "held_out"]).selectExpr(
        "doc_id",
        "held_out",
        "toxicity AS score",
        "int(toxicity >= 0.5) AS predicted",
        "array_join(toxic_terms, ',') AS evidence_terms",
        "array_join(examples.id, ',') AS evidence_examples",
    )


def _evaluation_fold(num_folds: int) -> Column:
    """Assign a fold from the CRC32 of `doc_id`, so any tool can reproduce it. Null ids get fold 0."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % num_folds


def _span_report(spans_col: str, kinds: Sequence[str]) -> list[Column]:
    """Return a span count for each of `kinds`, a checksum of those spans, and a list of all spans."""
    all_spans = col(spans_col)
    matching_spans = F.filter(all_spans, lambda span: span["kind"].isin(*kinds))
    return [
        *(spans.count_kind(all_spans, kind).alias(f"n_{kind}") for kind in kinds),
        sha2(spans.format_spans(matching_spans), 256).alias("base_sha256"),
        spans.format_spans(all_spans).alias("spans"),
    ]
