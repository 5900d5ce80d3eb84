"""Corpus pipeline from raw documents to training tokens: filter, deduplicate, redact, mix, encode.

Each stage takes a SparkSession, the previous stage's output, and the table directory. All stages
except the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from spendwatch.llm import bpe, mixing, quality, queries, secret_scan, simhash
from spendwatch.llm.frames import pack_row, unpack_row
from spendwatch.llm.words import word_count
from spendwatch.sources import scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Thresholds are calibrated per language on the labels in `sf_dir`. Metrics are recomputed when
    applying them, which is cheaper than shuffling the text to join it to the rule results.
    """
    metrics_df = quality.compute_quality_metrics(docs, keep=["doc_id", "lang"])
    thresholds = quality.calibrate_thresholds(
        metrics_df, queries.read_labels(spark, sf_dir)
    )
    packed_df = docs.select(pack_row(docs.columns), "text", "lang")
    evaluated_df = quality.apply_quality_rules(
        quality.compute_quality_metrics(packed_df, keep=["row", "lang"]), thresholds
    )
    return unpack_row(evaluated_df.filter("kept"), {})


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, the one with the lowest ID, even with duplicate rows."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`. No rows are dropped."""
    redacted_df = secret_scan.redact_secrets(docs)
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the curriculum and return them in training order.

    Repeated documents keep their ID. Documents with no words are never sampled.
    """
    packed_df = docs.select(pack_row(docs.columns), "doc_id", "source")
    mixed_df = mixing.mix(
        packed_df, queries.rotating_curriculum(docs), word_count(col("row.text"))
    )
    return unpack_row(mixed_df, {})


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs, token count and round-trip checksums.

    `sequence` is the row's position in the training order. Null text produces no tokens.
    """
    ordered_df = mixing.with_stored_order(docs)
    return bpe.round_trip(
        ordered_df, queries.multilingual_vocabulary(), keep=["doc_id", "sequence"]
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run STAGES on the documents in `sf_dir`, staging Parquet in the shared scratch directory."""
    docs = queries.read_documents(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as intermediate_results:
        for stage in upstream_stages:
            docs = intermediate_results.enter_context(
                scratch.staged(stage(spark, docs, sf_dir))
            )
        return scratch.stage(final_stage(spark, docs, sf_dir))
