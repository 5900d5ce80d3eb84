"""Queries that run a streaming job on a feed and return its final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendwatch.operators.star import StarSchema
from spendwatch.plans.inputs import read_star, read_table, create_scratch_store
from spendwatch.schema import (
    ACCESS_EVENTS,
    AMOUNT,
    AWARD_ACTIONS,
    CATEGORY,
    FEEDBACK_EVENTS,
    FLAGS,
    ZSCORE,
    Table,
)
from spendwatch.streaming import awards, events, scoring
from spendwatch.streaming.landing import read_landing_stream


def stream_load_awards(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally load a stream of award files into a store and return its records."""
    store = create_scratch_store(spark)
    awards.load_stream(_read_feed_stream(spark, folder, AWARD_ACTIONS), store)
    details = StarSchema.read(store).details(
        "award_id", "recipient_name", CATEGORY, "vendor_frequency"
    )
    return details.selectExpr(
        "source_file",
        "award_id",
        "row_seq",
        "recipient_name",
        CATEGORY,
        f"{AMOUNT} AS amount",
        "vendor_frequency",
        f"{ZSCORE} AS zscore",
    )


def stream_category_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running amount statistics per category over deduplicated awards."""
    store = create_scratch_store(spark)
    awards.track_categories(_read_feed_stream(spark, folder, AWARD_ACTIONS), store)
    return awards.category_statistics(store)


def stream_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return incoming actions whose amount is an outlier against the stored category statistics."""
    output_store = create_scratch_store(spark)
    star = read_star(spark, folder)
    scoring.raise_price_alerts(
        _read_feed_stream(spark, folder, AWARD_ACTIONS), star, output_store
    )
    return output_store.read(scoring.PRICE_ALERTS)


def stream_forest_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score each valid incoming action with an isolation forest trained on the store."""
    output_store = create_scratch_store(spark)
    star = read_star(spark, folder)
    scoring.score_action_stream(
        _read_feed_stream(spark, folder, AWARD_ACTIONS), star, output_store
    )
    return output_store.read(scoring.ACTION_SCORES)


def stream_actionability(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actionability rate per model version after processing the feedback stream."""
    output_store = create_scratch_store(spark)
    flags = read_table(spark, folder, FLAGS)
    events.track_actionability(
        _read_feed_stream(spark, folder, FEEDBACK_EVENTS), flags, output_store
    )
    return output_store.read(events.LIVE_ACTIONABILITY).drop("review_progress")


def stream_denied_access(spark: SparkSession, folder: str) -> DataFrame:
    """Count failed logins and denied admin requests per hour, including all late events."""
    output_store = create_scratch_store(spark)
    events.track_denials(_read_feed_stream(spark, folder, ACCESS_EVENTS), output_store)
    return output_store.read(events.HOURLY_DENIALS)


def _read_feed_stream(spark: SparkSession, folder: str, feed: Table) -> DataFrame:
    return read_landing_stream(spark, f"{folder}/{feed.name}.parquet", feed)
