"""Tests that file-based streaming jobs match batch results after injected failures and restarts."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spendwatch.operators.star import StarSchema
from spendwatch.plans import streams_sql
from spendwatch.schema import (
    ACCESS_EVENTS,
    AMOUNT,
    AWARD_ACTIONS,
    FEEDBACK_EVENTS,
    FLAGS,
    RECORDS,
    VENDORS,
)
from spendwatch.sources.store import Transaction, Store
from spendwatch.streaming import awards, events, scoring
from spendwatch.streaming.landing import read_landing_stream, land_files
from tests.support import (
    make_award_action,
    assert_same_rows,
    rows_of,
    run_sql,
    settings,
    write_csv,
    write_table,
)


class MicroBatchFeed:
    """Write a table to a landing directory in three chunks, each read as one micro-batch."""

    def __init__(self, spark, source: str, table, folder: Path) -> None:
        self.spark = spark
        self.table = table
        self.folder = folder
        arrow_table = pq.read_table(f"{source}/{table.name}.parquet")
        if table is AWARD_ACTIONS:
            source_files = sorted(arrow_table["source_file"].unique().to_pylist())
            file_groups = (source_files[:1], source_files[1:3], source_files[3:])
            self.pieces = [
                arrow_table.filter(pc.field("source_file").isin(group))
                for group in file_groups
            ]
        else:
            self.pieces = [
                arrow_table.take(list(range(offset, len(arrow_table), 3)))
                for offset in range(3)
            ]
        (folder / "landing").mkdir()

    def deliver(self, *chunk_indices: int) -> None:
        for chunk_index in chunk_indices:
            file_index = len(list((self.folder / "landing").iterdir()))
            path = self.folder / "landing" / f"{file_index}.parquet"
            pq.write_table(self.pieces[chunk_index], path)
            os.utime(path, (1_700_000_000 + file_index,) * 2)

    def stream(self):
        return read_landing_stream(
            self.spark, self.folder / "landing", self.table, files_per_batch=1
        )

    def output(self) -> Store:
        return Store(self.spark, self.folder / "output")


def run_with_restarts(feed: MicroBatchFeed, job, monkeypatch) -> Store:
    """Fail the job once after a batch commit and once before, then rerun with a duplicate chunk."""
    original_publish = Transaction._publish

    def in_micro_batch():
        return feed.spark.sparkContext.getLocalProperty("sql.streaming.queryId")

    def fail_after_commit(txn):
        manifest = original_publish(txn)
        if in_micro_batch():
            raise ConnectionError("stopped")
        return manifest

    def fail_before_commit(txn):
        if in_micro_batch():
            raise ConnectionError("stopped")
        return original_publish(txn)

    feed.deliver(0, 1)
    for failing_publish in (fail_after_commit, fail_before_commit):
        monkeypatch.setattr(Transaction, "_publish", failing_publish)
        with pytest.raises(StreamingQueryException, match="stopped"):
            job(feed.stream(), feed.output())
    monkeypatch.undo()
    feed.deliver(2, 0)
    job(feed.stream(), feed.output())
    return feed.output()


def test_category_statistics_match_batch_after_restarts(
    spark, awkward, tmp_path, monkeypatch
):
    feed = MicroBatchFeed(spark, awkward, AWARD_ACTIONS, tmp_path)
    store = run_with_restarts(feed, awards.track_categories, monkeypatch)
    expected = run_sql(awkward, streams_sql.STREAM_CATEGORY_STATS)
    assert_same_rows(awards.category_statistics(store).toArrow(), expected)


def test_landed_files_are_processed_in_order_regardless_of_size(spark, tmp_path):
    keys = [*(f"K{n}" for n in range(40_000)), "A"]
    write_csv(
        tmp_path / "in" / "1.csv",
        [make_award_action(0, key, naics_code="111111") for key in keys],
    )
    write_csv(
        tmp_path / "in" / "2.csv", [make_award_action(0, "A", naics_code="222222")]
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "40001"}):
        land_files(spark, [tmp_path / "in"], tmp_path / "landing")
    stream_df = read_landing_stream(
        spark, tmp_path / "landing", AWARD_ACTIONS, files_per_batch=1
    )
    awards.track_categories(stream_df, store := Store(spark, tmp_path / "store"))
    assert store.notes["streams"]["categories"][1] > 0
    stats_df = awards.category_statistics(store)
    assert rows_of(stats_df, "naics_code", "awards") == [("111111", len(keys))]


def test_actionability_matches_batch_after_restarts(
    spark, awkward, tmp_path, monkeypatch
):
    def run_job(stream_df, output_store):
        events.track_actionability(
            stream_df, Store.open(spark, awkward).read(FLAGS), output_store
        )

    store = run_with_restarts(
        MicroBatchFeed(spark, awkward, FEEDBACK_EVENTS, tmp_path), run_job, monkeypatch
    )
    rates_df = store.read(events.LIVE_ACTIONABILITY).drop("review_progress")
    assert_same_rows(
        rates_df.toArrow(), run_sql(awkward, streams_sql.STREAM_ACTIONABILITY)
    )


def test_hourly_denials_match_batch_after_restarts(
    spark, awkward, tmp_path, monkeypatch
):
    feed = MicroBatchFeed(spark, awkward, ACCESS_EVENTS, tmp_path)
    denials_df = run_with_restarts(feed, events.track_denials, monkeypatch).read(
        events.HOURLY_DENIALS
    )
    assert_same_rows(
        denials_df.toArrow(), run_sql(awkward, streams_sql.STREAM_DENIED_ACCESS)
    )


def test_price_alerts_reuse_baseline_and_are_idempotent_on_replay(
    spark, awkward, empty, tmp_path
):
    feed = MicroBatchFeed(spark, awkward, AWARD_ACTIONS, tmp_path)
    feed.deliver(0, 1)
    scoring.raise_price_alerts(
        feed.stream(), StarSchema.read(Store(spark, awkward)), feed.output()
    )
    # Delete the last batch's commit log files so Spark treats it as incomplete and replays it.
    for commit_file in (tmp_path / "output/_streams/price_alerts/commits").glob("*1*"):
        commit_file.unlink()
    feed.deliver(2)
    scoring.raise_price_alerts(
        feed.stream(), StarSchema.read(Store(spark, empty)), feed.output()
    )
    alerts_df = feed.output().read(scoring.PRICE_ALERTS)
    assert_same_rows(
        alerts_df.toArrow(), run_sql(awkward, streams_sql.STREAM_PRICE_ALERTS)
    )


def test_scoring_reuses_model_and_scores_each_action_exactly_once(
    spark, awkward, empty, tmp_path, monkeypatch
):
    star_schema = StarSchema.read(Store(spark, awkward))
    reference_store = Store(spark, tmp_path / "at once")
    full_stream_df = read_landing_stream(
        spark, f"{awkward}/{AWARD_ACTIONS.name}.parquet", AWARD_ACTIONS
    )
    scoring.score_action_stream(full_stream_df, star_schema, reference_store)

    def restart_without_training_data(stream_df, output_store):
        scoring.score_action_stream(
            stream_df, StarSchema.read(Store(spark, empty)), output_store
        )

    feed = MicroBatchFeed(spark, awkward, AWARD_ACTIONS, tmp_path)
    scoring.score_action_stream(feed.stream(), star_schema, feed.output())
    store = run_with_restarts(feed, restart_without_training_data, monkeypatch)
    scores_table = scoring.ACTION_SCORES
    assert rows_of(store.read(scores_table)) == rows_of(
        reference_store.read(scores_table)
    )


def test_csv_files_are_landed_once_and_streamed_in_order(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    store = Store(spark, tmp_path / "store")
    write_table(
        landing_dir / "_left by a stop",
        AWARD_ACTIONS,
        [make_award_action(1, "X", source_file="2.csv")],
    )
    for file_name in ("1.csv", "2.csv", "2.csv"):
        write_csv(
            tmp_path / "in" / file_name,
            [make_award_action(0, "A", "5"), make_award_action(0, "B", "7")],
        )
        land_files(spark, [tmp_path / "in"], landing_dir)
    awards.load_stream(read_landing_stream(spark, landing_dir, AWARD_ACTIONS), store)
    assert rows_of(store.read(RECORDS), "row_seq", "source_file", AMOUNT) == [
        (1, "1.csv", 5),
        (2, "1.csv", 7),
        (3, "2.csv", 5),
        (4, "2.csv", 7),
    ]
    assert len(list(landing_dir.glob("[!_]*"))) == 2
