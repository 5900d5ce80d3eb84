"""Streaming jobs for events from the review application.

Events are delivered at least once, can arrive days late, and must never be dropped. These jobs
therefore use no watermark; each micro-batch is aggregated and then merged into a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from spendwatch.functions.predicates import is_real
from spendwatch.operators import feedback
from spendwatch.operators.audit import FAILED_LOGIN, REFUSED_PAGE
from spendwatch.operators.joins import prefilter_by_batch_keys
from spendwatch.schema import FEEDBACK_EVENTS, Table
from spendwatch.sources import scratch
from spendwatch.sources.store import Transaction, Store
from spendwatch.streaming.batches import run_available_now_to_store, filter_new_rows

# State tables: every event that was its flag's latest on arrival, and the flag count per verdict.
LATEST_VERDICT_EVENTS = Table("deciding_events", FEEDBACK_EVENTS.columns)
VERDICT_COUNTS = Table("verdict_counts")
LIVE_ACTIONABILITY = Table("live_actionability")

COUNTED_DENIALS = Table("counted_denials", {"event_id": "bigint"})
HOURLY_DENIALS = Table(
    "hourly_denials",
    {
        "hour_start": "timestamp_ntz",
        "failed_logins": "bigint",
        "refused_pages": "bigint",
    },
)


def track_actionability(events: DataFrame, flags: DataFrame, output: Store) -> None:
    """Maintain the actionability rate of non-synthetic flags per model version as verdicts arrive.

    Each micro-batch applies count deltas only for the flags it references. Counts are fully
    recomputed at the start of each run, since the flags may have changed since the previous one.
    """
    real_flags = flags.filter(is_real())
    group_cols = ["model_version", "analyst_feedback"]

    def build_count_deltas(
        flags_df: DataFrame, verdicts: DataFrame, sign: int
    ) -> DataFrame:
        return feedback.apply_verdicts(flags_df, verdicts).select(
            *group_cols, lit(sign).alias("flags")
        )

    def write_counts_and_rates(txn: Transaction, partial_counts: DataFrame) -> None:
        counts = scratch.checkpoint(
            partial_counts.groupBy(*group_cols).agg(F.sum("flags").alias("flags"))
        )
        rates = feedback.compute_actionability_from_counts(counts, "model_version")
        txn.replace(VERDICT_COUNTS, counts)
        txn.replace(LIVE_ACTIONABILITY, rates)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        flag_ids = scratch.checkpoint(batch_df.select("flag_id").distinct())
        affected_flags, history = (
            scratch.checkpoint(
                prefilter_by_batch_keys(df, "flag_id", flag_ids, "flag_id").join(
                    flag_ids, "flag_id"
                )
            )
            for df in (real_flags, txn.read(LATEST_VERDICT_EVENTS))
        )
        old_verdicts = feedback.get_latest_verdicts(history)
        new_verdicts = feedback.get_latest_verdicts(history.unionByName(batch_df))
        deltas = build_count_deltas(affected_flags, old_verdicts, -1).union(
            build_count_deltas(affected_flags, new_verdicts, 1)
        )
        write_counts_and_rates(txn, txn.read(VERDICT_COUNTS).union(deltas))
        txn.append(LATEST_VERDICT_EVENTS, new_verdicts.subtract(old_verdicts))
        txn.compact(LATEST_VERDICT_EVENTS)

    with output.change() as txn:
        current_verdicts = feedback.get_latest_verdicts(
            output.read(LATEST_VERDICT_EVENTS)
        )
        write_counts_and_rates(txn, build_count_deltas(real_flags, current_verdicts, 1))
    run_available_now_to_store(events, output, "actionability", process_batch)


def track_denials(events: DataFrame, output: Store) -> None:
    """Maintain hourly counts of failed logins and denied admin page requests."""
    denials = events.filter(
        f"occurred_at IS NOT NULL AND ({FAILED_LOGIN} OR {REFUSED_PAGE})"
    )
    denials = denials.selectExpr(
        "event_id",
        # Avoid `date_trunc`, which converts through the session time zone and is affected by DST.
        "timestampadd(HOUR, hour(occurred_at), date(occurred_at)::timestamp_ntz) AS hour_start",
        f"bigint({FAILED_LOGIN}) AS failed_logins",
        f"bigint({REFUSED_PAGE}) AS refused_pages",
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_denials = scratch.checkpoint(
            filter_new_rows(batch_df.distinct(), txn, COUNTED_DENIALS, "event_id")
        )
        partial_counts = txn.read(HOURLY_DENIALS).unionByName(
            new_denials.drop("event_id")
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in ("failed_logins", "refused_pages")
        )
        txn.append(COUNTED_DENIALS, new_denials.select("event_id"))
        txn.compact(COUNTED_DENIALS)
        txn.replace(
            HOURLY_DENIALS, partial_counts.groupBy("hour_start").agg(*sum_exprs)
        )

    run_available_now_to_store(denials, output, "denials", process_batch)
