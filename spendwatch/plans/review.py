"""Queries for flag review: queues, summaries, feedback and the audit trail."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from spendwatch import rules
from spendwatch.functions.formatting import STRONG_SCORE
from spendwatch.jobs import detect, publish, reports
from spendwatch.jobs import review as review_jobs
from spendwatch.operators import audit, feedback, review, summaries
from spendwatch.operators.flags import filter_by_version
from spendwatch.operators.frames import concat_columns, union_all
from spendwatch.plans.inputs import (
    read_star_and_flags,
    read_table,
    create_scratch_branch,
    create_scratch_store,
)
from spendwatch.schema import ACCESS_EVENTS, AUDIT_LOG, FEEDBACK_EVENTS, FLAGS
from spendwatch.sources import scratch
from spendwatch.sources.store import Store

PAGED_PERIOD = (datetime.date(2023, 1, 1), datetime.date(2023, 9, 30))


def flagged_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Join flags to records, vendors and contracts for the review view, most anomalous first."""
    return review.flagged_contracts(*read_star_and_flags(spark, folder))


def review_queue(
    spark: SparkSession,
    folder: str,
    agency: str | None = None,
    flag_type: str | None = None,
) -> DataFrame:
    """Return the latest 100 flags with review details, optionally filtered by agency or type."""
    return review.review_queue(*read_star_and_flags(spark, folder), agency, flag_type)


def review_queues_by_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Precompute the 100-flag review queue for each combination of agency and flag type."""
    return review.build_queues_by_filter(*read_star_and_flags(spark, folder))


def review_queue_pages(
    spark: SparkSession,
    folder: str,
    max_score: float = STRONG_SCORE,
    started: tuple[datetime.date, datetime.date] | None = PAGED_PERIOD,
) -> DataFrame:
    """Paginate current-version flags, 20 per page, filtered by score and contract start date.

    Defaults to strong flags on contracts that started within `PAGED_PERIOD`.
    """
    star, flags = read_star_and_flags(spark, folder)
    return review.paginate_queue(
        star, filter_by_version(flags, rules.CURRENT_VERSION), max_score, started
    )


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct agencies, flag types and verdicts for the review filters."""
    star, flags = read_star_and_flags(spark, folder)
    return review.get_filter_options(star.contracts, flags)


def flag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export a formatted report of all flags, with the notice on how to interpret them."""
    return reports.export_flags(
        Store.open(spark, folder), scratch.new_scratch_path(spark, "export")
    )


def review_cards(
    spark: SparkSession,
    folder: str,
    agency: str | None = None,
    flag_type: str | None = None,
) -> DataFrame:
    """Export a review card per flag with both numeric scores, two risk factors and review state."""
    output_path = scratch.new_scratch_path(spark, "export")
    return reports.export_cards(
        Store.open(spark, folder), output_path, agency, flag_type
    )


def agency_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize records, current flags, flag rate, mean amount and total spend by agency."""
    return summaries.agency_summary(*read_star_and_flags(spark, folder))


def top_flagged_agencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 agencies by current flag count, with their spend in billions."""
    return summaries.get_top_agencies(agency_summary(spark, folder)).selectExpr(
        "position",
        "awarding_agency",
        "total_flags",
        "total_contracts",
        "double(total_obligated) / 1e9 AS spend_billions",
    )


def agency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 agencies by flag count, formatted for display."""
    return summaries.build_agency_report(agency_summary(spark, folder))


def anomaly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute flagged record counts, flagged spend and flag rate by month."""
    return summaries.compute_monthly_trends(*read_star_and_flags(spark, folder))


def flags_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Compute flag counts and mean scores by anomaly type, overall and for the current version."""
    return summaries.flags_by_type(read_table(spark, folder, FLAGS))


def actionability_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """Compute review progress and actionability against the 85% target per model version."""
    return feedback.actionability(read_table(spark, folder, FLAGS), "model_version")


def dashboard_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the dashboard tables and return the summary metrics."""
    return reports.refresh_dashboard(
        Store.open(spark, folder), create_scratch_store(spark)
    )


def apply_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest feedback verdict into each flag and return the resulting flags."""
    store = create_scratch_branch(spark, folder)
    events = store.read(FEEDBACK_EVENTS)
    review_jobs.apply_feedback(store, events)
    flags = store.read(FLAGS).join(
        feedback.get_latest_verdicts(events), "flag_id", "left"
    )
    return flags.selectExpr(
        "flag_id",
        "record_id",
        "model_version",
        "analyst_feedback",
        "feedback_timestamp",
        "reviewed_by_role",
        "(feedback_event_id = event_id AND feedback_timestamp <=> submitted_at) IS TRUE AS updated",
    )


def reapply_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply feedback, replace the current flags, and restore each record's latest verdict."""
    store = create_scratch_branch(spark, folder)
    review_jobs.apply_feedback(store, store.read(FEEDBACK_EVENTS))
    detect.reclassify(store)
    return review_jobs.reapply_verdicts(store)


def live_reporting_views(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the view metrics after each stage: publishing, feedback and reclassification."""
    store = create_scratch_branch(spark, folder)
    publish.publish(store)
    published_df = _snapshot_view_metrics(spark, "published")
    review_jobs.apply_feedback(store, store.read(FEEDBACK_EVENTS))
    reviewed_df = _snapshot_view_metrics(spark, "reviewed")
    detect.reclassify(store)
    return union_all(
        [published_df, reviewed_df, _snapshot_view_metrics(spark, "redetected")]
    )


def append_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Append feedback and access events to the audit log and return it with each row's origin."""
    store = create_scratch_branch(spark, folder)
    review_jobs.append_audit(
        store, store.read(FEEDBACK_EVENTS), store.read(ACCESS_EVENTS)
    )
    columns = (
        c for c in AUDIT_LOG.columns if c not in ("ip_address", "session_token_hash")
    )
    return store.read(AUDIT_LOG).selectExpr(
        "nvl(event_feed, 'log') AS origin",
        "nvl(event_id, log_id) AS source_id",
        *columns,
    )


def recent_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most recent audit events."""
    return audit.recent_entries(read_table(spark, folder, AUDIT_LOG))


def contamination_history(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the contamination settings and their validity periods from the audit log."""
    return audit.build_contamination_history(read_table(spark, folder, AUDIT_LOG))


def _snapshot_view_metrics(spark: SparkSession, stage: str) -> DataFrame:
    pending_count = count_if(col("analyst_feedback") == rules.PENDING)
    top_agency = (
        "min((-total_flags, isnull(awarding_agency), awarding_agency)).awarding_agency"
    )
    metrics_df = concat_columns(
        spark.table("v_flagged_contracts").agg(
            count("*").alias("detail_rows"), pending_count.alias("detail_pending")
        ),
        spark.table("v_actionability_rate").selectExpr(
            "total_flags AS real_flags",
            *(f"{verdict}_count AS {verdict}" for verdict in rules.VERDICTS),
            "actionability_rate_pct",
        ),
        spark.table("v_agency_summary").selectExpr(
            "nvl(sum(total_flags), 0) AS agency_flags",
            f"{top_agency} AS top_agency",
            "nvl(max(total_flags), 0) AS top_agency_flags",
        ),
    )
    return scratch.checkpoint(metrics_df.select(lit(stage).alias("stage"), "*"))
