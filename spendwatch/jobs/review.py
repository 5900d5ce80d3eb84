"""Ingest feedback and access events from the review application into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendwatch import rules
from spendwatch.jobs import versions
from spendwatch.jobs.ids import LOG_ID_SEQUENCE, reserve_id_offset
from spendwatch.operators import audit, feedback
from spendwatch.operators.flags import filter_by_version
from spendwatch.operators.frames import union_all
from spendwatch.schema import AUDIT_LOG, FEEDBACK_EVENTS, FLAGS, Table
from spendwatch.sources.store import Transaction, Store

REFUSED_FEEDBACK = Table("refused_feedback", FEEDBACK_EVENTS.columns)


def apply_feedback(store: Store, events: DataFrame) -> None:
    """Update each flag with its latest valid verdict in `events`, and audit every valid event.

    Events with an invalid verdict are quarantined in `REFUSED_FEEDBACK`. Flags and audit rows are
    committed atomically, and replaying the same events is a no-op. Only model version partitions
    that contain a changed flag are rewritten.
    """
    verdicts = feedback.get_latest_verdicts(events)
    if not (partitions := versions.list_unversioned_partitions(store)):
        changed_df = feedback.get_changed_flags(store.read(FLAGS), verdicts).select(
            versions.version_partition_column()
        )
        partitions = [
            name for (name,) in changed_df.distinct().take(len(store.parts(FLAGS)))
        ]
    invalid_df = events.filter(~feedback.has_valid_verdict()).distinct()
    invalid_df = invalid_df.join(store.read(REFUSED_FEEDBACK), "event_id", "left_anti")
    with store.change() as change:
        change.append(REFUSED_FEEDBACK, invalid_df)
        change.compact(REFUSED_FEEDBACK)
        _append_audit_entries(change, audit.feedback_entries(events))
        if partitions:
            updated_df = feedback.apply_verdicts(
                store.read(FLAGS, partitions), verdicts
            )
            change.regroup(
                FLAGS, partitions, updated_df, versions.version_partition_column()
            )


def reapply_verdicts(store: Store, version: str = rules.CURRENT_VERSION) -> DataFrame:
    """Restore the last saved verdict for each record that a detection run has flagged again.

    Verdicts submitted since that run are preserved and no audit rows are written, so this is
    idempotent. Returns a row per flag and per saved verdict, with a `status` of `restored`, `new`,
    or `dormant` (a verdict retained until a later run flags its record).
    """
    saved_verdicts = filter_by_version(store.read(versions.SAVED_VERDICTS), version)
    with store.change() as change:
        if unversioned_partitions := versions.list_unversioned_partitions(change):
            change.regroup(
                FLAGS,
                unversioned_partitions,
                store.read(FLAGS),
                versions.version_partition_column(),
            )
        restored_df = feedback.restore_saved_verdicts(
            filter_by_version(store.read(FLAGS), version), saved_verdicts
        )
        change.append(FLAGS, restored_df, versions.version_partition_name(version))

    current_flags = filter_by_version(store.read(FLAGS), version).selectExpr(
        "record_id", "struct(*) AS new"
    )
    feedback_columns = ("analyst_feedback", "feedback_timestamp", "reviewed_by_role")
    return current_flags.join(saved_verdicts, "record_id", "full").selectExpr(
        "record_id",
        "CASE WHEN new IS NULL THEN 'dormant' WHEN flag_id IS NULL THEN 'new' ELSE 'restored' END"
        " AS status",
        "new.flag_type AS flag_type",
        "flag_id AS old_flag_id",
        *(
            f"IF(new IS NULL, {name}, new.{name}) AS {name}"
            for name in feedback_columns
        ),
    )


def append_audit(
    store: Store, feedback_events: DataFrame, access_events: DataFrame
) -> None:
    """Append auditable events to the audit log, skipping those already logged."""
    entries = [
        audit.feedback_entries(feedback_events),
        audit.access_entries(access_events),
    ]
    with store.change() as change:
        _append_audit_entries(change, union_all(entries))


def _append_audit_entries(change: Transaction, entries: DataFrame) -> None:
    new_entries = audit.unlogged(entries, change.read(AUDIT_LOG))
    id_offset = reserve_id_offset(change, LOG_ID_SEQUENCE, new_entries, "position")
    entries_with_ids = new_entries.withColumn("log_id", col("position") + id_offset)
    # Leave missing timestamps null: defaulting to this run's time would misstate the event time.
    change.append(AUDIT_LOG, AUDIT_LOG.conform(entries_with_ids, fill_defaults=False))
    change.compact(AUDIT_LOG)
