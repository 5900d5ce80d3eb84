"""Apply analyst verdicts to flags and compute the actionability rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, try_divide, when

from spendwatch import rules
from spendwatch.functions.arithmetic import rounded_percent
from spendwatch.operators.joins import lookup
from spendwatch.operators.ranking import first_per_group

# Maps each verdict column on a flag to its source column in the feedback event.
VERDICT_COLUMNS = {
    "analyst_feedback": "feedback",
    "feedback_timestamp": "submitted_at",
    "reviewed_by_role": "user_role",
    "feedback_event_id": "event_id",
}
_EVENT_IS_NEWER = "(submitted_at AS t, event_id AS n) > (feedback_timestamp AS t, feedback_event_id AS n)"
_SHOULD_APPLY_EVENT = (
    f"event_id IS NOT NULL AND (feedback_event_id IS NULL OR {_EVENT_IS_NEWER})"
)


def has_valid_verdict() -> Column:
    """Check whether the event's `feedback` exactly matches a known verdict. Never null."""
    return col("feedback").isin(*rules.VERDICTS).eqNullSafe(True)


def get_latest_verdicts(events: DataFrame) -> DataFrame:
    """Return the latest valid event for each flag, breaking ties by highest event id.

    The result has the columns of `events`, so it can be merged with further events later.
    """
    event = struct("submitted_at", "event_id", "feedback", "user_role")
    latest = (
        events.filter(has_valid_verdict())
        .groupBy("flag_id")
        .agg(F.max(event).alias("event"))
    )
    return latest.select("flag_id", "event.*")


def apply_verdicts(flags: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return all flags, updated with the output of `get_latest_verdicts`.

    `feedback_event_id` identifies the applied event. A verdict set by an event is overwritten only
    by a newer event, so the result does not depend on how events are batched across runs. Stored
    verdicts without an event id are overwritten by any event.
    """
    select_exprs = (
        (
            f"IF({_SHOULD_APPLY_EVENT}, {VERDICT_COLUMNS[c]}, {c}) AS {c}"
            if c in VERDICT_COLUMNS
            else c
        )
        for c in flags.columns
    )
    return flags.join(verdicts, "flag_id", "left").selectExpr(*select_exprs)


def get_changed_flags(flags: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the flags that `apply_verdicts` would update."""
    return (
        flags.join(verdicts, "flag_id")
        .filter(_SHOULD_APPLY_EVENT)
        .select(flags.columns)
    )


def has_feedback() -> Column:
    """Check whether an analyst has reviewed the flag or reset it to pending. Never null."""
    is_reviewed = col("analyst_feedback").isin(rules.ACTIONABLE, rules.NOT_ACTIONABLE)
    return is_reviewed.eqNullSafe(True) | col("feedback_event_id").isNotNull()


def merge_record_verdicts(flags: DataFrame, saved_verdicts: DataFrame) -> DataFrame:
    """Upsert the feedback on one version's `flags` into its `saved_verdicts`, keyed by record.

    If a record has several flags with feedback, use the latest feedback, then the highest flag id.
    """
    updates = flags.filter(has_feedback()).selectExpr(
        *saved_verdicts.columns, "true AS is_current"
    )
    combined = updates.union(saved_verdicts.withColumn("is_current", lit(False)))
    order_by = map(desc, ("is_current", "feedback_timestamp", "flag_id"))
    return first_per_group(combined, ["record_id"], *order_by).drop("is_current")


def restore_saved_verdicts(flags: DataFrame, saved_verdicts: DataFrame) -> DataFrame:
    """Return one version's flags, using the record's saved verdict where a flag has no feedback."""
    verdicts = saved_verdicts.select(
        "record_id", struct(*VERDICT_COLUMNS).alias("kept")
    )
    use_saved = col("kept").isNotNull() & ~has_feedback()
    updates = {
        c: when(use_saved, col("kept")[c]).otherwise(col(c)) for c in VERDICT_COLUMNS
    }
    joined = lookup(flags, verdicts, "record_id", row_id="flag_id", how="left")
    return joined.withColumns(updates).select(flags.columns)


def actionability(
    flags: DataFrame,
    *group_cols: str,
    target_pct: float = rules.ACTIONABILITY_TARGET_PCT,
) -> DataFrame:
    """Compute verdict counts, the actionability rate of reviewed flags, and review progress.

    Any verdict but `pending` counts as reviewed. The rate is null if no flags have been reviewed.
    """
    return compute_actionability_from_counts(
        flags.withColumn("flags", lit(1)), *group_cols, target_pct=target_pct
    )


def compute_actionability_from_counts(
    counts: DataFrame,
    *group_cols: str,
    target_pct: float = rules.ACTIONABILITY_TARGET_PCT,
) -> DataFrame:
    """Compute the `actionability` metrics from pre-aggregated rows with a `flags` count column."""

    def count_flags(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("flags"))), lit(0))

    verdict = col("analyst_feedback")
    total = count_flags(lit(True))
    reviewed = count_flags(verdict != rules.PENDING)
    rate = rounded_percent(count_flags(verdict == rules.ACTIONABLE), reviewed, 1)
    return counts.groupBy(*group_cols).agg(
        total.alias("total_flags"),
        *(count_flags(verdict == name).alias(name) for name in rules.VERDICTS),
        reviewed.alias("reviewed"),
        rate.alias("actionability_rate_pct"),
        try_divide(reviewed, total).alias("review_progress"),
        (rate >= target_pct).eqNullSafe(True).alias("target_met"),
    )
