"""Build audit log entries from events and query the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    expr,
    format_string,
    lit,
    regexp_extract,
    substring,
    when,
)

from spendwatch.functions.parsing import strip
from spendwatch.operators.feedback import has_valid_verdict
from spendwatch.operators.ranking import with_row_number, top_n

FAILED_LOGIN = "event_kind <=> 'login' AND password_ok IS FALSE"
REFUSED_PAGE = "event_kind <=> 'admin_page' AND user_role IS DISTINCT FROM 'admin'"

REASON_LENGTH = 100

# Log message format for contamination setting changes, and the regex that parses it.
_CHANGE_TEXT = "changed_contamination_from_%s_to_%s_reason:%s"
_CHANGE_PATTERN = r"(?s)\A" + _CHANGE_TEXT % (
    r"(0\.[0-9]{1,3})",
    r"(0\.[0-9]{1,3})",
    "(.*)",
)


def feedback_entries(events: DataFrame) -> DataFrame:
    """Build one audit entry for each distinct feedback event with a valid verdict."""
    entries = events.filter(has_valid_verdict()).selectExpr(
        "'feedback' AS event_feed",
        "event_id",
        "user_role",
        "'submitted_feedback_' || feedback AS action_attempted",
        "'success' AS action_result",
        "flag_id AS record_id_accessed",
        "submitted_at AS logged_at",
    )
    return entries.distinct()


def access_entries(events: DataFrame) -> DataFrame:
    """Build one audit entry per distinct failed login, denied page or accepted config change.

    A change is accepted if it comes from an admin and has an old value, a new value and a reason.
    """
    is_failed_login = expr(FAILED_LOGIN)
    is_page_denied = expr(REFUSED_PAGE)
    is_valid_change = expr(
        "event_kind = 'config_change' AND user_role = 'admin'"
        " AND old_value IS NOT NULL AND new_value IS NOT NULL"
    ) & (strip("reason") != "")
    reason = substring("reason", 1, REASON_LENGTH)
    entries = events.filter(is_failed_login | is_page_denied | is_valid_change).select(
        lit("access").alias("event_feed"),
        "event_id",
        when(is_failed_login, "unknown").otherwise(col("user_role")).alias("user_role"),
        when(is_failed_login, "login_attempt")
        .when(is_page_denied, "access_admin_settings")
        .otherwise(format_string(_CHANGE_TEXT, "old_value", "new_value", reason))
        .alias("action_attempted"),
        when(is_valid_change, "success").otherwise("denied").alias("action_result"),
        when(is_valid_change, "contamination_threshold").alias("resource_accessed"),
        col("occurred_at").alias("logged_at"),
    )
    return entries.distinct()


def unlogged(entries: DataFrame, log: DataFrame) -> DataFrame:
    """Return entries whose event is not yet in `log`, with a 1-based `position` in time order."""
    join_keys = ["event_feed", "event_id"]
    new_entries = entries.join(
        log.filter("event_id IS NOT NULL"), join_keys, "left_anti"
    )
    return with_row_number(new_entries, ["logged_at", *join_keys])


def recent_entries(log: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest `limit` entries by event time rather than ingestion order."""
    entries = log.selectExpr(
        "log_id", "logged_at", "user_role", "action_attempted", "action_result"
    )
    return top_n(entries, limit, desc_nulls_last("logged_at"), desc("log_id"))


def get_contamination_changes(log: DataFrame) -> DataFrame:
    """Parse the successful, timestamped and well-formed contamination setting changes."""
    action = col("action_attempted")
    old, new, reason = (
        regexp_extract(action, _CHANGE_PATTERN, group) for group in (1, 2, 3)
    )
    return (
        log.filter("action_result = 'success' AND logged_at IS NOT NULL")
        .filter(action.rlike(_CHANGE_PATTERN))
        .select(
            "log_id",
            "user_role",
            old.cast("decimal(5,3)").alias("old_value"),
            new.cast("decimal(5,3)").alias("new_value"),
            reason.alias("reason"),
            col("logged_at").alias("valid_from"),
        )
    )


def build_contamination_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the setting, with `valid_until` and `is_current` columns.

    Uses a self-join on row number because `lead` would sort all changes in a single task.
    """
    changes = with_row_number(get_contamination_changes(log), ["valid_from", "log_id"])
    next_changes = changes.selectExpr(
        "position - 1 AS position", "valid_from AS valid_until"
    )
    history = changes.join(next_changes, "position", "left").drop("position")
    return history.withColumn("is_current", col("valid_until").isNull())


def get_current_contamination(log: DataFrame) -> float | None:
    """Return the latest contamination value set by an admin, or None if it was never set."""
    latest = (
        get_contamination_changes(log)
        .orderBy(desc("valid_from"), desc("log_id"))
        .first()
    )
    return float(latest.new_value) if latest else None
