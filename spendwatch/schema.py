"""Schemas and column defaults for stored tables and input feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from spendwatch import rules

AMOUNT = "total_dollars_obligated"
CATEGORY = "naics_code"
ZSCORE = "zscore_within_category"

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"

_CURRENT_TIMESTAMP_SQL = "localtimestamp()"

# Identify each row's load batch, source file and source row.
_LINEAGE_COLUMNS = {
    "load_batch": "string",
    "source_file": "string",
    "row_seq": "bigint",
}


@dataclass(frozen=True)
class Table:
    """A table's name and schema definition.

    Attributes:
        columns: Names and data types of the required columns.
        defaults: SQL expressions that replace nulls on write.
        lineage: Data lineage columns; null in rows written by other tools.
        derived: Columns computed from the entire store. Present only while up to date.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict, compare=False)
    defaults: Mapping[str, str] = field(default_factory=dict, compare=False)
    lineage: Mapping[str, str] = field(default_factory=dict, compare=False)
    derived: Mapping[str, str] = field(default_factory=dict, compare=False)

    def conform(self, df: DataFrame, fill_defaults: bool = True) -> DataFrame:
        """Apply this table's schema and defaults to `df`, preserving any derived columns."""
        input_columns = set(df.columns)
        derived = {
            name: dtype for name, dtype in self.derived.items() if name in input_columns
        }
        expressions = []
        for name, dtype in {**self.columns, **self.lineage, **derived}.items():
            expr = f"CAST({name if name in input_columns else 'NULL'} AS {dtype})"
            if fill_defaults and name in self.defaults:
                expr = f"coalesce({expr}, CAST({self.defaults[name]} AS {dtype}))"
            expressions.append(f"{expr} AS {name}")
        return df.selectExpr(*expressions)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


# Header names of the columns loaded from award files.
AWARD_FIELDS = (
    "contract_award_unique_key",
    "award_id_piid",
    "recipient_name",
    "recipient_name_raw",
    "recipient_state_code",
    "federal_action_obligation",
    "total_dollars_obligated",
    "current_total_value_of_award",
    "potential_total_value_of_award",
    "action_date",
    "action_date_fiscal_year",
    "period_of_performance_start_date",
    "period_of_performance_current_end_date",
    "awarding_agency_name",
    "funding_agency_name",
    "award_type",
    "naics_code",
    "naics_description",
)
REQUIRED_AWARD_FIELDS = ("contract_award_unique_key", "recipient_name", AMOUNT)

# Stored strings are truncated to these lengths, in characters.
MAX_KEY_LENGTH = 200
MAX_AGENCY_LENGTH = 300
MAX_TEXT_LENGTH = 500

VENDORS = Table(
    "vendor_dim",
    columns={
        "vendor_id": "bigint",
        "recipient_name": "string",
        "recipient_name_raw": "string",
        "vendor_category": "string",
        "state": "string",
        "country": "string",
        "is_synthetic": "boolean",
        "created_at": "timestamp_ntz",
    },
    defaults={
        "country": "'United States'",
        "is_synthetic": "false",
        "created_at": _CURRENT_TIMESTAMP_SQL,
    },
    lineage=_LINEAGE_COLUMNS,
    derived={"vendor_frequency": "bigint"},
)

CONTRACTS = Table(
    "contract_dim",
    columns={
        "contract_id": "bigint",
        "award_id": "string",
        "piid": "string",
        "awarding_agency": "string",
        "funding_agency": "string",
        "contract_type": "string",
        CATEGORY: "string",
        "naics_description": "string",
        "period_start": "date",
        "period_end": "date",
        "award_day_of_year": "int",
        "award_month": "int",
        "fiscal_year": "int",
        "is_synthetic": "boolean",
        "created_at": "timestamp_ntz",
    },
    defaults={"is_synthetic": "false", "created_at": _CURRENT_TIMESTAMP_SQL},
    lineage=_LINEAGE_COLUMNS,
)

RECORDS = Table(
    "procurement_records",
    columns={
        "record_id": "bigint",
        "vendor_id": "bigint",
        "contract_id": "bigint",
        AMOUNT: MONEY,
        "current_total_value": MONEY,
        "potential_total_value": MONEY,
        "dataset_source": "string",
        "is_synthetic_anomaly": "boolean",
        "synthetic_anomaly_type": "string",
        "loaded_at": "timestamp_ntz",
    },
    defaults={
        "dataset_source": f"'{rules.FEED_SOURCE}'",
        "is_synthetic_anomaly": "false",
        "loaded_at": _CURRENT_TIMESTAMP_SQL,
    },
    lineage=_LINEAGE_COLUMNS,
    derived={
        CATEGORY: "string",
        "category_mean": "double",
        "category_std": "double",
        ZSCORE: "double",
    },
)

FLAGS = Table(
    "anomaly_flags",
    columns={
        "flag_id": "bigint",
        "record_id": "bigint",
        "isolation_forest_score": "decimal(10,6)",
        "isolation_forest_flagged": "boolean",
        "zscore_deviation": "decimal(10,4)",
        "zscore_flagged": "boolean",
        "flag_type": "string",
        "risk_factor_explanation": "string",
        "risk_factor_1": "string",
        "risk_factor_2": "string",
        "risk_factor_3": "string",
        "contamination_threshold": "decimal(5,3)",
        "is_synthetic_anomaly": "boolean",
        "synthetic_anomaly_type": "string",
        "flagged_at": "timestamp_ntz",
        "model_version": "string",
        "analyst_feedback": "string",
        "feedback_notes": "string",
        "feedback_timestamp": "timestamp_ntz",
        "reviewed_by_role": "string",
    },
    defaults={
        "isolation_forest_flagged": "false",
        "zscore_flagged": "false",
        "contamination_threshold": str(rules.DEFAULT_CONTAMINATION),
        "is_synthetic_anomaly": "false",
        "flagged_at": _CURRENT_TIMESTAMP_SQL,
        "model_version": f"'{rules.CURRENT_VERSION}'",
        "analyst_feedback": f"'{rules.PENDING}'",
        "reviewed_by_role": "'analyst'",
    },
    lineage={"feedback_event_id": "bigint"},
)

AUDIT_LOG = Table(
    "audit_log",
    columns={
        "log_id": "bigint",
        "user_role": "string",
        "action_attempted": "string",
        "action_result": "string",
        "resource_accessed": "string",
        "record_id_accessed": "bigint",
        "ip_address": "string",
        "session_token_hash": "string",
        "logged_at": "timestamp_ntz",
    },
    defaults={"logged_at": _CURRENT_TIMESTAMP_SQL},
    lineage={"event_feed": "string", "event_id": "bigint"},
)

STORED_TABLES = (VENDORS, CONTRACTS, RECORDS, FLAGS, AUDIT_LOG)

AWARD_ACTIONS = Table(
    "award_actions",
    {
        "row_seq": "bigint",
        "source_file": "string",
        **dict.fromkeys(AWARD_FIELDS, "string"),
    },
)

AWARD_CSV_RECORDS = Table(
    "award_csv_lines",
    {"file_name": "string", "line_no": "bigint", "line_text": "string"},
)

FEEDBACK_EVENTS = Table(
    "feedback_events",
    {
        "event_id": "bigint",
        "flag_id": "bigint",
        "feedback": "string",
        "user_role": "string",
        "submitted_at": "timestamp_ntz",
    },
)

# Verdicts from a bulk review that covered nearly all current flags.
REVIEW_VERDICTS = Table("review_verdicts", FEEDBACK_EVENTS.columns)

ACCESS_EVENTS = Table(
    "access_events",
    {
        "event_id": "bigint",
        "event_kind": "string",
        "user_role": "string",
        "password_ok": "boolean",
        "old_value": "string",
        "new_value": "string",
        "reason": "string",
        "occurred_at": "timestamp_ntz",
    },
)
