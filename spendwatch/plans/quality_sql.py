"""DuckDB SQL equivalents of the `quality` queries."""

from spendwatch.plans.common_sql import IS_REAL, STORE_CTES

_COLUMNS_WITH_DEFAULTS = {
    "vendor_dim": "country is_synthetic created_at",
    "contract_dim": "is_synthetic created_at",
    "procurement_records": "dataset_source is_synthetic_anomaly loaded_at",
    "anomaly_flags": """isolation_forest_flagged zscore_flagged is_synthetic_anomaly flagged_at
        contamination_threshold model_version analyst_feedback reviewed_by_role""",
    "audit_log": "logged_at",
}

_PUBLISHED_TABLES = " UNION ALL ".join(
    f"""SELECT '{table}' AS name, 'table' AS kind, count(*) AS row_count,
        {" + ".join(f"count(*) - count({name})" for name in columns.split())} AS defaults_filled
        FROM {table}""" for table, columns in _COLUMNS_WITH_DEFAULTS.items()
)

PUBLISH_STORE = f"""
{_PUBLISHED_TABLES}
UNION ALL
SELECT 'v_flagged_contracts', 'view', count(*), 0
FROM anomaly_flags JOIN procurement_records USING (record_id)
JOIN vendor_dim USING (vendor_id) JOIN contract_dim USING (contract_id)
UNION ALL SELECT 'v_actionability_rate', 'view', 1, 0
UNION ALL
SELECT 'v_agency_summary', 'view', count(*), 0
FROM (SELECT DISTINCT awarding_agency
      FROM contract_dim SEMI JOIN procurement_records USING (contract_id))
"""

ORPHAN_KEYS = """
SELECT 'record_without_vendor' AS check_name, record_id AS row_id, vendor_id AS missing_id
FROM procurement_records ANTI JOIN vendor_dim USING (vendor_id)
UNION ALL
SELECT 'record_without_contract', record_id, contract_id
FROM procurement_records ANTI JOIN contract_dim USING (contract_id)
UNION ALL
SELECT 'flag_without_record', flag_id, record_id
FROM anomaly_flags ANTI JOIN procurement_records USING (record_id)
"""

VALIDATE_STORE = f"""
WITH orphans AS ({ORPHAN_KEYS}),
checks (check_name, observed, low, high) AS (
    SELECT 'real_vendors', count(*), 1000, NULL FROM vendor_dim WHERE is_synthetic IS NOT TRUE
    UNION ALL SELECT 'contracts', count(*), 10000, NULL FROM contract_dim
    UNION ALL SELECT 'records', count(*), 47000, NULL FROM procurement_records
    UNION ALL SELECT 'labelled_records', count(*), 10, NULL
              FROM procurement_records WHERE is_synthetic_anomaly
    UNION ALL SELECT 'flags', count(*), 1, NULL FROM anomaly_flags
    UNION ALL SELECT 'flag_types', count(DISTINCT flag_type), 2, NULL FROM anomaly_flags
    UNION ALL SELECT 'explained_flags', count(risk_factor_explanation), 5, NULL FROM anomaly_flags
    UNION ALL SELECT 'records_without_vendor', count(*), 0, 0
              FROM orphans WHERE check_name = 'record_without_vendor'
    UNION ALL SELECT 'records_without_contract', count(*), 0, 0
              FROM orphans WHERE check_name = 'record_without_contract'
    UNION ALL SELECT 'flags_without_record', count(*), 0, 0
              FROM orphans WHERE check_name = 'flag_without_record'
    UNION ALL SELECT 'flags_without_version', count(*), 0, 0
              FROM anomaly_flags WHERE model_version IS NULL
    UNION ALL SELECT 'twice_flagged_records', count(*), 0, 0
              FROM (SELECT 1 FROM anomaly_flags WHERE model_version = 'v1.0'
                    GROUP BY record_id HAVING count(*) > 1)
    UNION ALL SELECT 'flag_rate', coalesce(count(*) / (
                  SELECT nullif(count(*), 0) FROM procurement_records WHERE {IS_REAL}), 0), 0.01, 0.1
              FROM anomaly_flags WHERE model_version = 'v1.0' AND {IS_REAL}
)
SELECT check_name, observed::DOUBLE AS observed,
       observed >= low AND (high IS NULL OR observed <= high) AS passed
FROM checks
"""

DUPLICATE_KEYS = """
SELECT * FROM (
    SELECT 'flag' AS check_name, min(flag_id) AS first_id, max(flag_id) AS last_id,
           model_version AS text_key, record_id, count(*) AS copies
    FROM anomaly_flags GROUP BY model_version, record_id
    UNION ALL
    SELECT 'award', min(contract_id), max(contract_id), award_id, NULL, count(award_id)
    FROM contract_dim GROUP BY award_id
    UNION ALL
    SELECT 'vendor', min(vendor_id), max(vendor_id), recipient_name, NULL, count(*)
    FROM vendor_dim GROUP BY recipient_name
) WHERE copies > 1
"""

# Each entry is (table, column, rule, SQL predicate that matches violations).
_COLUMN_RULES = (
    ("vendor_dim", "recipient_name", "not_null", "IS NULL"),
    ("procurement_records", "total_dollars_obligated", "not_null", "IS NULL"),
    ("anomaly_flags", "model_version", "not_null", "IS NULL"),
    ("anomaly_flags", "isolation_forest_score", "not_null", "IS NULL"),
    ("anomaly_flags", "zscore_deviation", "not_null", "IS NULL"),
    ("anomaly_flags", "risk_factor_explanation", "not_null", "IS NULL"),
    ("anomaly_flags", "analyst_feedback", "not_null", "IS NULL"),
    (
        "anomaly_flags",
        "analyst_feedback",
        "domain",
        "!~ 'actionable|not_actionable|pending'",
    ),
    ("audit_log", "action_result", "domain", "!~ 'success|denied|error'"),
)

COLUMN_CHECKS = f"""
SELECT 'procurement_records' AS table_name, 'dataset_source' AS column_name, 'source' AS rule,
       count(*) AS rows_checked,
       count(*) FILTER (coalesce(dataset_source, '') NOT LIKE '%award feed%') AS violations
FROM procurement_records WHERE {IS_REAL}
""" + "".join(
    f"""UNION ALL SELECT '{table}', '{column}', '{rule}', count(*),
        count(*) FILTER ({column} {predicate}) FROM {table}
    """ for table, column, rule, predicate in _COLUMN_RULES
)

# Maps each table to its ID columns (primary key first) and its text columns by max length.
_CONSTRAINTS = {
    "vendor_dim": ("vendor_id", {500: "recipient_name recipient_name_raw"}),
    "contract_dim": (
        "contract_id",
        {
            200: "award_id piid contract_type",
            300: "awarding_agency funding_agency",
            500: "naics_description",
        },
    ),
    "procurement_records": ("record_id vendor_id contract_id", {}),
    "anomaly_flags": (
        "flag_id record_id",
        {500: "risk_factor_explanation risk_factor_1 risk_factor_2 risk_factor_3"},
    ),
    "audit_log": ("log_id", {}),
}


def _constraint_counts(
    table: str, id_columns: str, length_limits: dict[int, str]
) -> str:
    primary_key = id_columns.split()[0]
    checks = [
        (primary_key, "unique", f"count({primary_key}) - count(DISTINCT {primary_key})")
    ]
    checks += [
        (name, "not_null", f"count(*) - count({name})") for name in id_columns.split()
    ]
    for limit, columns in length_limits.items():
        length_check_sql = "count(*) FILTER (length({}) > {})".format
        checks += [
            (name, "max_length", length_check_sql(name, limit))
            for name in columns.split()
        ]
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
            count(*) AS rows_checked, {count_expr} AS violations FROM {table}"""
        for column, rule, count_expr in checks
    )


CONSTRAINT_CHECKS = " UNION ALL ".join(
    _constraint_counts(table, *constraints)
    for table, constraints in _CONSTRAINTS.items()
)

STORE_COUNTS = f"""
WITH {STORE_CTES}
SELECT (SELECT count(*) FROM vendor_dim) AS vendors,
       (SELECT count(*) FROM vendor_dim WHERE is_synthetic IS NOT TRUE) AS real_vendors,
       (SELECT count(*) FROM contract_dim) AS contracts,
       count(*) AS records, count(*) FILTER (NOT labelled) AS real_records,
       count(*) FILTER (labelled AND synthetic_anomaly_type = 'value_outlier_lognormal')
           AS value_outliers,
       count(*) FILTER (labelled AND synthetic_anomaly_type = 'vendor_duplicate_perturbation')
           AS vendor_duplicates,
       count(zscore) AS scored_records, count(*) FILTER (zscore > 3) AS price_outliers
FROM enriched
"""

FLAG_RATE_CHECK = f"""
SELECT *, coalesce(real_flags / nullif(real_records, 0), 0) AS flag_rate,
       flag_rate BETWEEN 0.01 AND 0.10 AS in_range
FROM (
    SELECT model_version, count(*) FILTER ({IS_REAL}) AS real_flags,
           (SELECT count(*) FROM procurement_records WHERE {IS_REAL}) AS real_records
    FROM anomaly_flags GROUP BY model_version
)
"""

STORE_COVERAGE = f"""
SELECT count(DISTINCT record_id) AS record_count, count(DISTINCT vendor_id) AS vendor_count,
       count(DISTINCT contract_id) AS contract_count, count(flag_id) AS flag_count,
       count(DISTINCT flag_type) AS flag_type_count
FROM (FROM procurement_records WHERE {IS_REAL})
JOIN vendor_dim USING (vendor_id) JOIN contract_dim USING (contract_id)
LEFT JOIN anomaly_flags USING (record_id)
"""
