"""DuckDB SQL equivalents of the `review` queries, excluding arbitrary surrogate keys."""

from spendwatch.plans.common_sql import (
    IS_REAL,
    STORE_CTES,
    VERDICT_COUNTS,
    LATEST_VERDICTS_CTE,
    rounded_ratio,
    strip_whitespace,
)
from spendwatch.plans.detection_sql import CLASSIFY_FLAGS


def _format_money(amount: str) -> str:
    integer_part = f"format('{{:,}}', trunc(abs({amount}))::HUGEINT)"
    fractional_part = f"right(({amount})::DECIMAL(38,2)::VARCHAR, 3)"
    return f"""CASE WHEN {amount} IS NULL THEN 'N/A'
        WHEN {amount} >= 1000000 THEN printf('$%.2fM', ({amount})::DOUBLE / 1e6)
        WHEN {amount} >= 1000 THEN printf('$%.1fK', ({amount})::DOUBLE / 1e3)
        ELSE if({amount} < 0, '$-', '$') || {integer_part} || {fractional_part} END"""


def _rounded_mean(expr: str, decimals: int) -> str:
    return rounded_ratio(f"sum({expr})", f"count({expr})", decimals)


_FLAG_DETAIL_CTES = f"""
{STORE_CTES},
details AS (
    SELECT flag_id, isolation_forest_score, zscore_deviation, isolation_forest_flagged,
           zscore_flagged, flag_type, risk_factor_explanation, risk_factor_1, risk_factor_2,
           risk_factor_3, analyst_feedback, flagged_at, f.is_synthetic_anomaly, record_id,
           total_dollars_obligated, current_total_value, zscore AS zscore_within_category,
           recipient_name, vendor_frequency, state, award_id, awarding_agency, contract_type,
           naics_code, naics_description, period_start, period_end, award_day_of_year,
           fiscal_year, model_version
    FROM anomaly_flags f JOIN enriched USING (record_id) WHERE has_vendor AND has_contract
)
"""

FLAGGED_CONTRACTS = f"""
WITH {_FLAG_DETAIL_CTES}
SELECT * EXCLUDE model_version FROM details ORDER BY isolation_forest_score NULLS LAST, flag_id
"""

REVIEW_QUEUE = f"""
WITH {_FLAG_DETAIL_CTES}
SELECT * EXCLUDE (model_version, risk_factor_3, current_total_value, state, contract_type,
                  naics_code, period_start, period_end)
FROM details ORDER BY flag_id DESC LIMIT 100
"""

REVIEW_QUEUES_BY_FILTER = f"""
WITH {_FLAG_DETAIL_CTES},
choices AS (
    SELECT *, coalesce(nullif(awarding_agency, ''), 'All Agencies') AS agency,
           coalesce(nullif(flag_type, ''), 'All Types') AS kind
    FROM details
),
entries AS (
    SELECT DISTINCT flag_id,
           unnest([agency, agency, 'All Agencies', 'All Agencies']) AS agency_filter,
           unnest([kind, 'All Types', kind, 'All Types']) AS type_filter
    FROM choices
)
SELECT agency_filter, type_filter,
       (row_number() OVER (PARTITION BY agency_filter, type_filter ORDER BY flag_id DESC))::INT
           AS position,
       flag_id, recipient_name, total_dollars_obligated, isolation_forest_score, analyst_feedback
FROM entries JOIN details USING (flag_id) QUALIFY position <= 100
"""

REVIEW_QUEUE_PAGES = f"""
WITH {_FLAG_DETAIL_CTES}
SELECT flag_id, row_number() OVER (ORDER BY isolation_forest_score, flag_id) AS position,
       ceil(position / 20)::BIGINT AS page, ceil(count(*) OVER () / 20)::BIGINT AS total_pages,
       isolation_forest_score, flag_type, recipient_name, award_id, period_start,
       total_dollars_obligated
FROM details
WHERE model_version = 'v1.0' AND isolation_forest_score <= -0.6
  AND period_start BETWEEN DATE '2023-01-01' AND DATE '2023-09-30'
"""

FILTER_OPTIONS = """
SELECT field, value, row_number() OVER (PARTITION BY field ORDER BY value) AS position
FROM (
    SELECT 'awarding_agency' AS field, awarding_agency AS value FROM contract_dim
    UNION SELECT 'flag_type', flag_type FROM anomaly_flags
    UNION SELECT 'analyst_feedback', analyst_feedback FROM anomaly_flags
) WHERE value IS NOT NULL
"""

DISTINCT_AGENCIES = """
SELECT DISTINCT awarding_agency FROM contract_dim WHERE awarding_agency IS NOT NULL
"""

FLAG_REPORT = f"""
WITH {_FLAG_DETAIL_CTES}
SELECT flag_id, coalesce(left(recipient_name, 50), 'N/A') AS vendor,
       coalesce(left(awarding_agency, 40), 'N/A') AS agency,
       {_format_money("total_dollars_obligated")} AS amount_text,
       CASE WHEN isolation_forest_score IS NULL THEN 'N/A'
            WHEN isolation_forest_score < -0.6 THEN 'Strong'
            WHEN isolation_forest_score < -0.4 THEN 'Moderate' ELSE 'Mild' END AS severity,
       CASE flag_type WHEN 'price_outlier' THEN 'Price Outlier'
                      WHEN 'price_outlier_yearend' THEN 'Price Outlier + Year-End'
                      WHEN 'yearend_cluster' THEN 'Year-End Cluster'
                      WHEN 'vendor_duplicate' THEN 'Vendor Duplicate'
                      WHEN 'isolation_forest' THEN 'IF Algorithm'
                      ELSE coalesce(flag_type, 'N/A') END AS type_label,
       coalesce(abs(zscore_deviation) > 3, false) AS z_marker,
       coalesce(left(risk_factor_explanation, 200), 'N/A') AS summary
FROM details
"""

REVIEW_CARDS = f"""
SELECT flag_id, vendor, agency, amount_text, type_label,
       printf('%.4f', isolation_forest_score::DOUBLE) AS forest_score_text, severity,
       printf('%.2fσ', zscore_deviation::DOUBLE) AS zscore_text, z_marker,
       nullif(f.risk_factor_1, '') AS risk_factor_1,
       if(f.risk_factor_1 <> '', nullif(f.risk_factor_2, ''), NULL) AS risk_factor_2,
       if(f.risk_factor_1 <> '', left(risk_factor_explanation, 200), NULL) AS summary,
       CASE analyst_feedback WHEN 'pending' THEN 'Pending' WHEN 'actionable' THEN 'Actionable'
                             WHEN 'not_actionable' THEN 'Not Actionable' END AS review_state
FROM ({FLAG_REPORT}) JOIN anomaly_flags f USING (flag_id)
"""

AGENCY_SUMMARY = f"""
SELECT awarding_agency, count(*) AS total_contracts, sum(flags)::BIGINT AS total_flags,
       {rounded_ratio("100 * total_flags", "total_contracts", 2)} AS flag_rate_pct,
       {_rounded_mean("total_dollars_obligated", 2)}::DECIMAL(18,2) AS avg_contract_value,
       sum(total_dollars_obligated) AS total_obligated
FROM (
    SELECT *, (SELECT count(*) FROM anomaly_flags f
               WHERE f.record_id = r.record_id AND model_version = 'v1.0') AS flags
    FROM procurement_records r JOIN contract_dim USING (contract_id)
) GROUP BY awarding_agency
"""

_RANKED_AGENCIES = f"""(
    SELECT *, (row_number() OVER (ORDER BY total_flags DESC, awarding_agency NULLS LAST))::INT
                  AS position
    FROM ({AGENCY_SUMMARY})
)"""

TOP_FLAGGED_AGENCIES = f"""
SELECT position, awarding_agency, total_flags, total_contracts,
       total_obligated / 1e9 AS spend_billions
FROM {_RANKED_AGENCIES} WHERE position <= 10
"""

AGENCY_REPORT = f"""
SELECT position, awarding_agency,
       coalesce(if(length(awarding_agency) > 35, left(awarding_agency, 35) || '...',
                   awarding_agency), 'N/A') AS short_label,
       total_contracts, total_flags,
       if(flag_rate_pct = 0, '0', regexp_replace(printf('%.2f', flag_rate_pct), '0$', '')) || '%'
           AS flag_rate_text,
       {_format_money("nullif(avg_contract_value, 0)")} AS avg_value_text,
       {_format_money("nullif(total_obligated, 0)")} AS total_spend_text
FROM {_RANKED_AGENCIES} WHERE position <= 15
"""

ANOMALY_TRENDS = f"""
SELECT fiscal_year, award_month, count(*) AS records, count(*) FILTER (flagged) AS flagged_records,
       100.0 * flagged_records / records AS flag_rate_pct,
       coalesce(sum(total_dollars_obligated), 0) AS total_obligated,
       coalesce(sum(total_dollars_obligated) FILTER (flagged), 0) AS flagged_obligated
FROM (
    SELECT *, record_id IN (SELECT record_id FROM anomaly_flags WHERE model_version = 'v1.0')
                  AS flagged
    FROM procurement_records JOIN contract_dim USING (contract_id)
)
WHERE {IS_REAL} AND fiscal_year IS NOT NULL AND award_month IS NOT NULL
GROUP BY fiscal_year, award_month
"""

FLAGS_BY_TYPE = f"""
SELECT flag_type, count(*) AS flags, {_rounded_mean("isolation_forest_score", 3)} AS avg_if_score,
       {_rounded_mean("zscore_deviation", 2)} AS avg_zscore, count(*) FILTER (latest) AS current_flags,
       coalesce({_rounded_mean("if(latest, isolation_forest_score, NULL)", 3)}, 0) AS current_avg_if_score,
       coalesce({_rounded_mean("if(latest, zscore_deviation, NULL)", 2)}, 0) AS current_avg_zscore
FROM (SELECT *, model_version = 'v1.0' AS latest FROM anomaly_flags) GROUP BY flag_type
"""

ACTIONABILITY_BY_VERSION = f"""
SELECT model_version, count(*) AS total_flags, {VERDICT_COUNTS},
       reviewed / total_flags AS review_progress,
       coalesce(actionability_rate_pct >= 85, false) AS target_met
FROM anomaly_flags GROUP BY model_version
"""

DASHBOARD_OVERVIEW = f"""
SELECT (SELECT count(*) FROM procurement_records WHERE {IS_REAL}) AS total_contracts,
       (SELECT count(*) FROM anomaly_flags) AS total_flags,
       (SELECT count(*) FROM vendor_dim WHERE is_synthetic IS NOT TRUE) AS total_vendors,
       (SELECT count(DISTINCT awarding_agency) FROM contract_dim) AS total_agencies,
       count(*) AS real_flags, {VERDICT_COUNTS},
       reviewed / nullif(real_flags, 0) AS review_progress,
       coalesce(actionability_rate_pct >= 85, false) AS target_met
FROM anomaly_flags WHERE {IS_REAL}
"""

APPLY_FEEDBACK = f"""
WITH {LATEST_VERDICTS_CTE}
SELECT flag_id, record_id, model_version, analyst_feedback, feedback_timestamp, reviewed_by_role,
       false AS updated
FROM anomaly_flags ANTI JOIN winners USING (flag_id)
UNION ALL
SELECT flag_id, record_id, model_version, feedback, submitted_at, user_role, true
FROM anomaly_flags JOIN winners USING (flag_id)
"""

REAPPLY_VERDICTS = f"""
WITH speaking AS (
    SELECT * FROM ({APPLY_FEEDBACK})
    WHERE model_version = 'v1.0'
      AND (updated OR analyst_feedback IN ('actionable', 'not_actionable'))
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY feedback_timestamp DESC NULLS LAST, flag_id DESC) = 1
)
SELECT record_id,
       CASE WHEN flag_type IS NULL THEN 'dormant' WHEN flag_id IS NULL THEN 'new'
            ELSE 'restored' END AS status,
       flag_type, flag_id AS old_flag_id,
       if(flag_id IS NULL, 'pending', s.analyst_feedback) AS analyst_feedback, feedback_timestamp,
       if(flag_id IS NULL, 'analyst', s.reviewed_by_role) AS reviewed_by_role
FROM ({CLASSIFY_FLAGS}) FULL JOIN speaking s USING (record_id)
"""

_VIEW_METRICS = f"""
SELECT * FROM
    (SELECT count(*) AS detail_rows,
            count(*) FILTER (analyst_feedback = 'pending') AS detail_pending
     FROM anomaly_flags JOIN procurement_records USING (record_id)
     JOIN vendor_dim USING (vendor_id) JOIN contract_dim USING (contract_id)),
    (SELECT * EXCLUDE reviewed
     FROM (SELECT count(*) AS real_flags, {VERDICT_COUNTS} FROM anomaly_flags WHERE {IS_REAL})),
    (SELECT coalesce(sum(total_flags), 0)::BIGINT AS agency_flags,
            first(awarding_agency ORDER BY total_flags DESC, awarding_agency) AS top_agency,
            coalesce(max(total_flags), 0) AS top_agency_flags
     FROM ({AGENCY_SUMMARY}))
"""

LIVE_REPORTING_VIEWS = f"""
WITH {LATEST_VERDICTS_CTE},
published AS (
    SELECT * REPLACE (coalesce(model_version, 'v1.0') AS model_version,
                      coalesce(analyst_feedback, 'pending') AS analyst_feedback)
    FROM anomaly_flags
),
reviewed AS (
    SELECT p.* REPLACE (coalesce(feedback, analyst_feedback) AS analyst_feedback)
    FROM published p LEFT JOIN winners USING (flag_id)
),
redetected AS (
    SELECT record_id, model_version, analyst_feedback, is_synthetic_anomaly
    FROM reviewed WHERE model_version <> 'v1.0'
    UNION ALL
    SELECT record_id, 'v1.0', 'pending', is_synthetic_anomaly
    FROM (WITH anomaly_flags AS (FROM reviewed) FROM ({CLASSIFY_FLAGS}))
    JOIN procurement_records USING (record_id)
)
""" + " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, * FROM (WITH anomaly_flags AS (FROM {stage}) {_VIEW_METRICS})"
    for stage in ("published", "reviewed", "redetected")
)

APPEND_AUDIT = f"""
SELECT 'log' AS origin, log_id AS source_id, user_role, action_attempted, action_result,
       resource_accessed, record_id_accessed, logged_at
FROM audit_log
UNION
SELECT 'feedback', event_id, user_role, 'submitted_feedback_' || feedback, 'success', NULL,
       flag_id, submitted_at
FROM feedback_events WHERE feedback IN ('actionable', 'not_actionable', 'pending')
UNION
SELECT 'access', event_id, 'unknown', 'login_attempt', 'denied', NULL, NULL, occurred_at
FROM access_events WHERE event_kind = 'login' AND NOT password_ok
UNION
SELECT 'access', event_id, user_role, 'access_admin_settings', 'denied', NULL, NULL, occurred_at
FROM access_events WHERE event_kind = 'admin_page' AND user_role IS DISTINCT FROM 'admin'
UNION
SELECT 'access', event_id, user_role,
       'changed_contamination_from_' || old_value || '_to_' || new_value || '_reason:'
           || left(reason, 100),
       'success', 'contamination_threshold', NULL, occurred_at
FROM access_events
WHERE event_kind = 'config_change' AND user_role = 'admin' AND old_value || new_value IS NOT NULL
  AND {strip_whitespace("reason")} <> ''
"""

RECENT_AUDIT = """
SELECT (row_number() OVER (ORDER BY logged_at DESC NULLS LAST, log_id DESC))::INT AS position,
       log_id, logged_at, user_role, action_attempted, action_result
FROM audit_log QUALIFY position <= 20
"""

CONTAMINATION_HISTORY = r"""
WITH parsed AS (
    SELECT *, regexp_extract(action_attempted,
        '(?s)^changed_contamination_from_(0\.[0-9]{1,3})_to_(0\.[0-9]{1,3})_reason:(.*)$',
        ['was', 'becomes', 'why']) AS said
    FROM audit_log WHERE action_result = 'success' AND logged_at IS NOT NULL
)
SELECT log_id, user_role, said.was::DECIMAL(5,3) AS old_value,
       said.becomes::DECIMAL(5,3) AS new_value, said.why AS reason, logged_at AS valid_from,
       lead(logged_at) OVER (ORDER BY logged_at, log_id) AS valid_until,
       valid_until IS NULL AS is_current
FROM parsed WHERE said.was <> ''
"""
