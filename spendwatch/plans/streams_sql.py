"""DuckDB SQL equivalents of the final `streams` outputs, excluding isolation forest scores."""

from spendwatch.plans.common_sql import (
    DELIVERY_CTES,
    IS_REAL,
    STORE_CTES,
    VERDICT_COUNTS,
    LATEST_VERDICTS_CTE,
    ZSCORE,
    baselines,
)

STREAM_LOAD_AWARDS = f"""
WITH {DELIVERY_CTES},
loaded AS (
    SELECT source_file, award_id, row_seq, recipient_name,
           first_value(naics_code) OVER (PARTITION BY award_id ORDER BY source_file) AS naics_code,
           amount, count(*) OVER (PARTITION BY recipient_name) AS vendor_frequency
    FROM valid WHERE row_seq IN (SELECT min(row_seq) FROM valid GROUP BY source_file, award_id)
)
SELECT loaded.*, {ZSCORE} AS zscore
FROM loaded JOIN {baselines("loaded")} b ON b.naics_code IS NOT DISTINCT FROM loaded.naics_code
"""

STREAM_CATEGORY_STATS = f"""
WITH {DELIVERY_CTES}
SELECT naics_code, count(*) AS awards, sum(amount) AS total_amount, max(amount) AS max_amount,
       avg(amount) AS mean_amount,
       stddev_samp(amount) * (min(amount) < max(amount))::INT AS std_amount
FROM (SELECT DISTINCT ON (award_id) * FROM valid ORDER BY award_id, source_file, row_seq)
GROUP BY naics_code
"""

_SCORED_ACTION_CTES = f"""
{DELIVERY_CTES}, {STORE_CTES},
judged AS (
    SELECT valid.*, {ZSCORE} AS zscore
    FROM valid LEFT JOIN baseline b ON b.naics_code IS NOT DISTINCT FROM valid.naics_code
)
"""

STREAM_PRICE_ALERTS = f"""
WITH {_SCORED_ACTION_CTES}
SELECT row_seq, award_id, naics_code, amount, zscore FROM judged WHERE abs(zscore) > 3
"""

ARRIVAL_FEATURES = f"""
WITH {_SCORED_ACTION_CTES},
known AS (
    SELECT recipient_name, arg_min(vendor_frequency, vendor_id) AS vendor_frequency
    FROM vendor_dim JOIN frequency USING (vendor_id) GROUP BY recipient_name
)
SELECT row_seq, ln(1 + amount::DOUBLE) AS log_amount, zscore,
       ln(1 + coalesce(vendor_frequency, 1)) AS log_vendor_freq,
       coalesce(award_day_of_year, usual_day, 0)::DOUBLE AS day_of_year,
       (day_of_year BETWEEN 243 AND 273)::DOUBLE AS is_yearend
FROM (SELECT *, (SELECT median(award_day_of_year::DOUBLE) FROM spending) AS usual_day FROM judged)
LEFT JOIN known USING (recipient_name)
"""

STREAM_ACTIONABILITY = f"""
WITH {LATEST_VERDICTS_CTE}
SELECT model_version, count(*) AS total_flags, {VERDICT_COUNTS},
       coalesce(actionability_rate_pct >= 85, false) AS target_met
FROM (SELECT model_version, coalesce(feedback, analyst_feedback) AS analyst_feedback
      FROM anomaly_flags LEFT JOIN winners USING (flag_id) WHERE {IS_REAL})
GROUP BY model_version
"""

STREAM_DENIED_ACCESS = """
SELECT date_trunc('hour', occurred_at) AS hour_start,
       count(DISTINCT event_id) FILTER (event_kind = 'login' AND NOT password_ok) AS failed_logins,
       count(DISTINCT event_id) FILTER (
           event_kind = 'admin_page' AND user_role IS DISTINCT FROM 'admin') AS refused_pages
FROM access_events WHERE occurred_at IS NOT NULL
GROUP BY hour_start HAVING failed_logins + refused_pages > 0
"""
