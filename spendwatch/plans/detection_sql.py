"""DuckDB SQL equivalents of the `detection` queries that do not run an Isolation Forest."""

from spendwatch.plans.common_sql import DELIVERY_CTES, STORE_CTES, ZSCORE, baselines

_FEATURE_CTES = f"""
{STORE_CTES},
features AS (
    SELECT record_id, labelled, ln(1 + amount::DOUBLE) AS log_amount,
           coalesce(zscore, 0) AS zscore, ln(1 + vendor_frequency) AS log_vendor_freq,
           coalesce(award_day_of_year, usual_day, 0)::DOUBLE AS day_of_year,
           (day_of_year BETWEEN 243 AND 273)::DOUBLE AS is_yearend
    FROM (SELECT *, (SELECT median(award_day_of_year::DOUBLE) FROM spending) AS usual_day
          FROM usable)
)
"""

ENGINEER_FEATURES = f"WITH {_FEATURE_CTES} SELECT * FROM features"

DELIVERY_FEATURES = f"""
WITH {DELIVERY_CTES}
SELECT award_id, recipient_name, amount, ln(1 + amount::DOUBLE) AS log_amount,
       {ZSCORE} AS zscore,
       ln(1 + count(*) OVER (PARTITION BY recipient_name)) AS log_vendor_freq,
       coalesce(award_day_of_year, median(award_day_of_year) OVER ()) AS day_of_year,
       (day_of_year BETWEEN 243 AND 273)::DOUBLE AS is_yearend,
       is_yearend = 1 AND action_date IS NOT NULL AS yearend
FROM clean c JOIN {baselines("clean")} b ON b.naics_code IS NOT DISTINCT FROM c.naics_code
"""

_STANDARDIZED_COLUMNS = ", ".join(
    f"""({feature} - (SELECT avg({feature}) FROM training))
        / (SELECT if(min({feature}) < max({feature}), stddev_pop({feature}), 1) FROM training) AS {feature}"""
    for feature in (
        "log_amount",
        "zscore",
        "log_vendor_freq",
        "day_of_year",
        "is_yearend",
    )
)

STANDARDIZE_FEATURES = f"""
WITH {_FEATURE_CTES}, training AS (SELECT * FROM features WHERE NOT labelled)
SELECT record_id, labelled, {_STANDARDIZED_COLUMNS} FROM features WHERE EXISTS (FROM training)
"""

_CLASSIFICATION_CTES = f"""
{STORE_CTES},
verdicts AS (
    SELECT *, coalesce(abs(zscore) > 3, false) AS zscore_flagged,
           record_id IN (SELECT record_id FROM anomaly_flags
                         WHERE model_version = 'v1.0' AND isolation_forest_flagged) AS if_flagged,
           award_day_of_year BETWEEN 243 AND 273 AS yearend
    FROM usable
),
classified AS (
    SELECT *, CASE WHEN synthetic_anomaly_type = 'vendor_duplicate_perturbation'
                       THEN 'vendor_duplicate'
                   WHEN zscore_flagged THEN if(yearend, 'price_outlier_yearend', 'price_outlier')
                   ELSE if(yearend, 'yearend_cluster', 'isolation_forest') END AS flag_type
    FROM verdicts WHERE if_flagged OR zscore_flagged
)
"""

CLASSIFY_FLAGS = f"""
WITH {_CLASSIFICATION_CTES} SELECT record_id, if_flagged, zscore, zscore_flagged, flag_type FROM classified
"""

REPLACE_VERSION_FLAGS = f"""
WITH {_CLASSIFICATION_CTES}
SELECT false AS is_new, flag_id AS source_id, record_id, model_version, isolation_forest_score,
       isolation_forest_flagged, zscore_deviation, zscore_flagged, flag_type,
       contamination_threshold, is_synthetic_anomaly, analyst_feedback
FROM anomaly_flags WHERE model_version IS DISTINCT FROM 'v1.0'
UNION ALL
SELECT true, record_id, record_id, 'v1.0',
       (SELECT min(isolation_forest_score) FROM anomaly_flags f
        WHERE f.record_id = c.record_id AND model_version = 'v1.0'),
       if_flagged, zscore::DECIMAL(10,4), zscore_flagged, flag_type, 0.050, labelled, 'pending'
FROM classified c
"""

EXPLAIN_FLAGS = f"""
WITH {STORE_CTES},
worded AS (
    SELECT flag_id, record_id, printf('%.3f', isolation_forest_score::DOUBLE) AS score,
        list_filter([
            CASE WHEN abs(zscore) > 3 THEN
                'Contract value is ' || printf('%.1f', abs(zscore)) || ' standard deviations '
                || if(zscore > 0, 'above', 'below') || ' the '
                || coalesce(left(naics_description, 30), 'category') || ' category mean (mean: $'
                || format('{{:,}}', round_even(category_mean, 0)::BIGINT) || ')' END,
            CASE WHEN award_day_of_year BETWEEN 243 AND 273 THEN
                'Contract awarded ' || (273 - award_day_of_year) || ' days before fiscal year-end'
                || ' (Sep 30) — year-end clustering pattern detected' END,
            CASE WHEN vendor_frequency > 50 THEN
                'Vendor appears in ' || format('{{:,}}', vendor_frequency)
                || ' contracts — unusually high award frequency' END,
            CASE WHEN isolation_forest_score < -0.5 THEN
                'Isolation Forest anomaly score: ' || score || ' (strong anomaly signal)' END,
            CASE WHEN u.synthetic_anomaly_type = 'vendor_duplicate_perturbation' THEN
                'Vendor name matches another vendor with slight variations'
                || ' — possible duplicate registration pattern' END
        ], lambda factor: factor IS NOT NULL)[:3] AS factors
    FROM anomaly_flags JOIN usable u USING (record_id)
    WHERE model_version = 'v1.0' AND isolation_forest_score IS NOT NULL
)
SELECT flag_id, record_id,
       if(len(factors) > 0, array_to_string(factors, ' | '),
          'Flagged by Isolation Forest algorithm (score: ' || score || ')') AS explanation,
       factors[1] AS risk_factor_1, factors[2] AS risk_factor_2, factors[3] AS risk_factor_3
FROM worded
"""

_DETECTION_COUNT_CTES = f"""
{STORE_CTES},
hits AS (
    SELECT model_version, detector,
           (SELECT count(*) FROM usable) AS total_records,
           (SELECT count(*) FROM usable WHERE labelled) AS total_labelled,
           count(DISTINCT u.record_id) FILTER (flagged) AS flags,
           count(DISTINCT u.record_id) FILTER (flagged AND labelled) AS true_positives
    FROM (
        SELECT model_version, record_id, unnest(['forest', 'zscore', 'either']) AS detector,
               unnest([isolation_forest_flagged, zscore_flagged,
                       isolation_forest_flagged OR zscore_flagged]) AS flagged
        FROM anomaly_flags WHERE model_version IS NOT NULL
    ) f LEFT JOIN usable u ON u.record_id = f.record_id
    GROUP BY model_version, detector
)
"""

EVALUATE_DETECTORS = f"""
WITH {_DETECTION_COUNT_CTES}
SELECT *, true_positives / greatest(flags, 1) AS precision,
       true_positives / greatest(total_labelled, 1) AS recall,
       2 * true_positives / greatest(flags + total_labelled, 1) AS f1
FROM hits
"""

DETECTION_SUMMARY = f"""
WITH {_DETECTION_COUNT_CTES},
counts AS (
    SELECT d.detector, (SELECT count(*) FROM spending) AS real_records,
           coalesce(flags - true_positives, 0) AS real_flagged,
           (SELECT count(*) FROM usable WHERE labelled) AS labelled_records,
           coalesce(true_positives, 0) AS labelled_found
    FROM (VALUES ('forest'), ('zscore')) d (detector)
    LEFT JOIN hits ON hits.detector = d.detector AND model_version = 'v1.0'
)
SELECT detector, real_records, real_flagged,
       100.0 * real_flagged / nullif(real_records, 0) AS real_flagged_pct,
       labelled_records, labelled_found
FROM counts
"""

COMPARE_MODEL_VERSIONS = """
WITH speaking AS (
    SELECT * FROM anomaly_flags
    QUALIFY flag_id = max(flag_id) OVER (PARTITION BY record_id, model_version)
)
SELECT record_id,
       CASE WHEN o.flag_id IS NULL THEN 'added' WHEN n.flag_id IS NULL THEN 'dropped'
            ELSE 'kept' END AS change,
       o.flag_type AS old_type, n.flag_type AS new_type,
       o.isolation_forest_score AS old_score, n.isolation_forest_score AS new_score,
       coalesce(change = 'dropped' AND o.analyst_feedback = 'actionable', false) AS lost_actionable
FROM (FROM speaking WHERE model_version = 'v0.9') o
FULL JOIN (FROM speaking WHERE model_version = 'v1.0') n USING (record_id)
"""
