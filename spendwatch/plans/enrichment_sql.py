"""DuckDB SQL equivalents of the `enrichment` queries, excluding generated IDs and random values."""

from spendwatch.plans.common_sql import IS_REAL, STORE_CTES, ZSCORE

VENDOR_FREQUENCY = f"""
WITH {STORE_CTES}
SELECT vendor_id, recipient_name, vendor_frequency FROM vendor_dim JOIN frequency USING (vendor_id)
"""

CATEGORY_ZSCORES = f"""
WITH {STORE_CTES}
SELECT record_id, naics_code, category_mean, category_std, zscore FROM enriched
"""

CATEGORY_STATS = f"""
WITH {STORE_CTES}
SELECT (row_number() OVER (ORDER BY count(*) DESC, naics_code NULLS LAST))::INT AS position,
       naics_code, count(*) AS record_count, avg(amount) AS mean_value,
       if(min(amount) < max(amount), stddev_samp(amount), 0) AS std_value,
       quantile_cont(amount::DOUBLE, 0.99) AS p99_value
FROM priced WHERE amount > 0
GROUP BY naics_code HAVING count(*) >= 100 ORDER BY position LIMIT 10
"""

CATEGORY_AMOUNTS = f"""
WITH {STORE_CTES}
SELECT naics_code, list(amount::DOUBLE ORDER BY amount) AS amounts
FROM priced WHERE amount > 0 GROUP BY naics_code HAVING count(*) >= 100
"""

ANALYSIS_FRAME = f"""
WITH {STORE_CTES}
SELECT record_id, total_dollars_obligated, zscore, category_mean, category_std,
       labelled AS is_synthetic_anomaly, synthetic_anomaly_type, recipient_name, vendor_frequency,
       state, contract_id, awarding_agency, naics_code, naics_description, award_day_of_year,
       award_month, fiscal_year, period_start, period_end
FROM usable
"""

ZSCORE_OUTLIERS = f"""
WITH {STORE_CTES}
SELECT record_id, award_id, recipient_name, naics_code, amount, zscore
FROM spending WHERE abs(zscore) > 3
"""

ZSCORE_LABELLED_RECORDS = f"""
WITH {STORE_CTES}
SELECT record_id, synthetic_anomaly_type, naics_code, amount, {ZSCORE} AS zscore,
       abs({ZSCORE}) > 3 AS detected
FROM enriched WHERE labelled AND has_contract AND amount IS NOT NULL
"""

INJECT_VALUE_OUTLIERS = f"""
WITH {STORE_CTES}
SELECT naics_code, unnest(range(1, 11))::INT AS draw, * EXCLUDE naics_code,
       true AS is_synthetic_anomaly, 'value_outlier_lognormal' AS synthetic_anomaly_type
FROM (
    SELECT naics_code, arg_min(vendor_id, record_id) AS vendor_id,
           arg_min(contract_id, record_id) AS contract_id,
           quantile_cont(amount::DOUBLE, 0.99) AS p99
    FROM enriched WHERE scored AND amount > 0 AND naics_code IS NOT NULL
    GROUP BY naics_code HAVING count(*) >= 100 ORDER BY count(*) DESC, naics_code LIMIT 5
)
"""

INJECT_VENDOR_DUPLICATES = f"""
WITH busiest AS (
    SELECT vendor_id, recipient_name, state, min(record_id) AS record_id
    FROM vendor_dim JOIN procurement_records USING (vendor_id)
    WHERE is_synthetic IS NOT TRUE AND {IS_REAL}
    GROUP BY vendor_id, recipient_name, state ORDER BY count(*) DESC, vendor_id LIMIT 5
),
respellings (rule, was, becomes) AS (
    VALUES (1, 'LLC', 'L.L.C.'), (2, 'INC', 'INC.'), (3, 'CORP', 'CORP.')
)
SELECT b.vendor_id AS original_vendor_id, rule,
       left(replace(b.recipient_name, was, becomes), 500) AS recipient_name,
       left(b.recipient_name, 500) AS recipient_name_raw, state, contract_id,
       total_dollars_obligated AS amount,
       'vendor_duplicate_perturbation' AS synthetic_anomaly_type
FROM busiest b
JOIN procurement_records USING (record_id)
JOIN respellings ON contains(b.recipient_name, was)
"""

REMOVE_INJECTED_ANOMALIES = f"""
WITH gone AS (SELECT record_id FROM procurement_records WHERE is_synthetic_anomaly),
staying AS (SELECT * FROM procurement_records WHERE {IS_REAL})
SELECT 'procurement_records' AS table_name, record_id AS row_id, 'removed' AS outcome FROM gone
UNION ALL
SELECT 'anomaly_flags', flag_id, if(record_id IN (FROM gone), 'cascaded', 'removed')
FROM anomaly_flags WHERE is_synthetic_anomaly OR record_id IN (FROM gone)
UNION ALL
SELECT 'vendor_dim', vendor_id, if(vendor_id IN (SELECT vendor_id FROM staying), 'kept', 'removed')
FROM vendor_dim WHERE is_synthetic
UNION ALL
SELECT 'contract_dim', contract_id,
       if(contract_id IN (SELECT contract_id FROM staying), 'kept', 'removed')
FROM contract_dim WHERE is_synthetic
"""
