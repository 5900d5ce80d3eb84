"""DuckDB reference queries for `vendors`. Names are matched by brute-force pairwise comparison."""

from spendwatch.plans.common_sql import IS_REAL, STORE_CTES, upper

_VENDOR_TOTAL_CTES = f"""
current_flags AS (
    SELECT record_id, min(isolation_forest_score) AS score, true AS flagged,
           bool_or(analyst_feedback = 'pending') AS pending
    FROM anomaly_flags WHERE model_version = 'v1.0' GROUP BY record_id
),
totals AS (
    SELECT vendor_id, recipient_name, state, is_synthetic, count(record_id) AS records,
           coalesce(sum(total_dollars_obligated), 0) AS total_obligated,
           count(flagged) AS flagged_records, count(*) FILTER (pending) AS pending_records,
           coalesce(sum(total_dollars_obligated) FILTER (flagged), 0) AS flagged_amount,
           min(score) AS lowest_score
    FROM vendor_dim
    LEFT JOIN (FROM procurement_records WHERE {IS_REAL}) USING (vendor_id)
    LEFT JOIN current_flags USING (record_id)
    GROUP BY ALL
)
"""

VENDOR_SEARCH = f"""
WITH {_VENDOR_TOTAL_CTES}
SELECT vendor_id, recipient_name, state, records, total_obligated, flagged_records, pending_records
FROM totals WHERE is_synthetic IS NOT TRUE AND recipient_name ILIKE '%marine%'
"""

TOP_FLAGGED_VENDORS = f"""
WITH {_VENDOR_TOTAL_CTES}
SELECT (row_number() OVER (ORDER BY flagged_records DESC, vendor_id))::INT AS position,
       vendor_id, recipient_name, records, flagged_records, flagged_amount, lowest_score
FROM totals WHERE flagged_records > 0 QUALIFY position <= 20
"""

# DuckDB's `levenshtein` counts bytes, so first map each distinct character to a single byte.
_PAIR_CTES = rf"""
spelled AS (
    SELECT vendor_id, recipient_name,
           regexp_replace({upper("recipient_name")}, '[^\p{{L}}\p{{Nd}}]', '', 'g') AS letters
    FROM vendor_dim WHERE letters <> ''
),
alphabet AS (
    SELECT string_agg(letter, '' ORDER BY code) AS wide,
           string_agg(chr(code::INT), '' ORDER BY code) AS narrow
    FROM (SELECT letter, row_number() OVER (ORDER BY letter) AS code
          FROM (SELECT DISTINCT unnest(regexp_extract_all(letters, '.')) AS letter FROM spelled))
),
texts AS MATERIALIZED (
    SELECT vendor_id, recipient_name,
           translate(letters, (SELECT wide FROM alphabet), (SELECT narrow FROM alphabet)) AS t
    FROM spelled
),
pairs AS MATERIALIZED (
    SELECT a.vendor_id AS vendor_id_a, b.vendor_id AS vendor_id_b, a.recipient_name AS name_a,
           b.recipient_name AS name_b, levenshtein(a.t, b.t)::INT AS distance,
           1 - distance / greatest(length(a.t), length(b.t)) AS similarity
    FROM texts a JOIN texts b ON length(b.t) BETWEEN length(a.t) - 2 AND length(a.t) + 2
    WHERE a.vendor_id < b.vendor_id AND distance <= 2
)
"""

_CLUSTER_CTES = f"""
{_PAIR_CTES},
links AS (
    SELECT unnest([vendor_id_a, vendor_id_b]) AS here, unnest([vendor_id_b, vendor_id_a]) AS there
    FROM pairs
),
reach (vendor_id, other) AS (
    SELECT vendor_id, vendor_id FROM vendor_dim
    UNION SELECT vendor_id, there FROM reach JOIN links ON here = other
),
clusters AS (SELECT vendor_id, min(other) AS cluster_id FROM reach GROUP BY vendor_id)
"""

SIMILAR_VENDOR_PAIRS = f"WITH {_PAIR_CTES} SELECT * FROM pairs"

RECORD_NAME_SIMILARITY = f"""
WITH {STORE_CTES}, {_PAIR_CTES},
partners AS (SELECT unnest([vendor_id_a, vendor_id_b]) AS vendor_id, similarity FROM pairs)
SELECT record_id, labelled, coalesce(max(similarity), 0) AS name_similarity
FROM usable LEFT JOIN partners USING (vendor_id) GROUP BY ALL
"""

VENDOR_NAME_CLUSTERS = f"""
WITH RECURSIVE {_CLUSTER_CTES},
totals AS (
    SELECT cluster_id, count(DISTINCT vendor_id) AS cluster_size,
           count(record_id) AS cluster_records,
           coalesce(sum(total_dollars_obligated), 0) AS cluster_obligated
    FROM clusters LEFT JOIN (FROM procurement_records WHERE {IS_REAL}) USING (vendor_id)
    GROUP BY cluster_id
)
SELECT * FROM clusters JOIN totals USING (cluster_id)
"""

NAME_VARIANT_AWARDS = f"""
WITH RECURSIVE {STORE_CTES}, {_CLUSTER_CTES}
SELECT cluster_id, fiscal_year, award_month, count(DISTINCT contract_id) AS contract_count,
       count(DISTINCT recipient_name) AS name_count, sum(amount) AS total_obligated
FROM spending JOIN clusters USING (vendor_id)
WHERE fiscal_year IS NOT NULL AND award_month IS NOT NULL
GROUP BY ALL HAVING contract_count >= 3 AND name_count >= 2
"""
