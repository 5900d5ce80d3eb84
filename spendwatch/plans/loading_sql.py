"""DuckDB SQL equivalents of the `loading` queries, excluding generated IDs."""

from spendwatch.plans.common_sql import (
    DELIVERY_CTES,
    IS_REAL,
    ZSCORE,
    baselines,
    try_cast_date,
    number,
    null_if_missing,
    strip_whitespace,
)

NULL_HEAVY_COLUMNS = f"""
WITH counts AS (
    SELECT count(*) AS total_rows, count({null_if_missing("COLUMNS(* EXCLUDE (row_seq, source_file))")})
    FROM award_actions
)
SELECT column_name, total_rows, total_rows - filled AS missing_rows,
       CASE WHEN total_rows > 0 THEN missing_rows / total_rows ELSE 0 END AS missing_share,
       missing_share > 0.8 AS null_heavy
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total_rows) INTO NAME column_name VALUE filled)
"""

EXACT_AGENCY_COVERAGE = f"""
WITH {DELIVERY_CTES}
SELECT awarding_agency_name AS awarding_agency, count(*) AS actions,
       count(DISTINCT recipient_name) AS vendors, count(DISTINCT award_id) AS awards
FROM valid GROUP BY ALL
"""

CLEAN_AWARDS = f"""
WITH {DELIVERY_CTES}
SELECT * EXCLUDE source_file RENAME (amount AS total_dollars_obligated) FROM clean
"""

REJECTED_AWARDS = f"""
WITH {DELIVERY_CTES}
SELECT a.row_seq, a.source_file,
       CASE WHEN {null_if_missing("a.recipient_name")} IS NULL THEN 'missing_name'
            WHEN {null_if_missing("total_dollars_obligated")} IS NULL THEN 'missing_amount'
            WHEN {number("total_dollars_obligated")} IS NULL THEN 'bad_amount'
            WHEN {number("total_dollars_obligated")} < 1 THEN 'below_minimum'
            WHEN {null_if_missing("contract_award_unique_key")} IS NULL THEN 'missing_key'
            ELSE 'duplicate_award' END AS reason,
       CASE WHEN reason = 'duplicate_award' THEN kept.row_seq END AS kept_row_seq,
       contract_award_unique_key, a.recipient_name, total_dollars_obligated
FROM award_actions a LEFT JOIN clean kept ON kept.award_id = left(contract_award_unique_key, 200)
WHERE a.row_seq NOT IN (SELECT row_seq FROM clean)
"""

DEDUP_AWARDS_BY_CHUNK = f"""
WITH {DELIVERY_CTES},
chunks AS (
    SELECT row_seq,
           (row_number() OVER (PARTITION BY source_file ORDER BY row_seq) - 1) // 10000 + 1
               AS chunk_no
    FROM award_actions
)
SELECT source_file, chunk_no, award_id, min(row_seq) AS row_seq,
       arg_min(amount, row_seq) AS amount, count(*) AS valid_actions
FROM valid JOIN chunks USING (row_seq) GROUP BY source_file, chunk_no, award_id
"""

LOAD_REPORT = f"""
WITH {DELIVERY_CTES},
debuts AS (SELECT min(row_seq) AS row_seq FROM clean GROUP BY recipient_name)
SELECT a.source_file, count(*) AS rows_read, count(*) - count(v.row_seq) AS rows_invalid,
       count(v.row_seq) - count(c.row_seq) AS rows_duplicate, count(c.row_seq) AS records_loaded,
       100.0 * records_loaded / rows_read AS retention_pct,
       coalesce(sum(c.amount), 0) AS loaded_amount, count(d.row_seq) AS new_vendors
FROM award_actions a
LEFT JOIN valid v ON v.row_seq = a.row_seq
LEFT JOIN clean c ON c.row_seq = a.row_seq
LEFT JOIN debuts d ON d.row_seq = a.row_seq
GROUP BY a.source_file
"""

RESOLVE_RECORD_KEYS = f"""
WITH {DELIVERY_CTES}
SELECT row_seq, min(vendor_id) AS vendor_id, min(contract_id) AS contract_id,
       amount AS total_dollars_obligated, current_total_value_of_award AS current_total_value,
       potential_total_value_of_award AS potential_total_value,
       'award feed' AS dataset_source, false AS is_synthetic_anomaly
FROM clean JOIN vendor_dim USING (recipient_name) JOIN contract_dim USING (award_id)
GROUP BY ALL
"""

UPSERT_VENDORS = f"""
WITH {DELIVERY_CTES}
SELECT false AS is_new, vendor_id AS source_id, recipient_name, recipient_name_raw, state,
       country, is_synthetic
FROM vendor_dim
UNION ALL
SELECT true, row_seq, recipient_name, left(recipient_name_raw, 500),
       nullif(recipient_state_code, ''), 'United States', false
FROM clean
WHERE row_seq IN (SELECT min(row_seq) FROM clean GROUP BY recipient_name)
  AND recipient_name NOT IN (SELECT recipient_name FROM vendor_dim)
"""

UPSERT_CONTRACTS = f"""
WITH {DELIVERY_CTES}
SELECT false AS is_new, contract_id AS source_id, * EXCLUDE (contract_id, is_synthetic, created_at)
FROM contract_dim
UNION ALL
SELECT true, row_seq, award_id, left(award_id_piid, 200), left(awarding_agency_name, 300),
       left(funding_agency_name, 300), left(award_type, 200), naics_code,
       left(naics_description, 500), period_of_performance_start_date,
       period_of_performance_current_end_date, award_day_of_year, award_month, fiscal_year
FROM clean ANTI JOIN contract_dim USING (award_id)
"""

MERGE_AWARDS_INTO_STORE = f"""
WITH {DELIVERY_CTES},
merged AS (
    SELECT false AS is_new, record_id AS source_id, 'id ' || v.vendor_id AS vendor,
           recipient_name, award_id, naics_code, total_dollars_obligated AS amount,
           {IS_REAL} AS is_real, c.contract_id IS NOT NULL AS has_contract
    FROM procurement_records r
    LEFT JOIN vendor_dim v ON v.vendor_id = r.vendor_id
    LEFT JOIN contract_dim c ON c.contract_id = r.contract_id
    UNION ALL
    SELECT true, row_seq, coalesce('id ' || v.vendor_id, 'name ' || recipient_name),
           recipient_name, award_id,
           CASE WHEN c.contract_id IS NULL THEN clean.naics_code ELSE c.naics_code END,
           amount, true, true
    FROM clean
    LEFT JOIN (SELECT recipient_name, min(vendor_id) AS vendor_id FROM vendor_dim GROUP BY ALL) v
        USING (recipient_name)
    LEFT JOIN (SELECT DISTINCT ON (award_id) * FROM contract_dim ORDER BY award_id, contract_id) c
        USING (award_id)
),
scored AS (SELECT * FROM merged WHERE is_real AND has_contract AND amount IS NOT NULL)
SELECT is_new, source_id, recipient_name, award_id, m.naics_code, amount,
       CASE WHEN vendor IS NOT NULL THEN count(*) FILTER (is_real) OVER (PARTITION BY vendor) END
           AS vendor_frequency,
       CASE WHEN is_real AND has_contract AND amount IS NOT NULL THEN {ZSCORE} END AS zscore
FROM merged m LEFT JOIN {baselines("scored")} b ON b.naics_code IS NOT DISTINCT FROM m.naics_code
"""

LOAD_AWARDS_SAMPLE = f"""
WITH {DELIVERY_CTES},
taken AS (
    SELECT row_seq FROM award_actions
    WHERE source_file = (SELECT min(source_file) FROM award_actions) ORDER BY row_seq LIMIT 50000
),
kept AS (
    SELECT DISTINCT ON (award_id) * FROM valid SEMI JOIN taken USING (row_seq)
    ORDER BY award_id, row_seq
),
sizeable AS (
    SELECT naics_code FROM kept WHERE naics_code IS NOT NULL GROUP BY ALL HAVING count(*) >= 10
),
busiest AS (SELECT recipient_name AS n FROM kept GROUP BY n ORDER BY count(*) DESC, n LIMIT 3),
variants AS (
    SELECT unnest([if(contains(n, 'LLC'), replace(n, 'LLC', 'L.L.C.'), n || ' II'),
                   if(contains(n, 'INC'), replace(n, 'INC', 'INC.'), n || ' CO')]) AS spelling
    FROM busiest
)
SELECT (SELECT count(*) FROM taken) AS rows_read, count(*) AS real_records,
       count(DISTINCT recipient_name) AS real_vendors,
       (SELECT 5 * least(count(*), 5) FROM sizeable) AS value_outliers,
       (SELECT count(*) FROM variants WHERE length(spelling) <= 500) AS vendor_duplicates,
       count(*) FILTER ({ZSCORE} > 3) AS price_outliers
FROM kept JOIN {baselines("kept")} b ON b.naics_code IS NOT DISTINCT FROM kept.naics_code
"""


def _date_parse_exprs(column: str) -> list[str]:
    """Return SQL expressions that parse a raw column as an ISO, month-first and compact date."""
    patterns = {"%m/%d/%Y": "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%Y%m%d": "[0-9]{8}"}
    fallback_exprs = (
        f"try_strptime(regexp_extract({strip_whitespace(column)}, '^({pattern})([ T]|$)', 1), '{fmt}')::DATE"
        for fmt, pattern in patterns.items()
    )
    return [
        try_cast_date(column),
        *(f"(CASE WHEN year({expr}) > 0 THEN {expr} END)" for expr in fallback_exprs),
    ]


def _coalesce_date_formats(column: str) -> str:
    return f"coalesce({', '.join(_date_parse_exprs(f'a.{column}'))}) AS {column}"


_ISO, _MONTH_FIRST, _COMPACT = _date_parse_exprs("a.action_date")

PARSE_AWARD_DATES = f"""
SELECT *, dayofyear(action_date)::INT AS award_day_of_year, month(action_date)::INT AS award_month,
       coalesce(award_day_of_year BETWEEN 243 AND 273, false) AS yearend
FROM (
    SELECT row_seq, {_coalesce_date_formats("action_date")}, {_coalesce_date_formats("period_of_performance_start_date")},
           {_coalesce_date_formats("period_of_performance_current_end_date")},
           CASE WHEN {_ISO} IS NOT NULL THEN 'iso'
                WHEN {_MONTH_FIRST} IS NOT NULL THEN 'month_first'
                WHEN {_COMPACT} IS NOT NULL THEN 'compact'
                WHEN {null_if_missing("a.action_date")} IS NULL THEN 'missing'
                ELSE 'junk' END AS action_date_format
    FROM award_actions a)
"""
