"""DuckDB SQL expressions and CTEs shared by the `*_sql` modules."""

_NULL_TOKENS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def null_if_missing(expr: str) -> str:
    """Return SQL that replaces missing-value tokens in a raw field with null."""
    return f"(CASE WHEN {expr} NOT IN {_NULL_TOKENS} THEN {expr} END)"


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def upper(expr: str) -> str:
    """Return SQL that uppercases a string.

    DuckDB maps characters one-to-one, so common multi-character mappings are handled explicitly.
    """
    return f"upper(replace(replace(replace({expr}, 'ß', 'SS'), 'ﬁ', 'FI'), 'ﬂ', 'FL'))"


def number(expr: str) -> str:
    """Return SQL that parses a raw field as an unrounded decimal, or null if invalid."""
    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    value = f"TRY_CAST(regexp_extract({strip_whitespace(expr)}, '{pattern}') AS DECIMAL(38,20))"
    return f"(CASE WHEN abs({value}) < 9999999999999999.995 THEN {value} END)"


def cast_amount(expr: str) -> str:
    """Return SQL that parses a raw field as an amount rounded to two decimal places."""
    return f"round({number(expr)}, 2)::DECIMAL(18,2)"


def try_cast_date(expr: str) -> str:
    """Return SQL that parses a raw field as an ISO date, or null if invalid."""
    date_str = f"regexp_extract({strip_whitespace(expr)}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})([ T]|$)', 1)"
    return f"(CASE WHEN {date_str} >= '0001' THEN TRY_CAST({date_str} AS DATE) END)"


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Return SQL for a ratio rounded half away from zero using integer arithmetic."""
    dividend = f"(({numerator}) * 1000000)::HUGEINT * {10**decimals}"
    divisor = f"(nullif({denominator}, 0)::HUGEINT * 1000000)"
    return f"(sign({dividend}) * ((2 * abs({dividend}) + {divisor}) // (2 * {divisor})) / 1e{decimals})"


def baselines(relation: str) -> str:
    """Return a subquery for the mean `mu` and standard deviation `sigma` of `amount` by category."""
    return f"""(
        SELECT naics_code, sum(amount) / count(*) AS mu,
               CASE WHEN min(amount) < max(amount) THEN stddev_samp(amount)
                    WHEN count(*) > 1 THEN 0 END AS sigma,
               {rounded_ratio("sum(amount)", "count(*)", 2)} AS mu_cents
        FROM {relation} GROUP BY naics_code)"""


ZSCORE = "(CASE WHEN sigma > 0 THEN round((amount - mu) / sigma, 4) + 0.0 ELSE 0 END)"

IS_REAL = "is_synthetic_anomaly IS NOT TRUE"

# Defines `valid` (valid actions with typed columns) and `clean` (the first valid action per award).
DELIVERY_CTES = f"""
valid AS (
    SELECT left(contract_award_unique_key, 200) AS award_id, row_seq,
           {null_if_missing("award_id_piid")} AS award_id_piid,
           left({upper(strip_whitespace("recipient_name"))}, 500) AS recipient_name,
           {strip_whitespace(null_if_missing("recipient_name_raw"))} AS recipient_name_raw,
           left({upper(strip_whitespace(null_if_missing("recipient_state_code")))}, 2) AS recipient_state_code,
           {cast_amount("total_dollars_obligated")} AS amount,
           {cast_amount("current_total_value_of_award")} AS current_total_value_of_award,
           {cast_amount("potential_total_value_of_award")} AS potential_total_value_of_award,
           {try_cast_date("a.action_date")} AS action_date,
           {try_cast_date("period_of_performance_start_date")} AS period_of_performance_start_date,
           {try_cast_date("period_of_performance_current_end_date")}
               AS period_of_performance_current_end_date,
           dayofyear({try_cast_date("a.action_date")})::INT AS award_day_of_year,
           month({try_cast_date("a.action_date")})::INT AS award_month,
           coalesce(TRY_CAST(trunc({number("action_date_fiscal_year")}) AS INT), 2023)
               AS fiscal_year,
           {strip_whitespace(null_if_missing("awarding_agency_name"))} AS awarding_agency_name,
           {strip_whitespace(null_if_missing("funding_agency_name"))} AS funding_agency_name,
           {null_if_missing("award_type")} AS award_type,
           left({strip_whitespace(null_if_missing("naics_code"))}, 6) AS naics_code,
           {null_if_missing("naics_description")} AS naics_description,
           source_file
    FROM award_actions a
    WHERE {null_if_missing("contract_award_unique_key")} IS NOT NULL
      AND {null_if_missing("a.recipient_name")} IS NOT NULL
      AND {number("total_dollars_obligated")} >= 1
),
clean AS (SELECT * FROM valid WHERE row_seq IN (SELECT min(row_seq) FROM valid GROUP BY award_id))
"""

# Defines `baseline`, `frequency`, `enriched` (all records), `usable` and `spending`.
STORE_CTES = f"""
priced AS (
    SELECT naics_code, total_dollars_obligated AS amount
    FROM procurement_records JOIN contract_dim USING (contract_id)
    WHERE {IS_REAL} AND total_dollars_obligated IS NOT NULL
),
baseline AS {baselines("priced")},
frequency AS (
    SELECT v.vendor_id, count(r.record_id) AS vendor_frequency
    FROM vendor_dim v LEFT JOIN procurement_records r ON r.vendor_id = v.vendor_id AND {IS_REAL}
    GROUP BY v.vendor_id
),
enriched AS (
    SELECT r.*, r.total_dollars_obligated AS amount, r.is_synthetic_anomaly IS TRUE AS labelled,
           c.* EXCLUDE (contract_id, is_synthetic, created_at),
           v.recipient_name, v.state, f.vendor_frequency,
           c.contract_id IS NOT NULL AS has_contract, v.vendor_id IS NOT NULL AS has_vendor,
           has_contract AND NOT labelled AND amount IS NOT NULL AS scored,
           CASE WHEN scored THEN mu_cents END AS category_mean,
           CASE WHEN scored THEN round(sigma + 1e-10, 2) END AS category_std,
           CASE WHEN scored THEN {ZSCORE} END AS zscore, mu, sigma
    FROM procurement_records r
    LEFT JOIN contract_dim c ON c.contract_id = r.contract_id
    LEFT JOIN vendor_dim v ON v.vendor_id = r.vendor_id
    LEFT JOIN frequency f ON f.vendor_id = r.vendor_id
    LEFT JOIN baseline b ON b.naics_code IS NOT DISTINCT FROM c.naics_code
),
usable AS (SELECT * FROM enriched WHERE amount > 0 AND has_vendor AND has_contract),
spending AS (SELECT * FROM usable WHERE NOT labelled)
"""

# Aggregate expressions over flags: counts by analyst feedback status and the actionability rate.
VERDICT_COUNTS = f"""
    count(*) FILTER (analyst_feedback = 'actionable') AS actionable,
    count(*) FILTER (analyst_feedback = 'not_actionable') AS not_actionable,
    count(*) FILTER (analyst_feedback = 'pending') AS pending,
    count(*) FILTER (analyst_feedback <> 'pending') AS reviewed,
    {rounded_ratio("100 * actionable", "reviewed", 1)} AS actionability_rate_pct
"""

# Defines `winners`: the latest valid feedback event for each flag.
LATEST_VERDICTS_CTE = """
winners AS (
    SELECT * FROM feedback_events
    WHERE feedback IN ('actionable', 'not_actionable', 'pending')
    QUALIFY row_number() OVER (
        PARTITION BY flag_id ORDER BY submitted_at DESC NULLS LAST, event_id DESC) = 1
)
"""
