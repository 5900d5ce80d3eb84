"""DuckDB SQL equivalents of the `profiling` queries."""

from spendwatch.plans.common_sql import STORE_CTES


def _histogram(query: str, bins: int, unit: int = 1) -> str:
    """Build histogram SQL for column `v` of `query`, dividing the bin edges by `unit`."""
    return f"""(
        WITH points AS ({query}),
        span AS (
            SELECT min(v) - if(min(v) = max(v), {unit} / 2, 0) AS low,
                   max(v) + if(min(v) = max(v), {unit} / 2, 0) AS high
            FROM points HAVING count(*) > 0
        ),
        slots AS (SELECT unnest(range(1, {bins} + 1))::INT AS bin, low, high FROM span)
        SELECT bin, (low + (high - low) * (bin - 1) / {bins}) / {unit} AS bin_low,
               (low + (high - low) * bin / {bins}) / {unit} AS bin_high, count(v) AS records
        FROM slots LEFT JOIN points
          ON (v - low) * {bins} >= (high - low) * (bin - 1)
         AND ((v - low) * {bins} < (high - low) * bin OR bin = {bins})
        GROUP BY bin, low, high
    )"""


def _top_agencies(by: str) -> str:
    return f"""
    WITH {STORE_CTES},
    totals AS (
        SELECT awarding_agency, count(*) AS records, sum(amount) AS total_spend
        FROM spending WHERE awarding_agency IS NOT NULL GROUP BY awarding_agency
    )
    SELECT (row_number() OVER (ORDER BY {by} DESC, awarding_agency))::INT AS position, *,
           total_spend / 1e9 AS spend_billions, count(*) OVER () AS total_agencies
    FROM totals QUALIFY position <= 15
    """


PROFILE_SPENDING = f"""
WITH {STORE_CTES}
SELECT count(*) AS records, count(DISTINCT recipient_name) AS vendor_names,
       count(*) FILTER (zscore > 3) AS price_outliers,
       100.0 * price_outliers / nullif(records, 0) AS price_outlier_pct,
       count(*) FILTER (award_day_of_year BETWEEN 243 AND 273) AS yearend_records,
       100.0 * yearend_records / nullif(records, 0) AS yearend_pct,
       (SELECT awarding_agency FROM spending WHERE awarding_agency IS NOT NULL
        GROUP BY awarding_agency ORDER BY count(*) DESC, awarding_agency LIMIT 1) AS top_agency
FROM spending
"""

SORTED_AMOUNTS = (
    f"WITH {STORE_CTES} SELECT amount::DOUBLE AS amount FROM spending ORDER BY amount"
)

_PERCENTILES = ", ".join(
    f"quantile_cont(amount::DOUBLE, 0.{p}) AS p{p}" for p in (25, 50, 75, 90, 95, 99)
)

AMOUNT_STATISTICS = f"""
WITH {STORE_CTES}
SELECT count(*) AS records, avg(amount) AS mean_amount, stddev_samp(amount) AS std_amount,
       min(amount) AS min_amount, {_PERCENTILES}, max(amount) AS max_amount
FROM spending
"""

AMOUNT_HISTOGRAM = f"""
WITH {STORE_CTES},
capped AS (
    SELECT least(amount::DOUBLE, quantile_cont(amount::DOUBLE, 0.99) OVER ()) AS x FROM spending
)
SELECT *, (SELECT avg(x) FROM capped) AS capped_mean,
       (SELECT median(x) FROM capped) AS capped_median
FROM {_histogram("SELECT ln(1 + x) AS v FROM capped", 60)}
"""

_CLIPPED = "SELECT round(least(greatest(zscore, -5), 15) * 10000) AS v FROM spending"

ZSCORE_HISTOGRAM = (
    f"WITH {STORE_CTES} SELECT * FROM {_histogram(_CLIPPED, 80, unit=10000)}"
)

ZSCORE_BANDS = f"""
WITH {STORE_CTES},
counts AS (
    SELECT count(*) AS total, count(*) FILTER (zscore BETWEEN -3 AND 3) AS normal,
           count(*) FILTER (zscore BETWEEN 3 AND 5) AS mild,
           count(*) FILTER (zscore BETWEEN 5 AND 10) AS moderate,
           count(*) FILTER (zscore > 10) AS extreme, mild + moderate + extreme AS outliers
    FROM spending
)
SELECT band, records, 100.0 * records / nullif(total, 0) AS pct
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total) INTO NAME band VALUE records)
"""

TOP_VENDORS = f"""
WITH {STORE_CTES}
SELECT (row_number() OVER (ORDER BY count(*) DESC, recipient_name))::INT AS position,
       recipient_name, count(*) AS records
FROM spending GROUP BY recipient_name ORDER BY position LIMIT 20
"""

VENDOR_FREQUENCY_PROFILE = f"""
WITH {STORE_CTES}, counts AS (SELECT count(*) AS n FROM spending GROUP BY recipient_name)
SELECT * RENAME (records AS names), (SELECT count(*) FROM counts) AS total_names,
       (SELECT avg(n) FROM counts) AS mean_records,
       (SELECT median(n::DOUBLE) FROM counts) AS median_records,
       (SELECT max(n) FROM counts) AS max_records
FROM {_histogram("SELECT least(n, 100) AS v FROM counts", 50)}
"""

TOP_AGENCIES = _top_agencies(by="records")

TOP_SPENDING_AGENCIES = _top_agencies(by="total_spend")

AWARDS_BY_DAY = f"""
WITH {STORE_CTES}
SELECT award_day_of_year, count(*) AS records FROM spending
WHERE award_day_of_year IS NOT NULL GROUP BY award_day_of_year
"""

AWARDS_BY_MONTH = f"""
WITH {STORE_CTES}
SELECT m::INT AS award_month, count(award_day_of_year) AS records
FROM range(1, 13) months (m) LEFT JOIN spending ON spending.award_month = m GROUP BY m
"""

YEAREND_SHARE = f"""
WITH {STORE_CTES}
SELECT count(award_day_of_year) AS dated_records,
       count(*) FILTER (award_day_of_year BETWEEN 243 AND 273) AS yearend_records,
       100.0 * yearend_records / nullif(dated_records, 0) AS yearend_pct
FROM spending
"""

_REAL_VALUES = """SELECT ln(1 + least(x, quantile_cont(x, 0.999) OVER ())) AS v
                  FROM positive WHERE NOT labelled"""

REAL_VS_SYNTHETIC_DENSITY = f"""
WITH positive AS (
    SELECT total_dollars_obligated::DOUBLE AS x, is_synthetic_anomaly IS TRUE AS labelled
    FROM procurement_records WHERE total_dollars_obligated > 0
)
SELECT *, records / (sum(records) OVER (PARTITION BY series) * (bin_high - bin_low)) AS density
FROM (
    SELECT 'real' AS series, * FROM {_histogram(_REAL_VALUES, 60)}
    UNION ALL
    SELECT 'synthetic', *
    FROM {_histogram("SELECT ln(1 + x) AS v FROM positive WHERE labelled", 20)}
)
"""

SYNTHETIC_TYPE_COUNTS = """
SELECT synthetic_anomaly_type, count(*) AS records FROM procurement_records
WHERE is_synthetic_anomaly AND total_dollars_obligated > 0 AND synthetic_anomaly_type IS NOT NULL
GROUP BY synthetic_anomaly_type
"""
