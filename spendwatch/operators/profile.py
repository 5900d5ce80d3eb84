"""Data profiling tables for exploratory analysis of spending.

Unless stated otherwise, `spending` is `Star.real_spending` with the columns that the function
uses. Functions that take `amounts` or `zscores` scan them several times, so pass a checkpoint.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    log1p,
    map_from_arrays,
    percentile_approx,
    try_divide,
)

from spendwatch import rules
from spendwatch.functions.arithmetic import sum_amounts, percent, sample_stddev
from spendwatch.functions.predicates import is_labelled, is_yearend
from spendwatch.operators.frames import (
    explode_rows,
    concat_columns,
    union_all,
    with_totals,
)
from spendwatch.operators.histogram import count_by_bucket, compute_histogram
from spendwatch.operators.quantiles import (
    SKETCH_ACCURACY,
    OrderStatistics,
    exact_quantiles,
    exact_quantiles_by,
)
from spendwatch.operators.ranking import top_n
from spendwatch.schema import AMOUNT, ZSCORE
from spendwatch.sources import scratch

PROFILE_INPUTS = (
    ZSCORE,
    "recipient_name",
    "awarding_agency",
    "award_day_of_year",
    "award_month",
)

PERCENTILES = (25, 50, 75, 90, 95, 99)

# Anomaly levels by z-score. Bounds are inclusive, so exactly 3 or 5 falls into two bands.
ZSCORE_BANDS = {
    "normal": "z BETWEEN -3 AND 3",
    "mild": "z BETWEEN 3 AND 5",
    "moderate": "z BETWEEN 5 AND 10",
    "extreme": "z > 10",
}

# Series in the density comparison, as (name, cap quantile, number of bins).
DENSITY_SERIES = (("real", 0.999, 60), ("synthetic", 1.0, 20))


def amount_statistics(amounts: DataFrame) -> DataFrame:
    """Return one row with the count, mean, sample stddev, min, max and exact percentiles."""
    stats = exact_quantiles(amounts, AMOUNT, [p / 100 for p in PERCENTILES])
    return amounts.agg(
        count("*").alias("records"),
        expr(f"avg(double({AMOUNT})) AS mean_amount"),
        sample_stddev(AMOUNT).alias("std_amount"),
        F.min(AMOUNT).alias("min_amount"),
        *(_quantile(stats, p / 100).alias(f"p{p}") for p in PERCENTILES),
        F.max(AMOUNT).alias("max_amount"),
    )


def estimate_percentiles(spending: DataFrame) -> DataFrame:
    """Estimate `PERCENTILES` with a one-pass sketch and add the exact maximum as percentile 100."""
    amount = col(AMOUNT).cast("double")
    approx_percentiles = percentile_approx(
        amount, [p / 100 for p in PERCENTILES], SKETCH_ACCURACY
    )
    with_maximum = array_append(approx_percentiles, F.max(amount))
    estimates = map_from_arrays(lit([*PERCENTILES, 100]), with_maximum)
    return (
        spending.agg(count("*").alias("records"), estimates.alias("estimates"))
        .selectExpr("records", "explode(estimates) AS (percentile, estimate)")
        .select("percentile", "records", "estimate")
    )


def amount_histogram(
    amounts: DataFrame, cap_quantile: float = 0.99, bins: int = 60
) -> DataFrame:
    """Return a histogram of ln(1 + amount) capped at a quantile, with capped mean and median."""
    capped_stats = _cap_at_quantile(
        exact_quantiles(amounts, AMOUNT, [0.5, cap_quantile]), cap_quantile
    )
    cap = _quantile(capped_stats, 1.0)
    mean = amounts.agg(avg(least(col(AMOUNT).cast("double"), cap)).alias("capped_mean"))
    return with_totals(_log_histogram(amounts, capped_stats, bins), mean).withColumn(
        "capped_median", _quantile(capped_stats, 0.5)
    )


def amount_densities(records: DataFrame) -> DataFrame:
    """Return the densities of ln(1 + amount) for real and synthetic `records`, each with area 1."""
    series = is_labelled().cast("int")
    positive_df = records.filter(f"{AMOUNT} > 0")
    cap_quantiles = [cap_quantile for _, cap_quantile, _ in DENSITY_SERIES]
    stats_by_series = exact_quantiles_by(positive_df, series, AMOUNT, cap_quantiles)

    def compute_density(
        series_id: int, name: str, cap_quantile: float, bins: int
    ) -> DataFrame:
        capped_stats = _cap_at_quantile(stats_by_series.get(series_id), cap_quantile)
        area = expr("bin_high - bin_low") * (capped_stats.count if capped_stats else 0)
        return _log_histogram(
            positive_df.filter(series == series_id), capped_stats, bins
        ).select(
            lit(name).alias("series"), "*", try_divide("records", area).alias("density")
        )

    return union_all(
        compute_density(i, *settings) for i, settings in enumerate(DENSITY_SERIES)
    )


def label_counts(records: DataFrame) -> DataFrame:
    """Count the synthetic `records` with a positive amount by anomaly type."""
    anomalies = records.filter(f"{AMOUNT} > 0 AND synthetic_anomaly_type IS NOT NULL")
    return _count_by(anomalies.filter(is_labelled()), "synthetic_anomaly_type")


def zscore_histogram(
    zscores: DataFrame, clip: tuple[float, float] = (-5.0, 15.0), bins: int = 80
) -> DataFrame:
    """Return a histogram of the z-scores, clipped to the `clip` range."""
    clipped = least(greatest(ZSCORE, lit(clip[0])), lit(clip[1]))
    low, high = zscores.agg(F.min(clipped), F.max(clipped)).first()
    return compute_histogram(
        zscores, clipped, bins, None if low is None else (low, high), decimals=4
    )


def zscore_bands(spending: DataFrame) -> DataFrame:
    """Return the record count and percentage per band. `outliers` sums all bands but `normal`."""
    counts = spending.selectExpr(f"{ZSCORE} AS z").selectExpr(
        "count(*) AS total",
        *(
            f"count_if({condition}) AS {band}"
            for band, condition in ZSCORE_BANDS.items()
        ),
    )
    bands = explode_rows(
        {"band": band, "records": col(band)} for band in (*ZSCORE_BANDS, "outliers")
    )
    return (
        counts.withColumn("outliers", expr("mild + moderate + extreme"))
        .select("total", bands)
        .select("band", "records", percent(col("records"), col("total")).alias("pct"))
    )


def top_vendors(spending: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top `limit` vendor names by record count."""
    return top_n(
        _count_by(spending, "recipient_name"), limit, desc("records"), "recipient_name"
    )


def vendor_frequency_profile(
    spending: DataFrame, cap: int = 100, bins: int = 50
) -> DataFrame:
    """Return a capped histogram of records per vendor name, with uncapped summary statistics."""
    counts = scratch.checkpoint(
        _count_by(spending, "recipient_name").selectExpr("records AS n")
    )
    stats = exact_quantiles(counts, "n", [0.5])
    bounds = (min(stats.minimum, cap), min(stats.maximum, cap)) if stats else None
    totals = counts.agg(
        count("*").alias("total_names"),
        avg("n").alias("mean_records"),
        _quantile(stats, 0.5).alias("median_records"),
        F.max("n").alias("max_records"),
    )
    histogram = compute_histogram(counts, col("n"), bins, bounds, decimals=0)
    return with_totals(histogram.withColumnRenamed("records", "names"), totals)


def top_agencies(
    spending: DataFrame, limit: int = 15, by: str = "records"
) -> DataFrame:
    """Return the top `limit` non-null agencies by `records` or `total_spend`, with the agency count."""
    totals = scratch.checkpoint(
        spending.filter("awarding_agency IS NOT NULL")
        .groupBy("awarding_agency")
        .agg(count("*").alias("records"), sum_amounts(AMOUNT).alias("total_spend"))
        .withColumn("spend_billions", expr("double(total_spend) / 1e9"))
    )
    top_df = top_n(totals, limit, desc(by), "awarding_agency")
    return with_totals(top_df, totals.selectExpr("count(*) AS total_agencies"))


def awards_by_day(spending: DataFrame) -> DataFrame:
    """Count records by day of year across all years. Days without records are omitted."""
    return _count_by(
        spending.filter("award_day_of_year IS NOT NULL"), "award_day_of_year"
    )


def awards_by_month(spending: DataFrame) -> DataFrame:
    """Count dated records for each of the twelve months across all years."""
    dated_df = spending.filter("award_day_of_year IS NOT NULL")
    return count_by_bucket(dated_df, col("award_month"), 12, "award_month")


def yearend_share(spending: DataFrame) -> DataFrame:
    """Return one row with the count and percentage of dated records in the last fiscal month."""
    dated_count = count("award_day_of_year")
    yearend_count = count_if(is_yearend())
    return spending.agg(
        dated_count.alias("dated_records"),
        yearend_count.alias("yearend_records"),
        percent(yearend_count, dated_count).alias("yearend_pct"),
    )


def key_findings(spending: DataFrame) -> DataFrame:
    """Summarize counts, high-price outliers, year-end awards and the top agency in one row."""
    record_count = count("*")
    yearend_count = count_if(is_yearend())
    outlier_count = count_if(col(ZSCORE) > rules.ZSCORE_THRESHOLD)
    agency_counts = _count_by(
        spending.filter("awarding_agency IS NOT NULL"), "awarding_agency"
    )
    return concat_columns(
        spending.agg(
            record_count.alias("records"),
            count_distinct("recipient_name").alias("vendor_names"),
            outlier_count.alias("price_outliers"),
            percent(outlier_count, record_count).alias("price_outlier_pct"),
            yearend_count.alias("yearend_records"),
            percent(yearend_count, record_count).alias("yearend_pct"),
        ),
        agency_counts.selectExpr(
            "min_by(awarding_agency, (-records, awarding_agency)) AS top_agency"
        ),
    )


def _count_by(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(count("*").alias("records"))


def _quantile(stats: OrderStatistics | None, probability: float) -> Column:
    return lit(stats.quantile(probability) if stats else None).cast("double")


def _cap_at_quantile(
    stats: OrderStatistics | None, cap_quantile: float
) -> OrderStatistics | None:
    return stats.capped(stats.quantile(cap_quantile)) if stats else None


def _log_histogram(
    amounts: DataFrame, capped_stats: OrderStatistics | None, bins: int
) -> DataFrame:
    bounds = (
        (math.log1p(capped_stats.minimum), math.log1p(capped_stats.maximum))
        if capped_stats
        else None
    )
    return compute_histogram(amounts, log1p(AMOUNT), bins, bounds)
