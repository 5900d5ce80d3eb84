"""Null-safe predicates shared across jobs. Each evaluates to true or false, never null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from spendwatch import rules


def is_labelled() -> Column:
    """Match records that are injected anomalies, or flags on those records."""
    return expr("is_synthetic_anomaly IS TRUE")


def is_real() -> Column:
    """Match records that are not injected anomalies, or their flags. Null counts as real."""
    return expr("is_synthetic_anomaly IS NOT TRUE")


def is_real_vendor() -> Column:
    """Match vendors that are not injected duplicates."""
    return expr("is_synthetic IS NOT TRUE")


def is_yearend(
    day_col: str = "award_day_of_year", day_range: tuple[int, int] = rules.YEAREND_DAYS
) -> Column:
    """Match rows whose day of year falls in the last month of the fiscal year."""
    return expr(
        f"({day_col} >= {day_range[0]} AND {day_col} <= {day_range[1]}) IS TRUE"
    )


def is_outlier(zscore_col: str, threshold: float = rules.ZSCORE_THRESHOLD) -> Column:
    """Match rows whose absolute z-score is strictly greater than the threshold."""
    return expr(f"(abs({zscore_col}) > {float(threshold)!r}d) IS TRUE")
