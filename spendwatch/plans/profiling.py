"""Queries that profile real spending by amount, z-score, vendor, award date and agency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendwatch.jobs import reports
from spendwatch.operators import profile
from spendwatch.plans.inputs import read_star, read_table, create_scratch_store
from spendwatch.schema import AMOUNT, RECORDS, ZSCORE
from spendwatch.sources import scratch
from spendwatch.sources.store import Store


def profile_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Write all profile tables and return the key findings."""
    return reports.profile_spending(
        Store.open(spark, folder), create_scratch_store(spark)
    )


def amount_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact percentiles of amounts."""
    return profile.amount_statistics(
        scratch.checkpoint(_read_spending(spark, folder, AMOUNT))
    )


def approx_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate amount percentiles in a single pass."""
    return profile.estimate_percentiles(_read_spending(spark, folder, AMOUNT))


def amount_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a log-scale histogram of amounts, capped at the 99th percentile."""
    return profile.amount_histogram(
        scratch.checkpoint(_read_spending(spark, folder, AMOUNT))
    )


def zscore_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a histogram of z-scores, clipped to the range -5 to 15."""
    return profile.zscore_histogram(
        scratch.checkpoint(_read_spending(spark, folder, ZSCORE))
    )


def zscore_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Count records by z-score severity band: normal, mild, moderate and extreme."""
    return profile.zscore_bands(_read_spending(spark, folder, ZSCORE))


def top_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 vendor names by record count."""
    return profile.top_vendors(_read_spending(spark, folder, "recipient_name"))


def vendor_frequency_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build a capped histogram of record counts per vendor name, with mean, median and maximum."""
    return profile.vendor_frequency_profile(
        _read_spending(spark, folder, "recipient_name")
    )


def top_agencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 agencies by record count, with their total spend."""
    return profile.top_agencies(
        _read_spending(spark, folder, "awarding_agency", AMOUNT)
    )


def top_spending_agencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 agencies by total spend, which may differ from the top by record count."""
    spending_df = _read_spending(spark, folder, "awarding_agency", AMOUNT)
    return profile.top_agencies(spending_df, by="total_spend")


def awards_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count awards by day of year to show the fiscal year-end spike."""
    return profile.awards_by_day(_read_spending(spark, folder, "award_day_of_year"))


def awards_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count awards by calendar month, including months with no awards."""
    return profile.awards_by_month(
        _read_spending(spark, folder, "award_day_of_year", "award_month")
    )


def yearend_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of dated awards made in the last month of the fiscal year."""
    return profile.yearend_share(_read_spending(spark, folder, "award_day_of_year"))


def real_vs_synthetic_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compare amount distributions of real and synthetic records to validate anomaly injection."""
    return profile.amount_densities(read_table(spark, folder, RECORDS))


def synthetic_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count injected anomalies by type."""
    return profile.label_counts(read_table(spark, folder, RECORDS))


def _read_spending(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_star(spark, folder).real_spending(*columns).selectExpr(*columns)
