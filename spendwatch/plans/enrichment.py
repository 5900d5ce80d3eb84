"""Queries that derive frequencies, category statistics and z-scores, or inject anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendwatch.functions.predicates import is_labelled, is_outlier
from spendwatch.jobs import enrich
from spendwatch.operators import categories, zscores
from spendwatch.operators.star import StarSchema
from spendwatch.plans.inputs import read_star, create_scratch_branch
from spendwatch.schema import AMOUNT, CATEGORY, RECORDS, VENDORS, ZSCORE
from spendwatch.sources import scratch

_AMOUNT_AND_ZSCORE = (f"{AMOUNT} AS amount", f"{ZSCORE} AS zscore")


def vendor_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Update and return the count of real records for each vendor."""
    store = create_scratch_branch(spark, folder)
    with store.change() as txn:
        enrich.update_vendor_frequencies(txn)
    return store.read(VENDORS).select("vendor_id", "recipient_name", "vendor_frequency")


def category_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Update and return each record's z-score, category mean and category standard deviation."""
    store = create_scratch_branch(spark, folder)
    with scratch.temporary_stages(), store.change() as txn:
        enrich.update_zscores(txn)
    return store.read(RECORDS).selectExpr(
        "record_id", CATEGORY, "category_mean", "category_std", f"{ZSCORE} AS zscore"
    )


def category_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute count, mean, standard deviation and exact p99 for the ten largest categories."""
    categorized_df = read_star(spark, folder).with_contract(CATEGORY)
    return categories.largest_categories(categorized_df).drop(
        "vendor_id", "contract_id"
    )


def approx_category_p99(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 99th percentile amount for each category with at least 100 records."""
    return categories.estimate_tail_quantiles(
        read_star(spark, folder).with_contract(CATEGORY)
    )


def analysis_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Return enriched records with a positive amount, joined to their vendor and contract."""
    dimension_cols = (
        "recipient_name",
        "vendor_frequency",
        "state",
        "contract_id",
        "awarding_agency",
        CATEGORY,
        "naics_description",
        "award_day_of_year",
        "award_month",
        "fiscal_year",
        "period_start",
        "period_end",
    )
    usable_df = read_star(spark, folder).usable(ZSCORE, *dimension_cols)
    return usable_df.selectExpr(
        "record_id",
        AMOUNT,
        f"{ZSCORE} AS zscore",
        "category_mean",
        "category_std",
        "labelled AS is_synthetic_anomaly",
        "synthetic_anomaly_type",
        *dimension_cols,
    )


def zscore_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return awards more than three standard deviations from their category mean."""
    dimension_cols = ("award_id", "recipient_name", CATEGORY)
    spending_df = read_star(spark, folder).real_spending(ZSCORE, *dimension_cols)
    return spending_df.filter(is_outlier(ZSCORE)).selectExpr(
        "record_id", *dimension_cols, *_AMOUNT_AND_ZSCORE
    )


def zscore_labelled_records(spark: SparkSession, folder: str) -> DataFrame:
    """Score injected records against real-record baselines to measure z-score detector recall."""
    star = read_star(spark, folder)
    labelled_df = star.records.filter(is_labelled()).dropna(subset=AMOUNT)
    categorized_df = star.with_contract(CATEGORY, rows=labelled_df)
    return (
        zscores.add_zscores(categorized_df, star.baselines, "record_id")
        .selectExpr(
            "record_id", "synthetic_anomaly_type", CATEGORY, *_AMOUNT_AND_ZSCORE
        )
        .withColumn("detected", is_outlier("zscore"))
    )


def inject_value_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Append ten labelled high-value outliers to each of the five largest categories."""
    store = create_scratch_branch(spark, folder)
    with store.change() as txn:
        outliers_df = enrich.inject_value_outliers(txn, StarSchema.read(store))
    return outliers_df.drop("dataset_source").withColumnRenamed(AMOUNT, "amount")


def inject_vendor_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Append labelled name variants of the five most frequent vendors, each with one record."""
    store = create_scratch_branch(spark, folder)
    with store.change() as txn:
        duplicates_df = enrich.inject_vendor_duplicates(txn, StarSchema.read(store))
    constant_cols = ("is_synthetic", "is_synthetic_anomaly", "dataset_source")
    return duplicates_df.drop(CATEGORY, *constant_cols).withColumnRenamed(
        AMOUNT, "amount"
    )


def remove_injected_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Delete injected anomalies and their flags, and return the outcome for each affected row."""
    outcomes_df, _ = enrich.remove_injected(create_scratch_branch(spark, folder))
    return outcomes_df
