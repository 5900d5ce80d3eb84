"""Queries that publish a store and run data quality checks on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendwatch.jobs import publish
from spendwatch.operators import quality
from spendwatch.operators.frames import union_all
from spendwatch.plans.inputs import (
    read_star_and_flags,
    read_star,
    read_table,
    create_scratch_branch,
    create_scratch_store,
)
from spendwatch.schema import AUDIT_LOG, STORED_TABLES
from spendwatch.sources.store import Store


def publish_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five tables with column defaults, register the views, and return row counts."""
    return publish.publish(create_scratch_branch(spark, folder))


def validate_store(spark: SparkSession, folder: str) -> DataFrame:
    """Run the acceptance checks on row counts, integrity and flag rate, and return each result."""
    return publish.validate(Store.open(spark, folder), create_scratch_store(spark))


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find records and flags whose foreign key has no matching parent row."""
    return quality.find_orphan_keys(*read_star_and_flags(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate natural keys: flag (record, version) pairs, award IDs and vendor names."""
    return quality.find_duplicate_keys(*read_star_and_flags(spark, folder))


def column_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count not-null and accepted-value violations in the stored tables."""
    return quality.check_columns(
        *read_star_and_flags(spark, folder), read_table(spark, folder, AUDIT_LOG)
    )


def constraint_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate primary keys, null IDs and max-length violations in the stored tables."""
    store = Store.open(spark, folder)
    return union_all(
        quality.check_constraints(table, store.read(table)) for table in STORED_TABLES
    )


def store_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return post-load counts of table rows and of synthetic, scored and price-outlier records."""
    return quality.compute_table_counts(read_star(spark, folder))


def flag_rate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each model version flags between 1% and 10% of the real records."""
    star, flags = read_star_and_flags(spark, folder)
    return quality.compute_flag_rates(star.records, flags)


def store_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the real records, vendors, contracts and flags retained by the star schema joins."""
    return quality.compute_join_coverage(*read_star_and_flags(spark, folder))
