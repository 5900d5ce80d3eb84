"""Queries for vendor search, ranking and near-duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendwatch.operators import summaries, vendor_names
from spendwatch.plans.inputs import read_star_and_flags, read_star, read_table
from spendwatch.schema import VENDORS


def vendor_search(spark: SparkSession, folder: str, term: str = "marine") -> DataFrame:
    """Return vendors whose name contains `term`, with their spend and current flags."""
    return summaries.search_vendors(*read_star_and_flags(spark, folder), term)


def top_flagged_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 vendors by flagged record count, with their flagged spend."""
    return summaries.get_top_flagged_vendors(*read_star_and_flags(spark, folder))


def similar_vendor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find all vendor pairs whose names have an edit distance of at most 2."""
    return vendor_names.find_similar_vendor_pairs(read_table(spark, folder, VENDORS))


def vendor_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vendors by transitive name similarity and compute spend across name variants."""
    star = read_star(spark, folder)
    return vendor_names.compute_cluster_spending(star.vendors, star.records)


def name_variant_awards(spark: SparkSession, folder: str) -> DataFrame:
    """Vendors that won three or more contracts in one month under slightly different names."""
    return vendor_names.find_name_variant_awards(read_star(spark, folder))
