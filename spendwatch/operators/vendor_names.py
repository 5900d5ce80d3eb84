"""Fuzzy matching and clustering of vendor names.

Names are normalized to uppercase letters and digits. Two vendors are similar if their normalized
names are non-empty and within an edit distance of two. Normalized names are deduplicated first,
so matching cost does not depend on how often a name is registered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, regexp_replace, upper

from spendwatch.functions.arithmetic import sum_amounts
from spendwatch.functions.predicates import is_real
from spendwatch.operators.components import connected_components
from spendwatch.operators.edit_distance import find_similar_text_pairs
from spendwatch.operators.joins import lookup
from spendwatch.operators.star import StarSchema
from spendwatch.schema import AMOUNT
from spendwatch.sources import scratch


def normalize_name(name: Column | str = "recipient_name") -> Column:
    """Uppercase a name and strip everything but letters and digits. Accented letters are preserved."""
    return regexp_replace(upper(name), r"[^\p{L}\p{Nd}]+", "")


def find_similar_vendor_pairs(vendors: DataFrame) -> DataFrame:
    """Return all pairs of similar vendors, lower id first, with `distance` and `similarity`."""
    normalized_vendors, distinct_names = _normalize_vendor_names(vendors)
    exact_matches = distinct_names.filter("vendors > 1").selectExpr(
        "id AS id_a", "id AS id_b", "0", "1d"
    )
    name_pairs = scratch.checkpoint(
        find_similar_text_pairs(distinct_names).union(exact_matches)
    )
    members = scratch.checkpoint(
        _join_to_vendors(normalized_vendors, distinct_names.select("text", "id"))
    )

    def alias_members(suffix: str) -> DataFrame:
        return members.selectExpr(
            f"id AS id_{suffix}",
            f"vendor_id AS vendor_{suffix}",
            f"recipient_name AS name_{suffix}",
        )

    # Repartition the partial pairs by vendor to avoid skew from heavily duplicated names.
    num_partitions = int(vendors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partial_pairs = lookup(
        alias_members("a"), name_pairs, "id_a", row_id="vendor_a", measure=True
    )
    partial_pairs = partial_pairs.repartition(num_partitions, "vendor_a")
    return (
        lookup(
            partial_pairs, alias_members("b"), "id_b", row_id="vendor_a", measure=True
        )
        .filter("id_a <> id_b OR vendor_a < vendor_b")
        .selectExpr(
            "least(vendor_a, vendor_b) AS vendor_id_a",
            "greatest(vendor_a, vendor_b) AS vendor_id_b",
            "IF(vendor_a < vendor_b, name_a, name_b) AS name_a",
            "IF(vendor_a < vendor_b, name_b, name_a) AS name_b",
            "distance",
            "similarity",
        )
    )


def name_similarity(vendors: DataFrame) -> DataFrame:
    """Return `vendor_id` and maximum `name_similarity` for each vendor with a similar vendor."""
    normalized_vendors, distinct_names = _normalize_vendor_names(vendors)
    max_similarity = (
        find_similar_text_pairs(distinct_names, every_pair=False)
        .selectExpr("explode(array(id_a, id_b)) AS id", "similarity")
        .groupBy("id")
        .agg(F.max("similarity").alias("similarity"))
    )
    scores = (
        distinct_names.join(max_similarity, "id", "left")
        .selectExpr("text", "IF(vendors > 1, 1d, similarity) AS name_similarity")
        .filter("name_similarity IS NOT NULL")
    )
    return _join_to_vendors(normalized_vendors, scratch.checkpoint(scores)).select(
        "vendor_id", "name_similarity"
    )


def with_name_similarity(records: DataFrame, vendors: DataFrame) -> DataFrame:
    """Add the vendor's `name_similarity` to `records`, defaulting to 0 if it has no similar vendor."""
    similarities = scratch.checkpoint(name_similarity(vendors))
    joined = lookup(
        records, similarities, "vendor_id", row_id="record_id", how="left", measure=True
    )
    return joined.fillna(0.0, "name_similarity")


@scratch.temporary_stages()
def name_clusters(vendors: DataFrame) -> DataFrame:
    """Return the id, name and `cluster_id` of each vendor with a similar vendor.

    A cluster is a connected component of the name similarity graph, identified by its lowest
    vendor id. The result is checkpointed.
    """
    normalized_vendors, distinct_names = _normalize_vendor_names(vendors)
    edges = find_similar_text_pairs(distinct_names, every_pair=False).select(
        "id_a", "id_b"
    )
    components = connected_components(edges).toDF("id", "component")
    min_ids = components.groupBy("component").agg(F.min("id").alias("lowest"))
    cluster_ids = (
        distinct_names.join(
            lookup(components, min_ids, "component", row_id="id"), "id", "left"
        )
        .filter("lowest IS NOT NULL OR vendors > 1")
        .selectExpr("text", "nvl(lowest, id) AS cluster_id")
    )
    return scratch.checkpoint(
        _join_to_vendors(normalized_vendors, scratch.checkpoint(cluster_ids))
    )


def compute_cluster_spending(vendors: DataFrame, records: DataFrame) -> DataFrame:
    """Return each vendor's cluster size, real record count and spend, including singleton clusters."""
    vendor_spend = (
        records.filter(is_real())
        .groupBy("vendor_id")
        .agg(count("*").alias("records"), F.sum(AMOUNT).alias("obligated"))
    )
    members = vendors.join(name_clusters(vendors), "vendor_id", "left").selectExpr(
        "vendor_id", "nvl(cluster_id, vendor_id) AS cluster_id"
    )
    totals = (
        members.join(vendor_spend, "vendor_id", "left")
        .groupBy("cluster_id")
        .agg(
            count("*").alias("cluster_size"),
            expr("nvl(sum(records), 0) AS cluster_records"),
            sum_amounts("obligated").alias("cluster_obligated"),
        )
    )
    totals = scratch.checkpoint(totals)
    return lookup(
        members,
        totals,
        "cluster_id",
        row_id="vendor_id",
        measure=True,
        frequency="cluster_size",
    ).selectExpr("vendor_id", *totals.columns)


def find_name_variant_awards(
    star: StarSchema, min_contracts: int = 3, min_names: int = 2
) -> DataFrame:
    """Find months in which a vendor cluster won multiple contracts under multiple name variants."""
    month_keys = ["fiscal_year", "award_month"]
    clusters = name_clusters(star.vendors)
    real_records = star.records.filter(is_real()).filter(f"{AMOUNT} > 0")
    clustered = lookup(
        real_records, clusters, "vendor_id", row_id="record_id", measure=True
    )
    return (
        star.with_contract(*month_keys, rows=clustered)
        .dropna(subset=month_keys)
        .groupBy("cluster_id", *month_keys)
        .agg(
            count_distinct("contract_id").alias("contract_count"),
            count_distinct("recipient_name").alias("name_count"),
            sum_amounts(AMOUNT).alias("total_obligated"),
        )
        .filter(f"contract_count >= {min_contracts} AND name_count >= {min_names}")
    )


def _normalize_vendor_names(vendors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return vendors with a non-empty normalized name, and the distinct names with their lowest `id`."""
    normalized = vendors.select(
        "vendor_id", "recipient_name", normalize_name().alias("text")
    )
    normalized = normalized.filter("text <> ''")
    distinct_names = normalized.groupBy("text").agg(
        F.min("vendor_id").alias("id"), count("*").alias("vendors")
    )
    return normalized, scratch.checkpoint(distinct_names)


def _join_to_vendors(
    normalized_vendors: DataFrame, name_attributes: DataFrame
) -> DataFrame:
    return lookup(
        normalized_vendors, name_attributes, "text", row_id="vendor_id", measure=True
    ).drop("text")
