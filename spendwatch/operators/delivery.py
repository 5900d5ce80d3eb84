"""Profiling reports for a raw data delivery, run before or alongside the load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    min_by,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from spendwatch.functions.arithmetic import sum_amounts, percent, ratio_or_zero
from spendwatch.functions.parsing import field, parse_money, strip
from spendwatch.operators import cleaning
from spendwatch.operators.frames import union_all
from spendwatch.schema import AMOUNT
from spendwatch.sources import scratch

NULL_HEAVY_THRESHOLD = 0.80

# 2^14 hashes per sketch: exact up to that many values, then a standard error of 0.8%.
_SKETCH_BITS = 14


def build_load_report(actions: DataFrame) -> DataFrame:
    """Report row counts, loaded amount and new vendors per file for a single-batch load."""
    read_counts = actions.groupBy("source_file").agg(
        count("*").alias("read"), count_if(cleaning.is_valid()).alias("valid")
    )
    load_stats = scratch.checkpoint(
        cleaning.deduplicate_by_award(cleaning.valid_actions(actions))
        .groupBy(cleaning.vendor_name().alias("vendor"), "source_file")
        .agg(
            count("*").alias("loaded"),
            F.sum(parse_money(AMOUNT)).alias("amount"),
            F.min("row_seq").alias("first_row"),
        )
    )
    vendor_first_seen = load_stats.groupBy("vendor").agg(
        min_by("source_file", "first_row").alias("source_file"),
        lit(True).alias("debut"),
    )
    rows_read = F.sum("read")
    records_loaded = expr("nvl(sum(loaded), 0)")
    return (
        union_all([read_counts, load_stats, vendor_first_seen])
        .groupBy("source_file")
        .agg(
            rows_read.alias("rows_read"),
            expr("sum(read - valid) AS rows_invalid"),
            (F.sum("valid") - records_loaded).alias("rows_duplicate"),
            records_loaded.alias("records_loaded"),
            percent(records_loaded, rows_read).alias("retention_pct"),
            sum_amounts("amount").alias("loaded_amount"),
            count("debut").alias("new_vendors"),
        )
    )


def profile_missing_values(
    raw_df: DataFrame, threshold: float = NULL_HEAVY_THRESHOLD
) -> DataFrame:
    """Report the missing-value rate of each raw string column and flag rates above `threshold`."""
    column_names = raw_df.columns
    counts = raw_df.agg(
        count("*").alias("total_rows"),
        array(*(count(field(name)) for name in column_names)).alias("filled"),
    )
    column_counts = explode(map_from_arrays(lit(column_names), "filled")).alias(
        "column_name", "filled"
    )
    missing_share = ratio_or_zero(col("missing_rows"), col("total_rows"))
    return (
        counts.select("total_rows", column_counts)
        .selectExpr("column_name", "total_rows", "total_rows - filled AS missing_rows")
        .withColumns(
            {"missing_share": missing_share, "null_heavy": missing_share > threshold}
        )
    )


def estimate_agency_coverage(actions: DataFrame) -> DataFrame:
    """Count valid actions and estimate distinct vendors and awards for each agency."""
    return (
        cleaning.valid_actions(actions)
        .groupBy(strip(field("awarding_agency_name")).alias("awarding_agency"))
        .agg(
            count("*").alias("actions"),
            _estimate_distinct_count(cleaning.vendor_name()).alias("vendor_estimate"),
            _estimate_distinct_count(col("award_id")).alias("award_estimate"),
        )
    )


def _estimate_distinct_count(column: Column) -> Column:
    """Estimate the distinct count with a theta sketch, which depends only on the set of values.

    Values are hashed first because the sketch ignores empty strings.
    """
    return theta_sketch_estimate(theta_sketch_agg(xxhash64(column), _SKETCH_BITS))
