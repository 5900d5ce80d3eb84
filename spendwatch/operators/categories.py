"""Summary statistics and tail quantiles of amounts for the larger industry categories.

Each function takes records with a category column and uses only real records with positive amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    element_at,
    expr,
    lit,
    min_by,
    percentile_approx,
)

from spendwatch.functions.arithmetic import sample_stddev
from spendwatch.functions.predicates import is_real
from spendwatch.operators.quantiles import SKETCH_ACCURACY, exact_quantiles_by
from spendwatch.operators.ranking import top_n
from spendwatch.schema import AMOUNT, CATEGORY
from spendwatch.sources import scratch

MIN_RECORDS = 100
TAIL_QUANTILE = 0.99


@scratch.temporary_stages()
def largest_categories(
    categorized: DataFrame,
    limit: int = 10,
    min_records: int = MIN_RECORDS,
    stored: bool = False,
) -> DataFrame:
    """Return the `limit` largest categories with count, mean, standard deviation and exact p99.

    `vendor_id` and `contract_id` come from the category's first record. The input is scanned
    several times, so it is staged unless `stored` indicates it is read directly from a table.
    """
    records = _filter_real_positive_amounts(categorized).select(
        CATEGORY, "amount", "record_id", "vendor_id", "contract_id"
    )
    if not stored:
        records = scratch.stage(records)
    category_stats = records.groupBy(CATEGORY).agg(
        count("*").alias("record_count"),
        avg("amount").alias("mean_value"),
        sample_stddev("amount").alias("std_value"),
        min_by("vendor_id", "record_id").alias("vendor_id"),
        min_by("contract_id", "record_id").alias("contract_id"),
    )
    eligible_categories = category_stats.filter(f"record_count >= {min_records}")
    top_categories = scratch.checkpoint(
        top_n(
            eligible_categories, limit, desc("record_count"), asc_nulls_last(CATEGORY)
        )
    )

    # Encode the category as a non-null string so that the null category can be matched too.
    category_key = expr(f"nvl('#' || {CATEGORY}, '')")
    top_keys = [
        key
        for _, key in sorted(
            top_categories.select("position", category_key).take(limit)
        )
    ]
    position = array_position(lit(top_keys).cast("array<string>"), category_key)
    quantiles = exact_quantiles_by(
        records.filter(position > 0), position, "amount", [TAIL_QUANTILE]
    )
    p99_values = lit(
        [quantiles[pos].quantile(TAIL_QUANTILE) for pos in sorted(quantiles)]
    ).cast("array<double>")
    return top_categories.withColumn(
        "p99_value", element_at(p99_values, col("position"))
    )


def estimate_tail_quantiles(
    categorized: DataFrame, min_records: int = MIN_RECORDS
) -> DataFrame:
    """Compute count, mean and single-pass approximate p99 for categories meeting `min_records`."""
    return (
        _filter_real_positive_amounts(categorized)
        .groupBy(CATEGORY)
        .agg(
            count("*").alias("record_count"),
            avg("amount").alias("mean_value"),
            percentile_approx("amount", TAIL_QUANTILE, SKETCH_ACCURACY).alias(
                "p99_estimate"
            ),
        )
        .filter(f"record_count >= {min_records}")
    )


def _filter_real_positive_amounts(categorized: DataFrame) -> DataFrame:
    amount = col(AMOUNT)
    return categorized.filter(is_real() & (amount > 0)).withColumn(
        "amount", amount.cast("double")
    )
