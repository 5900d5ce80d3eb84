"""Equal-width histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, rint


def compute_histogram(
    df: DataFrame,
    value: Column,
    num_bins: int,
    bounds: tuple[float, float] | None,
    decimals: int | None = None,
) -> DataFrame:
    """Return a histogram of a non-null `value`: `bin` (1-based), `bin_low`, `bin_high`, `records`.

    Bins include their lower edge, and out-of-range values are clamped to the outer bins. Equal
    bounds are widened by 0.5 on each side. Empty bins are included.

    Args:
        bounds: The range to bin. Pass None for a DataFrame without values to get an empty result.
        decimals: The number of decimal places in the values, if fixed. Values are then scaled to
            integers so floating-point error cannot put a value on an edge in the wrong bin.
    """
    low, high = bounds or (0.0, 0.0)
    if low == high:
        low = low - 0.5
        high = high + 0.5
        bin_index = lit(num_bins // 2)
    elif decimals is None:
        bin_index = floor((value - low) * num_bins / (high - low))
    else:
        scale = 10**decimals
        start = round(low * scale)
        end = round(high * scale)
        bin_index = floor((rint(value * scale) - start) * num_bins / (end - start))

    bin_number = least(greatest(bin_index + 1, lit(1)), lit(num_bins))
    counts = count_by_bucket(df, bin_number, num_bins if bounds else 0, "bin")
    width = (high - low) / num_bins
    return counts.select(
        "bin",
        (low + (col("bin") - 1) * width).alias("bin_low"),
        (low + col("bin") * width).alias("bin_high"),
        "records",
    )


def count_by_bucket(
    df: DataFrame, bucket: Column, num_buckets: int, output_col: str
) -> DataFrame:
    """Count `records` for each `bucket` value from 1 to `num_buckets`, including empty buckets."""
    bucketed = df.select(bucket.cast("int").alias(output_col), lit(1).alias("records"))
    zeros = df.sparkSession.range(1, num_buckets + 1, numPartitions=1).selectExpr(
        "int(id)", "0"
    )
    return (
        bucketed.filter(col(output_col).between(1, num_buckets))
        .union(zeros)
        .groupBy(output_col)
        .agg(F.sum("records").alias("records"))
    )
