"""Top-N and row numbering without sorting a whole table or skewed group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from spendwatch.operators.joins import lookup
from spendwatch.sources import scratch


def top_n(df: DataFrame, limit: int, *order_by: Column | str) -> DataFrame:
    """Return the first `limit` rows by `order_by`, with a 1-based `position` as the first column.

    Spark warns about the unpartitioned window, but it only processes those `limit` rows.
    """
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], limit: int, *order_by: Column | str
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `position`.

    Spark applies a rank limit of up to 1,000 both before and after the shuffle, so each
    task shuffles at most `limit` rows per group, even for heavily skewed groups.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {limit}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row of each group. Skewed groups are reduced before the shuffle."""
    return top_n_per_group(df, keys, 1, *order_by).drop("position")


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    within: str | None = None,
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number by ascending `order_by`, restarting for each value of `within`.

    The rows are range partitioned and sorted, so a large group spans many tasks. A row's number
    is its position in its slice (one group's rows in one partition) plus the sizes of the group's
    earlier slices. The checkpoint keeps the partitioning stable across both passes.
    """
    sort_keys = ["_group", *order_by]
    partitioned_df = scratch.checkpoint(
        df.withColumn("_group", col(within) if within else lit(0))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_partition": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    ).withColumn("_slice", concat_ws(":", "_partition", "_group"))

    cumulative_size = F.sum("_size").over(
        Window.partitionBy("_group").orderBy("first_id")
    )
    offsets = scratch.checkpoint(
        partitioned_df.groupBy("_group", "_slice")
        .agg(count("*").alias("_size"), F.min("_id").alias("first_id"))
        .select(
            "_slice",
            "_size",
            (cumulative_size - expr("_size + first_id - 1")).alias("_shift"),
        )
    )
    joined_df = lookup(
        partitioned_df, offsets, "_slice", row_id="_id", measure=True, frequency="_size"
    )
    return joined_df.select(*df.columns, expr("_id + _shift").alias(name))
