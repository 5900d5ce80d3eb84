"""Helpers for combining, reshaping and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def concat_columns(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row without a join."""
    combined = union_all(summaries).coalesce(1)
    return combined.selectExpr(
        *(f"max(`{name}`) AS `{name}`" for name in combined.columns)
    )


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of the single-row DataFrame `totals` to `df` using a scalar subquery."""
    totals_subquery = totals.select(struct("*")).scalar()
    return (
        df.withColumn("_totals", totals_subquery)
        .select("*", "_totals.*")
        .drop("_totals")
    )


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into `rows`, which map output names to literals or columns."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    )
    return inline(array(*structs))


def ensure_min_partitions(df: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Repartition a stored or checkpointed DataFrame so expensive per-row work uses every core.

    A DataFrame that already has enough partitions, as any large one does, is not shuffled.
    For operations that multiply rows, `min_partitions` can be set above the core count.
    """
    min_partitions = max(
        min_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )
