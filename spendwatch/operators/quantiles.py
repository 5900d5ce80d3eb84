"""Distributed exact quantiles for datasets of any size.

Spark's `percentile` collects all distinct values of a group in one task. This module only counts
them: the first pass counts values in logarithmic buckets, and each later pass subdivides the
buckets that contain a target rank, until each has a single distinct value. Millions of values
take two passes and trillions about four, and each pass returns a bounded number of buckets
regardless of data size. Checkpoint the input if it is expensive to compute.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

BUCKETS_PER_LOG_UNIT = 512
NUM_SUB_BUCKETS = 4096

# Accuracy of the one-pass alternative, `percentile_approx`. Relative rank error is at most 1 / this.
SKETCH_ACCURACY = 5000

GroupKey = int | None


@dataclass(frozen=True)
class OrderStatistics:
    """Selected order statistics of `count` values, keyed by zero-based rank."""

    count: int
    values: dict[int, float]

    @property
    def minimum(self) -> float:
        return self.values[0]

    @property
    def maximum(self) -> float:
        return self.values[self.count - 1]

    def quantile(self, probability: float) -> float:
        """Interpolate linearly at position `probability` x (count - 1)."""
        position = _quantile_rank(probability, self.count)
        lower = self.values[math.floor(position)]
        upper = self.values[math.ceil(position)]
        return lower + (upper - lower) * float(position % 1)

    def capped(self, cap: float) -> OrderStatistics:
        """Return a copy with every value clipped to at most `cap`."""
        return OrderStatistics(
            self.count, {rank: min(value, cap) for rank, value in self.values.items()}
        )


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> OrderStatistics | None:
    """Return the min, max and given quantiles of the non-null values, or None if there are none."""
    return exact_quantiles_by(df, lit(0), column, probabilities).get(0)


def exact_quantiles_by(
    df: DataFrame, group: Column, column: str, probabilities: Sequence[float]
) -> dict[GroupKey, OrderStatistics]:
    """Compute `exact_quantiles` per `group`, which must be a low-cardinality integer column."""

    def get_ranks(count: int) -> Iterable[int]:
        for probability in probabilities:
            position = _quantile_rank(probability, count)
            yield from (math.floor(position), math.ceil(position))

    return _compute_order_statistics(df, group, col(column).cast("double"), get_ranks)


def nth_smallest(df: DataFrame, column: str, n: int) -> float | None:
    """Return the `n`th smallest value of a bigint or double column, or the max if there are fewer."""
    stats = _compute_order_statistics(
        df, lit(0), col(column), lambda count: [min(n, count) - 1]
    )
    return stats[0].values[min(n, stats[0].count) - 1] if stats else None


class _Bucket(NamedTuple):
    """A group's `size` values in the range [`low`, `high`], starting at rank `first_rank`."""

    group: GroupKey
    low: float
    high: float
    size: int
    first_rank: int

    def holds(self) -> str:
        """Return a SQL predicate that matches the rows in this bucket."""
        group, low, high = map(_sql_literal, (self.group, self.low, self.high))
        return f"(`group` <=> {group} AND value >= {low} AND value <= {high})"

    def subcell(self) -> str:
        """Return SQL for a row's sub-bucket. Small buckets get one per distinct value."""
        fraction = (
            f"(value - {_sql_literal(self.low)}) / {_sql_literal(self.high - self.low)}"
        )
        return (
            fraction
            if self.size <= NUM_SUB_BUCKETS
            else f"rint({fraction} * {NUM_SUB_BUCKETS})"
        )


def _sql_literal(number: float | None) -> str:
    if number is None:
        return "NULL"
    return f"{number}L" if isinstance(number, int) else f"{number!r}d"


def _quantile_rank(probability: float, count: int) -> Fraction:
    return Fraction(str(probability)) * (count - 1)


def _compute_order_statistics(
    df: DataFrame,
    group: Column,
    value: Column,
    get_ranks: Callable[[int], Iterable[int]],
) -> dict[GroupKey, OrderStatistics]:
    values_df = df.select(group.alias("group"), value.alias("value"))
    values_df = values_df.filter("abs(double(value)) < double('infinity')")
    log_bucket_expr = (
        f"floor(signum(value) * log1p(abs(double(value))) * {BUCKETS_PER_LOG_UNIT})"
    )

    counts, rank_buckets = {}, {}
    for group_key, buckets in _collect_bucket_stats(values_df, log_bucket_expr).items():
        count = counts[group_key] = sum(size for _, _, size in buckets)
        rank_buckets.update(
            _find_rank_buckets(group_key, {0, count - 1, *get_ranks(count)}, buckets, 0)
        )

    while unresolved := list(
        {bucket for bucket in rank_buckets.values() if bucket.low < bucket.high}
    ):
        parent_cases = " ".join(
            f"WHEN {bucket.holds()} THEN {i}" for i, bucket in enumerate(unresolved)
        )
        sub_bucket_cases = " ".join(
            f"WHEN {i} THEN {bucket.subcell()}" for i, bucket in enumerate(unresolved)
        )
        unresolved_df = values_df.filter(
            " OR ".join(bucket.holds() for bucket in unresolved)
        )
        regrouped_df = unresolved_df.selectExpr(
            f"CASE {parent_cases} END AS `group`", "value"
        )
        for index, buckets in _collect_bucket_stats(
            regrouped_df, f"CASE `group` {sub_bucket_cases} END"
        ).items():
            bucket = unresolved[index]
            target_ranks = [
                rank
                for (_, rank), rank_bucket in rank_buckets.items()
                if rank_bucket == bucket
            ]
            rank_buckets.update(
                _find_rank_buckets(
                    bucket.group, target_ranks, buckets, bucket.first_rank
                )
            )

    return {
        group_key: OrderStatistics(
            count,
            {
                rank: bucket.low
                for (key, rank), bucket in rank_buckets.items()
                if key == group_key
            },
        )
        for group_key, count in counts.items()
    }


def _collect_bucket_stats(
    values_df: DataFrame, bucket_expr: str
) -> dict[GroupKey, list[tuple]]:
    """Collect (min, max, count) for each group's non-empty buckets, in ascending order."""
    stats_table = (
        values_df.groupBy("group", expr(f"{bucket_expr} AS cell"))
        .agg(F.min("value"), F.max("value"), F.count("*"))
        .drop("cell")
        .toArrow()
    )
    buckets_by_group: dict[GroupKey, list[tuple]] = {}
    for group_key, *stats in zip(
        *(column.to_pylist() for column in stats_table.columns)
    ):
        buckets_by_group.setdefault(group_key, []).append(tuple(stats))
    return {
        group_key: sorted(buckets) for group_key, buckets in buckets_by_group.items()
    }


def _find_rank_buckets(
    group: GroupKey, ranks: Iterable[int], buckets: list[tuple], first_rank: int
) -> dict[tuple[GroupKey, int], _Bucket]:
    """Map each (group, rank) to the bucket that contains it."""
    start_ranks = [first_rank]
    for _, _, size in buckets[:-1]:
        start_ranks.append(start_ranks[-1] + size)
    indexes = {rank: bisect_right(start_ranks, rank) - 1 for rank in ranks}
    return {
        (group, rank): _Bucket(group, *buckets[i], start_ranks[i])
        for rank, i in indexes.items()
    }
