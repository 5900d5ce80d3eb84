"""Skew-aware joins that use broadcasting and hot key salting."""

from __future__ import annotations

import math
import re
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

# A key that is not among the MAX_HOT_KEYS most frequent holds under 1/MAX_HOT_KEYS of the rows.
# Adaptive query execution handles the minor skew those keys can still cause.
MAX_HOT_KEYS = 500
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10
SHARDS_PER_PARTITION = 4


class HotKeys:
    """The most frequent values in the key columns of `rows`, sampled lazily in a single pass."""

    def __init__(self, rows: DataFrame, *keys: str) -> None:
        self._rows, self._keys = rows, keys

    def of(self, key: str) -> dict[int, float]:
        """Return the estimated row count of each hot value in column `key`, keyed by hash."""
        return self._by_key[self._keys.index(key)]

    @cached_property
    def _by_key(self) -> list[dict[int, float]]:
        if is_broadcastable(self._rows):
            return [{} for _ in self._keys]
        sample = self._rows.select(*self._keys).sample(SAMPLE_FRACTION, seed=0)
        hashes = sample.select(posexplode(array(*map(xxhash64, self._keys))))
        counts = hashes.groupBy("pos", "col").agg(
            (count("*") / SAMPLE_FRACTION).alias("rows")
        )
        frequent = counts.filter(_is_hot_key()).orderBy(desc("rows"))
        hot_keys = frequent.take(MAX_HOT_KEYS * len(self._keys))
        return [
            {x.col: x.rows for x in hot_keys if x.pos == i}
            for i in range(len(self._keys))
        ]


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    row_id: str,
    how: str = "inner",
    null_safe: bool = False,
    measure: bool = False,
    frequency: str | DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join `rows`, whose join key may be heavily skewed, to `lookup_df`.

    `lookup_df` is broadcast if it is within the session's broadcast threshold. Otherwise the join
    shuffles, and each hot key is salted: its rows are spread over a number of shards proportional
    to its row count, and its lookup row is replicated to each shard. Other keys are not replicated.

    Args:
        row_id: A column of `rows` that varies within each key. The salt is derived from it, so
            a retried task assigns its rows to the same shards.
        how: `inner` or `left`.
        null_safe: Treat null join keys as equal.
        measure: Scan `lookup_df` for its size instead of using the optimizer's estimate. Intended
            for checkpoints, which are cheap to scan and whose estimates can be far off.
        frequency: The source of key frequencies: a column of `lookup_df` with each key's row
            count, a DataFrame to sample, or `HotKeys`. By default `rows` is sampled. This only
            affects partitioning; it never changes the result.
    """
    if (
        _fits_size_limit(lookup_df, _get_broadcast_threshold(lookup_df))
        if measure
        else is_broadcastable(lookup_df)
    ):
        return _join(rows, broadcast(lookup_df), [key], how, null_safe)

    if isinstance(frequency, str):
        hot_keys = _hot_keys(lookup_df.select(key, frequency))
    elif isinstance(frequency, HotKeys):
        hot_keys = frequency.of(key)
    else:
        hot_keys = HotKeys(rows if frequency is None else frequency, key).of(key)
    if measure:
        # Force a sort-merge join, or Spark might still broadcast based on an underestimated size.
        lookup_df = lookup_df.hint("merge")
    if not hot_keys:
        return _join(rows, lookup_df, [key], how, null_safe)

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = _shards(key, hot_keys, num_partitions * SHARDS_PER_PARTITION)
    salted_df = rows.withColumn("_shard", pmod(F.hash(row_id), num_shards))
    replicated_df = lookup_df.withColumn(
        "_shard", explode(sequence(lit(0), num_shards - 1))
    )
    return _join(salted_df, replicated_df, [key, "_shard"], how, null_safe).drop(
        "_shard"
    )


def repartition_with_salt(
    rows: DataFrame, key: str, num_partitions: int, *, row_id: str
) -> DataFrame:
    """Repartition `rows` by `key` and the salt `_shard`. `_shards` exceeds 1 only for hot keys."""
    hot_keys = HotKeys(rows, key).of(key)
    num_shards = (
        _shards(key, hot_keys, num_partitions * SHARDS_PER_PARTITION)
        if hot_keys
        else lit(1)
    )
    salted_df = rows.withColumns(
        {"_shards": num_shards, "_shard": pmod(F.hash(row_id), num_shards)}
    )
    return salted_df.repartition(num_partitions, key, "_shard")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for `df` is within the broadcast threshold."""
    return _estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def prefilter_by_batch_keys(
    df: DataFrame,
    key: str,
    batch: DataFrame,
    batch_key: Column | str,
    batch_row_count: int | None = None,
) -> DataFrame:
    """Filter out most rows of `df` whose `key` is not in `batch`, when it is cheap to do so.

    For a small batch and a large table, a broadcast semi join on the key hashes drops rows that
    the downstream join or aggregation would otherwise shuffle. No matching row is ever dropped.
    Pass `batch_row_count` to avoid scanning the batch for its size.
    """
    if is_broadcastable(df):
        return df
    hashes = batch.select(xxhash64(batch_key).alias("_hash"))
    max_bytes = _get_broadcast_threshold(df)
    if not (
        _fits_size_limit(hashes, max_bytes)
        if batch_row_count is None
        else 16 * batch_row_count <= max_bytes
    ):
        return df
    return df.join(broadcast(hashes), xxhash64(key) == col("_hash"), "left_semi")


def _hot_keys(counts: DataFrame) -> dict[int, float]:
    """Return the row counts of the most frequent keys, keyed by hash so that null is covered."""
    hashed = counts.toDF("key", "rows").selectExpr("xxhash64(key)", "rows")
    return dict(hashed.filter(_is_hot_key()).orderBy(desc("rows")).take(MAX_HOT_KEYS))


def _is_hot_key() -> Column:
    return col("rows") >= MIN_SAMPLED_ROWS / SAMPLE_FRACTION


def _shards(key: str, hot_keys: dict[int, float], total_shards: int) -> Column:
    """Return a key's shard count: its proportional share of `total_shards` if hot, else 1."""
    rows_per_shard = sum(hot_keys.values()) / total_shards
    hash_literals = ", ".join(f"{key_hash}L" for key_hash in hot_keys)
    map_entries = ", ".join(
        f"{key_hash}L, {math.ceil(n / rows_per_shard)}"
        for key_hash, n in hot_keys.items()
    )
    return expr(
        f"IF(xxhash64(`{key}`) IN ({hash_literals}), map({map_entries})[xxhash64(`{key}`)], 1)"
    )


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, null_safe: bool
) -> DataFrame:
    if not null_safe:
        return left.join(right, keys, how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _fits_size_limit(df: DataFrame, max_bytes: int) -> bool:
    """Return whether `df` takes at most `max_bytes`, summing row sizes on the executors."""
    if max_bytes < 0:
        return False
    fixed_bytes = 8 * (len(df.columns) + 1)
    string_sizes = (
        f"nvl(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    row_size = " + ".join([f"{fixed_bytes}L", *string_sizes])
    return df.selectExpr(f"nvl(sum({row_size}), 0) <= {max_bytes}").collect()[0][0]
