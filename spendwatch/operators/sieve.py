"""Bloom pre-filtering to reduce shuffle when few rows can match a table of arbitrary size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, xxhash64

# Maximum filter size in 64-bit words. Beyond this, more keys only raise the false positive rate.
MAX_WORDS = 500_000
KEYS_PER_WORD = 4


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches in `table` and definite non-matches.

    The `key` values of `table` are broadcast as a Bloom filter of bounded size. The first result
    contains every match plus some false positives, so an exact check must follow. `table` is read
    more than once and should be stored or checkpointed. `key` must have the same type in both
    DataFrames.
    """
    num_words = min(table.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    key_hash = xxhash64(key).alias("_hash")
    word_index = expr(f"pmod(_hash, {num_words})")
    bit_positions = (
        f"int(shiftright(_hash, {offset}) & 63)" for offset in (40, 46, 52)
    )
    bits = expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))

    masks = (
        table.select(key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bits).alias("_mask"))
    )
    probed = rows.select("*", key_hash).join(
        broadcast(masks), word_index == col("_word"), "left"
    )
    might_match = col("_mask").bitwiseAND(bits).eqNullSafe(bits)
    temp_columns = ("_hash", "_word", "_mask")
    return probed.filter(might_match).drop(*temp_columns), probed.filter(
        ~might_match
    ).drop(*temp_columns)
