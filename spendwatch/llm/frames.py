"""Shared DataFrame utilities for the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from spendwatch.operators.joins import lookup

# With a few numeric columns per row, the broadcast hash table is about 50 MB at this limit.
MAX_BROADCAST_ROWS = 500_000


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sanitise_text(text: Column | str) -> Column:
    """Cast to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    text_col = column(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(text_col.cast("string"), lit("")))


def get_passthrough_columns(
    df: DataFrame, keep: Sequence[str] | None, new_columns: Iterable[str]
) -> list[str]:
    """Return the names in `keep` (all columns if None) not in `new_columns`, ignoring case."""
    overwritten = {name.lower() for name in new_columns}
    selected = df.columns if keep is None else keep
    return [name for name in selected if name.lower() not in overwritten]


def pack_row(names: Sequence[str]) -> Column:
    """Pack columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct(*map(column, names)).alias("row")


def unpack_row(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the `row` struct and append `new_columns`, replacing fields with the same name."""
    names = get_passthrough_columns(df, df.schema["row"].dataType.names, new_columns)
    return df.select(
        *(col("row")[name].alias(name) for name in names),
        *(value.alias(name) for name, value in new_columns.items()),
    )


def uniform(*keys: Column | str) -> Column:
    """Hash `keys` to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, *, row_id: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to a materialised lookup table with a few numeric columns.

    Counts `lookup_df` and broadcasts it if it has at most MAX_BROADCAST_ROWS rows, to avoid
    shuffling text. Otherwise uses a shuffle join, with hot keys salted by `row_id`.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), key, how)
    return lookup(rows, lookup_df, key, row_id=row_id, how=how, measure=True)


def deduplicate_labels(
    labels_df: DataFrame, id_column: str, label_column: str
) -> DataFrame:
    """Return the maximum `label` per `id`, dropping nulls and labels other than 0 or 1."""
    raw_df = labels_df.select(
        column(id_column).alias("id"), column(label_column).alias("label")
    )
    valid_df = raw_df.filter(
        col("id").isNotNull() & col("label").try_cast("double").isin(0, 1)
    )
    return valid_df.groupBy("id").agg(F.max(col("label").cast("int")).alias("label"))
