"""Helpers for running NumPy and Arrow code on bounded-size chunks inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from spendwatch.llm.frames import get_passthrough_columns, column

# Intermediate arrays are many times larger than the input text. This size keeps them in CPU cache.
CHUNK_LENGTH = 1 << 19
CHUNK_ROWS = 2048

Built = TypeVar("Built")


def annotate(
    docs: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence[Any]],
    output_ddl: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the columns declared in `output_ddl` by calling `compute` with one Arrow array per input.

    Inputs must be non-null strings or lists. Each call receives about CHUNK_LENGTH bytes or list
    elements; a longer row is passed unsplit in its own chunk.
    """
    added_schema = StructType.fromDDL(output_ddl)
    passthrough_schema = docs.select(
        *map(column, get_passthrough_columns(docs, keep, added_schema.names))
    ).schema
    num_passthrough = len(passthrough_schema)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    schema = StructType(
        [
            StructField(f"c{i}", f.dataType)
            for i, f in enumerate([*passthrough_schema, *added_schema])
        ]
    )
    column_names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = sum(map(_lengths, batch.columns[num_passthrough:]))
            for chunk in slices(
                np.maximum(lengths, CHUNK_LENGTH // CHUNK_ROWS), CHUNK_LENGTH
            ):
                arrays = batch[chunk].columns
                results = map(
                    _to_arrow_array, compute(*arrays[num_passthrough:]), arrow_types
                )
                yield pa.record_batch(
                    [*arrays[:num_passthrough], *results], column_names
                )

    input_df = docs.select(*map(column, passthrough_schema.names), *inputs)
    renamed_df = input_df.toDF(*(f"c{i}" for i in range(len(input_df.columns))))
    return renamed_df.mapInArrow(process_batches, schema).toDF(
        *passthrough_schema.names, *added_schema.names
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the numeric column `key` so that no key spans multiple batches."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        keys = buffer[key].to_numpy()
        if len(keys) and (last_key_start := int(np.searchsorted(keys, keys[-1]))):
            yield buffer[:last_key_start]
            buffer = buffer[last_key_start:]
    if buffer is not None and len(buffer):
        yield buffer


def slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `limit`, or one oversized item."""
    cumulative_weights = counts_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            int(
                np.searchsorted(
                    cumulative_weights, cumulative_weights[start] + limit, "right"
                )
            )
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every i."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


class WorkerCache(Generic[Built]):
    """An object built lazily from broadcast data once per Python worker and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *data: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Built:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["data"])
        return cache["built"]


def _lengths(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).to_numpy().astype(np.int64)


def _to_arrow_array(values: Any, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
