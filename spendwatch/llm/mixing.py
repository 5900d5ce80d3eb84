"""Curriculum-based data mixing, with source weights that change over the course of training.

The integral of a source's weight determines its share of the budget. Scaled to the source's target,
the running integral is its cumulative demand: how much of it training should have consumed so far.
Each source's documents are ordered pseudo-randomly and repeated across epochs. A document is
scheduled when demand reaches its midpoint offset, and sorting by that time interleaves the sources.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    element_at,
    expr,
    greatest,
    lit,
    posexplode,
    sequence,
    sqrt,
    transform,
    xxhash64,
)

from spendwatch.llm.frames import column, pack_row, uniform, unpack_row
from spendwatch.llm.spans import let
from spendwatch.llm.words import word_count
from spendwatch.operators.joins import lookup
from spendwatch.sources import scratch

# Each source has its own schedule, so the source count is bounded by configuration.
MAX_SOURCES = 100_000
# Running totals are computed per slice to distribute a large source across many tasks.
# There are at most MAX_SLICES slices plus one per source, few enough to broadcast their offsets.
MAX_SLICES = 250_000
MIN_SLICE_ROWS = 128


@dataclass(frozen=True)
class Curriculum:
    """Per-source weight schedules and size limits for a training mix.

    Attributes:
        weights: Each source's weight at each knot, linearly interpolated between knots. The key
            None represents the null source. Unlisted sources are excluded.
        knots: Strictly increasing times, from 0 at the start of training to 1 at the end.
        budget: The size of the mix as a multiple of the total corpus size.
        max_epochs: The cap on a source's contribution, as a multiple of its size. Any excess is
            redistributed to other sources by weight, or dropped if they are all capped.
    """

    weights: Mapping[str | None, Sequence[float]]
    knots: Sequence[float] = (0.0, 1.0)
    budget: float = 1.0
    max_epochs: float = 1.0

    def __post_init__(self) -> None:
        if len(self.knots) < 2 or (np.diff(self.knots) <= 0).any():
            raise ValueError("a curriculum needs two or more rising knots")
        if any(
            len(row) != len(self.knots) or min(row) < 0 for row in self.weights.values()
        ):
            raise ValueError("each source needs one weight of 0 or more per knot")
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "the budget must not be negative, and max_epochs must be positive"
            )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]], source: str = "source"
) -> dict[str | None, Sequence[float]]:
    """Assign `schedules` round-robin to the sources in `docs`, sorted by code point, nulls last."""
    return dict(
        zip(
            _count_rows_by_source(docs.select(column(source).cast("string"))),
            cycle(schedules),
        )
    )


def plan_mix(
    docs: DataFrame,
    curriculum: Curriculum,
    size: Column | None = None,
    doc_id: str = "doc_id",
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, `target`, `taken` and `positions` to every row.

    `positions` has one entry per sampled copy of the document: the scheduled offset of its midpoint
    in the mix, in units of `size`. Documents are never split, so a source deviates from its
    `target` by at most half a document. The result is independent of input partitioning.

    Null is treated as a regular source. Documents of size 0 are never sampled. Duplicate rows and
    rows with null or duplicate ids are treated as separate documents.

    Args:
        size: Document size, defaulting to the word count of `text`. Nulls and negatives count as 0.
    """
    size = word_count("text") if size is None else size
    df = docs.select(
        pack_row(docs.columns),
        column(source).cast("string").alias("source"),
        greatest(size.cast("bigint"), lit(0)).alias("size"),
    )
    row_hash = xxhash64(col("row").cast("string"))
    sampling_key = coalesce(col("row")[doc_id].cast("string"), row_hash.cast("string"))
    df = df.withColumn("draw", uniform(lit(seed), sampling_key))

    counts = _count_rows_by_source(df.select("source"))
    sliced_df = _with_source_slices(df, counts)
    slice_totals_df = scratch.stage(
        sliced_df.groupBy("number", "slice").agg(F.sum("size").alias("total"))
    )
    source_totals = dict(slice_totals_df.groupBy("number").sum("total").collect())
    source_sizes = np.array(
        [source_totals[index] for index in range(len(counts))], np.int64
    )
    rates, demand = _demand_curves(curriculum, list(counts), source_sizes)

    offset = F.sum("total").over(Window.partitionBy("number").orderBy("slice")) - col(
        "total"
    )
    offsets_df = slice_totals_df.select("number", "slice", offset.alias("offset"))
    curves = pa.table(
        {
            "number": np.arange(len(source_sizes)),
            "source_size": source_sizes,
            "rates": pa.array(rates.tolist(), pa.list_(pa.float64())),
            "demand": pa.array(demand.tolist(), pa.list_(pa.float64())),
        }
    )
    slice_window = Window.partitionBy("number", "slice").orderBy("draw", row_hash)
    running_total = F.sum("size").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    planned_df = (
        sliced_df.withColumn("through", running_total)
        .join(broadcast(offsets_df), ["number", "slice"])
        .join(broadcast(docs.sparkSession.createDataFrame(curves)), "number")
        .withColumn("target", element_at("demand", -1))
        .withColumn(
            "positions", _positions(curriculum, rates.sum(axis=0), demand.sum(axis=0))
        )
        .withColumn("taken", col("size") * F.size("positions"))
    )
    new_columns = ("size", "source_size", "target", "taken", "positions")
    return unpack_row(planned_df, {name: col(name) for name in new_columns})


def mix(
    docs: DataFrame,
    curriculum: Curriculum,
    size: Column | None = None,
    doc_id: str = "doc_id",
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Return the rows sampled by `plan_mix`, once per `epoch`, globally sorted by `position`.

    Ties are broken by source and id. Once written, file name order gives the training order.
    """
    packed_df = docs.select(
        pack_row(docs.columns).alias("document"),
        column(doc_id).alias("id"),
        column(source).alias("source"),
        (word_count("text") if size is None else size).alias("size"),
    )
    planned_df = plan_mix(packed_df, curriculum, col("size"), "id", "source", seed)
    exploded_df = planned_df.select(
        "*", posexplode("positions").alias("epoch", "position")
    )
    sorted_df = exploded_df.orderBy("position", "source", "id").withColumnRenamed(
        "document", "row"
    )
    return unpack_row(sorted_df, {"epoch": col("epoch"), "position": col("position")})


def with_stored_order(docs: DataFrame) -> DataFrame:
    """Add `sequence`, a zero-based row index across the input Parquet files in file name order.

    Spark does not guarantee read order, so this recovers the curriculum order of a written mix.
    The index is null for rows that are not read directly from files.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        df = docs.select(
            pack_row(docs.columns), metadata["file_path"], metadata["row_index"]
        )
    except AnalysisException:
        return docs.withColumn("sequence", lit(None).cast("bigint"))
    df = df.toDF("row", "file", "index")
    files_df = df.groupBy("file").agg(expr("max(index) + 1 AS rows"))
    # This unpartitioned window processes only one row per file.
    offset = F.sum("rows").over(Window.orderBy("file")) - col("rows")
    files_df = scratch.checkpoint(files_df.withColumn("first", offset))
    joined_df = lookup(
        df, files_df, "file", row_id="index", measure=True, frequency="rows"
    )
    return unpack_row(joined_df, {"sequence": col("first") + col("index")})


def allocate_budget(
    budget: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Allocate `budget` in proportion to `weights`, redistributing any excess over `limits`."""
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        shares[is_active] = (
            (budget - shares[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        if not (exceeds_limit := shares > limits).any():
            break
        shares[exceeds_limit] = limits[exceeds_limit]
        is_active &= ~exceeds_limit
    return shares


def _count_rows_by_source(sources_df: DataFrame) -> dict[str | None, int]:
    counts_df = sources_df.toDF("source").groupBy("source").count()
    counts = counts_df.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(counts) > MAX_SOURCES:
        raise ValueError(
            f"over {MAX_SOURCES} sources; group them before giving them schedules"
        )
    return dict(counts)


def _with_source_slices(rows: DataFrame, counts: Mapping[str | None, int]) -> DataFrame:
    """Add the source index `number` and a `slice` index that buckets each source by `draw`."""
    rows_per_slice = max(MIN_SLICE_ROWS, sum(counts.values()) / MAX_SLICES)
    table = pa.table(
        {
            "name": pa.array(list(counts), pa.string()),
            "number": np.arange(len(counts)),
            "slices": np.ceil(np.array(list(counts.values())) / rows_per_slice),
        }
    )
    sources_df = broadcast(rows.sparkSession.createDataFrame(table))
    joined_df = rows.join(sources_df, col("source").eqNullSafe(col("name")))
    return joined_df.selectExpr(
        "row", "size", "draw", "number", "floor(draw * slices) AS slice"
    )


def _demand_curves(
    curriculum: Curriculum, sources: Sequence[str | None], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the demand rate and cumulative demand (ending at the target) per source and knot."""
    num_knots = len(curriculum.knots)
    weights = np.array(
        [curriculum.weights.get(name, [0] * num_knots) for name in sources], float
    )
    weights = weights.reshape(-1, num_knots)
    areas = (weights[:, 1:] + weights[:, :-1]) / 2 * np.diff(curriculum.knots)
    integral = np.pad(areas.cumsum(axis=1), ((0, 0), (1, 0)))
    total_weights = integral[:, -1]
    targets = allocate_budget(
        curriculum.budget * sizes.sum(), total_weights, curriculum.max_epochs * sizes
    )
    normaliser = np.where(total_weights > 0, total_weights, 1)[:, None]
    return (
        weights / normaliser * targets[:, None],
        integral / normaliser * targets[:, None],
    )


def _positions(
    curriculum: Curriculum, total_rates: np.ndarray, total_demand: np.ndarray
) -> Column:
    """Return, per sampled epoch, the total demand when source demand reaches the row's midpoint."""
    rates, demand = col("rates"), col("demand")
    total_rates_col = lit(total_rates.tolist())
    total_demand_col = lit(total_demand.tolist())
    durations = lit(np.diff(curriculum.knots).astype(float).tolist())

    def interpolate_position(midpoint: Column, knot: Column) -> Column:
        def slope(values: Column) -> Column:
            return (values[knot + 1] - values[knot]) / durations[knot]

        # Demand is quadratic in time since the knot; this root is numerically stable for any slope.
        remaining = midpoint - demand[knot]
        final_rate = sqrt(
            greatest(rates[knot] ** 2 + 2 * slope(rates) * remaining, lit(0.0))
        )
        elapsed = 2 * remaining / (rates[knot] + final_rate)
        return total_demand_col[knot] + elapsed * (
            total_rates_col[knot] + slope(total_rates_col) * elapsed / 2
        )

    def find_position(midpoint: Column) -> Column:
        last_knot = (
            F.size(F.filter(demand, lambda knot_demand: knot_demand < midpoint)) - 1
        )
        return let(last_knot, lambda knot: interpolate_position(midpoint, knot))

    first_midpoint = expr("offset + through - size / 2")
    epochs = sequence(lit(0), lit(math.ceil(curriculum.max_epochs) - 1))
    midpoints = transform(
        epochs, lambda epoch: first_midpoint + epoch * col("source_size")
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (col("size") > 0) & (midpoint < col("target"))
    )
    return transform(sampled_midpoints, find_position)
