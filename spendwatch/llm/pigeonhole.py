"""Exact Hamming-distance linking of 64-bit values using the generalised pigeonhole principle.

See Qin et al., "GPH: Similarity Search in Hamming Space", ICDE 2018. Split the bits into m
partitions and assign each a threshold of at least -1, with thresholds summing to `max_distance` - m + 1.
Two values within `max_distance` then differ by at most the threshold in some partition. Any such
allocation finds every matching pair, so each value can use its cheapest one: it skips the
partitions where it has many candidates and probes a larger radius in the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, posexplode

from spendwatch.llm.batches import concat_ranges, slices, rebatch_by_key
from spendwatch.llm.frames import join_lookup
from spendwatch.llm.words import splitmix64
from spendwatch.operators.components import min_connected_node
from spendwatch.sources import scratch

BITS = 64
# Bit partitions are counted in pieces of at most this many bits to bound the histogram size.
PIECE_BITS = 13
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50
# A bucket is verified in tiles of about this many probes by this many indexed values.
TILE_SIDE = 2048
ROWS_AT_ONCE = 1 << 19


def find_hamming_edges(
    values_df: DataFrame, max_distance: int, num_bit_partitions: int | None = None
) -> DataFrame:
    """Return edges (`a`, `b`) that connect exactly the values transitively within `max_distance` bits.

    Verified pairs are reduced locally to a spanning forest, so a dense cluster yields about as
    many edges as it has members.

    Args:
        values_df: A materialised DataFrame with one column of distinct, non-null bigints.
        num_bit_partitions: The number of bit partitions. Defaults to the cheapest for the row count.
            Affects only performance, not the connected components.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"the distance must be from 0 to {BITS - 1}, not {max_distance}"
        )
    values_df = values_df.toDF("value")
    row_count, correlation = bit_correlation(values_df)
    parts = partition_bits(
        correlation,
        num_bit_partitions or choose_partition_count(row_count, max_distance),
    )
    tables = values_df.sparkSession.sparkContext.broadcast(
        _build_distance_tables(values_df, parts, max_distance)
    )

    def index_and_probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["value"].to_numpy().view(np.uint64)
            costs = [
                _estimate_costs(values, *part, row_count, max_distance)
                for part in zip(parts, tables.value)
            ]
            for part_index, (bits, thresholds) in enumerate(
                zip(parts, allocate_thresholds(costs))
            ):
                yield from _generate_bucket_entries(
                    values, part_index, bits, radius=0, probing=False
                )
                for radius in range(thresholds.max(initial=-1) + 1):
                    yield from _generate_bucket_entries(
                        values[thresholds >= radius], part_index, bits, radius, True
                    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile"):
            yield from _build_verified_forest(tiles, max_distance)

    entries_df = values_df.mapInArrow(
        index_and_probe, "bucket bigint, value bigint, probing boolean"
    )
    tiled_df = (
        _split_skewed_buckets(entries_df)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiled_df.mapInArrow(verify_candidates, "a bigint, b bigint").distinct()


def bit_correlation(values_df: DataFrame) -> tuple[int, np.ndarray]:
    """Return the row count and the matrix of absolute correlations between bit positions."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_counts = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = np.ones((len(batch), BITS + 1))
            bits[:, :BITS] = (
                batch.column(0).to_numpy()[:, None] >> np.arange(BITS)
            ) & 1
            pair_counts += bits.T @ bits
        cells = np.flatnonzero(pair_counts)
        yield pa.record_batch(
            {"cell": cells, "rows": pair_counts.ravel()[cells].astype(np.int64)}
        )

    partial_counts_df = values_df.mapInArrow(count_pairs, "cell bigint, rows bigint")
    pair_counts = np.zeros((BITS + 1, BITS + 1))
    for cell, count in partial_counts_df.groupBy("cell").sum("rows").collect():
        pair_counts.flat[cell] = count
    row_count = int(pair_counts[BITS, BITS])
    joint_probs = pair_counts[:BITS, :BITS] / max(row_count, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return row_count, np.abs(covariance) / np.outer(stddev, stddev)


def choose_partition_count(rows: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer, wider partitions need more probes; narrower ones produce more false-positive candidates.
    """

    def estimate_cost(num_parts: int) -> float:
        allocations = zip(
            _even_split(BITS, num_parts), _even_split(max_distance + 1, num_parts)
        )
        return sum(
            _hamming_ball_size(width, n - 1) * (PROBE_COST + rows / 2**width)
            for width, n in allocations
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def partition_bits(correlation: np.ndarray, num_parts: int) -> list[list[int]]:
    """Greedily group the most correlated bits into partitions of near-equal width.

    This confines skew to a few partitions, which values in hot buckets can then skip.
    """
    unassigned_bits, parts = list(range(BITS)), []
    for width in _even_split(BITS, num_parts):
        part: list[int] = []
        while len(part) < width:
            affinity = correlation[
                np.ix_(unassigned_bits, part or unassigned_bits)
            ].sum(axis=1)
            part.append(unassigned_bits.pop(int(affinity.argmax())))
        parts.append(part)
    return parts


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Find the cheapest valid thresholds by dynamic programming, as a partitions x values array.

    `costs[p][v, u]` is the cost of threshold u - 1 for value v in partition p. For each value, u
    must sum across partitions to the last column index, which is the maximum distance plus one.
    """
    min_costs, backpointers = costs[0], []
    budgets = range(min_costs.shape[1])
    for cost in costs[1:]:
        options = [
            min_costs[:, budget::-1] + cost[:, : budget + 1] for budget in budgets
        ]
        backpointers.append(
            np.column_stack([option.argmin(axis=1) for option in options])
        )
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    remaining = np.full(len(min_costs), budgets[-1])
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[np.arange(len(min_costs)), remaining])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def _build_distance_tables(
    values_df: DataFrame, parts: list[list[int]], max_distance: int
) -> list[list]:
    """Tabulate the fraction of values at each distance from each bit pattern, per partition and piece."""
    masks = [np.uint64(_mask(piece)) for bits in parts for piece in _split_bits(bits)]
    pattern_cols = [col("value").bitwiseAND(int(mask.view(np.int64))) for mask in masks]
    histogram_df = (
        values_df.select(posexplode(F.array(*pattern_cols)))
        .groupBy("pos", "col")
        .count()
    )
    piece_ids, patterns, counts = (
        array.to_numpy() for array in histogram_df.toArrow().columns
    )

    def build_table(piece: list[int]) -> np.ndarray:
        in_piece = piece_ids == masks.index(_mask(piece))
        fractions = np.zeros((1 << len(piece), max_distance + 1), np.float32)
        fractions[_extract_bits(patterns[in_piece].view(np.uint64), piece), 0] = (
            counts[in_piece] / counts[in_piece].sum()
        )
        for bit in range(len(piece)):
            fractions[:, 1:] += fractions[np.arange(len(fractions)) ^ (1 << bit), :-1]
        return fractions

    return [[build_table(piece) for piece in _split_bits(bits)] for bits in parts]


def _estimate_costs(
    values: np.ndarray,
    bits: list[int],
    tables: list[np.ndarray],
    rows: int,
    max_distance: int,
) -> np.ndarray:
    """Estimate candidate plus probe cost for each threshold from -1, assuming independent pieces."""
    fractions = np.zeros((len(values), max_distance + 1))
    fractions[:, 0] = 1
    for piece, table in zip(_split_bits(bits), tables):
        piece_fractions = table[_extract_bits(values, piece)]
        convolved = [
            (fractions[:, d::-1] * piece_fractions[:, : d + 1]).sum(axis=1)
            for d in range(max_distance + 1)
        ]
        fractions = np.column_stack(convolved)
    probe_counts = np.array(
        [
            float(_hamming_ball_size(len(bits), radius))
            for radius in range(max_distance + 1)
        ]
    )
    return np.pad(
        rows * fractions.cumsum(axis=1) + PROBE_COST * probe_counts, ((0, 0), (1, 0))
    )


def _generate_bucket_entries(
    values: np.ndarray, part: int, bits: list[int], radius: int, probing: bool
) -> Iterator[pa.RecordBatch]:
    """Emit each value to every bucket exactly `radius` bits away within one bit partition."""
    flip_masks = np.array(
        [_mask(flipped_bits) for flipped_bits in combinations(bits, radius)], np.uint64
    )
    for chunk in slices(np.full(len(values), len(flip_masks)), ROWS_AT_ONCE):
        patterns = (values[chunk, None] & np.uint64(_mask(bits))) ^ flip_masks
        yield pa.record_batch(
            {
                "bucket": (splitmix64(patterns.ravel()) + np.uint64(part)).view(
                    np.int64
                ),
                "value": np.repeat(values[chunk], len(flip_masks)).view(np.int64),
                "probing": np.full(patterns.size, probing),
            }
        )


def _split_skewed_buckets(entries_df: DataFrame) -> DataFrame:
    """Split skewed buckets into a grid of tiles that pairs each probe with each indexed value once."""
    grids_df = entries_df.groupBy("bucket").agg(
        ceil(count_if("probing") / TILE_SIDE).alias("height"),
        ceil(count_if(~col("probing")) / TILE_SIDE).alias("width"),
    )
    skewed_df = scratch.stage(grids_df.filter("height > 1 OR width > 1"))
    joined_df = join_lookup(
        entries_df, skewed_df, "bucket", row_id="value", how="left"
    ).fillna(1)
    tile_expr = """IF(probing, xxhash64(bucket, pmod(xxhash64(value), height), across),
                          xxhash64(bucket, across, pmod(xxhash64(value), width)))"""
    return (
        joined_df.filter("height > 0 AND width > 0")
        .selectExpr(
            "*", "explode(sequence(0L, IF(probing, width, height) - 1)) AS across"
        )
        .selectExpr(f"{tile_expr} AS tile", "value", "probing")
    )


def _build_verified_forest(
    tiles: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    tile_ids, values, is_probe = (
        array.to_numpy(zero_copy_only=False) for array in tiles.columns
    )
    probes = values[is_probe]
    indexed = values[~is_probe]
    starts = np.searchsorted(tile_ids[~is_probe], tile_ids[is_probe], "left")
    counts = np.searchsorted(tile_ids[~is_probe], tile_ids[is_probe], "right") - starts
    for chunk in slices(counts, ROWS_AT_ONCE):
        a = np.repeat(probes[chunk], counts[chunk])
        b = indexed[concat_ranges(starts[chunk], counts[chunk])]
        is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (a < b)
        nodes, endpoints = np.unique(
            np.r_[a[is_match], b[is_match]], return_inverse=True
        )
        roots = nodes[min_connected_node(len(nodes), endpoints.reshape(2, -1))]
        yield pa.record_batch({"a": roots[roots != nodes], "b": nodes[roots != nodes]})


def _split_bits(bits: list[int]) -> list[list[int]]:
    return [
        piece.tolist()
        for piece in np.array_split(bits, math.ceil(len(bits) / PIECE_BITS))
    ]


def _extract_bits(values: np.ndarray, bits: list[int]) -> np.ndarray:
    return sum(((values >> bit) & 1) << position for position, bit in enumerate(bits))


def _mask(bits: Sequence[int]) -> int:
    return sum(1 << bit for bit in bits)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, num_flips) for num_flips in range(radius + 1))


def _even_split(total: int, num_parts: int) -> list[int]:
    return [total // num_parts + (i < total % num_parts) for i in range(num_parts)]
