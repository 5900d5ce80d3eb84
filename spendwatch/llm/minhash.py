"""MinHash signatures of word shingles, and near-duplicate clustering by exact Jaccard similarity.

Locality-sensitive hashing (LSH) selects texts that share a signature band as candidates. These are
grouped without enumerating pairs, then verified in bounded-size tiles that emit spanning forests.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from spendwatch.llm.batches import annotate, counts_to_offsets, rebatch_by_key
from spendwatch.llm.frames import join_lookup, column, sanitise_text
from spendwatch.llm.words import (
    hash_shingles,
    counts_to_run_ids,
    splitmix64,
    shingles,
    split_words,
)
from spendwatch.operators.components import connected_components, min_connected_node
from spendwatch.operators.ranking import first_per_group
from spendwatch.sources import scratch

MIN_SIMILARITY = 0.8
# Candidate groups are split into blocks of about this many texts or bytes. A tile pairs two blocks.
BLOCK_TEXTS = 1024
BLOCK_BYTES = 1 << 21
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class MinHasher:
    """MinHash generator using the strongly universal hash functions (a x + b mod 2^64) div 2^32.

    A pair with similarity s shares a band with probability 1 - (1 - s^band_rows)^bands, which by
    default is 0.998 at s = 0.8. Case and spacing are ignored. A text shorter than `shingle_words`
    is treated as a single shingle, and all texts without words have the same signature.
    """

    shingle_words: int = 5
    bands: int = 21
    band_rows: int = 6
    seed: int = 0

    def shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened uint64 shingle hashes and the count per text (at least one)."""
        words = split_words(pc.utf8_lower(texts))
        encoded = words.values.cast(pa.binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)
        windows = shingles(words.counts, self.shingle_words)
        hashes = hash_shingles(
            word_hashes[encoded.indices.to_numpy()], windows, self.shingle_words
        )
        empty_offsets = counts_to_offsets(windows.counts)[:-1][windows.counts == 0]
        return np.insert(hashes, empty_offsets, 0), np.maximum(windows.counts, 1)

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return the minimum 32-bit shingle hashes as an array of shape (texts, permutations)."""
        hashes, counts = self.shingle_hashes(texts)
        keys = hashes >> 32
        starts = counts_to_offsets(counts)[:-1]
        num_perm = self.bands * self.band_rows
        seeds = splitmix64(
            np.arange(1, 2 * num_perm + 1, dtype=np.uint64) + np.uint64(self.seed << 32)
        )
        min_hashes = np.empty((num_perm, len(texts)), np.uint64)
        permuted = np.empty_like(keys)
        for row, (multiplier, increment) in zip(
            min_hashes, splitmix64(seeds).reshape(num_perm, 2)
        ):
            np.multiply(keys, multiplier, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, starts, out=row)
        return (min_hashes.T >> 32).astype("<u4", order="C")

    def buckets(self, texts: pa.Array) -> np.ndarray:
        """Hash each signature band with its index to get LSH buckets of shape (texts, bands)."""
        banded = self.signatures(texts).reshape(len(texts), self.bands, self.band_rows)
        hashes = np.arange(self.bands, dtype=np.uint64) << 32
        for row in range(self.band_rows):
            hashes = splitmix64(hashes + banded[:, :, row])
        return hashes.view(np.int64)


def fingerprint(
    docs: DataFrame,
    texts: Sequence[str] = ("text",),
    hasher: MinHasher = MinHasher(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a binary MinHash `<name>_signature` for each text column, treating nulls as empty.

    Each column after the first also gets `<name>_similarity`: the fraction of its signature that
    matches the first column's, which estimates the Jaccard similarity of their shingles.
    """

    def compute_signatures(*columns: pa.Array) -> list:
        encoded = pa.concat_arrays(columns).dictionary_encode()
        signature_lookup = hasher.signatures(encoded.dictionary)
        first, *others = signatures = np.split(
            signature_lookup[encoded.indices], len(columns)
        )
        packed = ([row.tobytes() for row in signature] for signature in signatures)
        return [*packed, *((other == first).mean(axis=1) for other in others)]

    fields = [f"`{name}_signature` binary" for name in texts]
    fields += [f"`{name}_similarity` double" for name in texts[1:]]
    return annotate(
        docs,
        [sanitise_text(name) for name in texts],
        compute_signatures,
        ", ".join(fields),
        keep,
    )


@scratch.temporary_stages()
def near_duplicate_classes(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_similarity: float = MIN_SIMILARITY,
    hasher: MinHasher = MinHasher(),
) -> DataFrame:
    """Cluster near duplicates, returning only the id, `class_id` and `class_size` of each row.

    Candidates share an edge if the Jaccard similarity of their shingles is at least
    `min_similarity`. `class_id` is the minimum id in the row's connected component. Exact
    duplicates, identified by a 64-bit hash, are verified once. Null texts and texts without words
    form a single cluster.
    """

    def compute_buckets(texts: pa.Array) -> list:
        return [list(hasher.buckets(texts))]

    df = docs.select(column(doc_id).alias("id"), sanitise_text(text).alias("text"))
    df = df.withColumns({"key": xxhash64("text"), "bytes": octet_length("text")})
    keep_columns = ["id", "key", "bytes"]
    banded_df = scratch.stage(
        annotate(
            df, [col("text")], compute_buckets, "buckets array<bigint>", keep_columns
        )
    )
    members_df = join_lookup(df, _find_candidate_groups(banded_df), "key", row_id="id")
    distinct_df = scratch.stage(first_per_group(members_df, ["key"], "id").drop("id"))
    clusters_df = connected_components(
        _build_similarity_edges(distinct_df, hasher, min_similarity)
    ).toDF("key", "class")

    clustered_df = join_lookup(
        banded_df.select("id", "key"), clusters_df, "key", row_id="id", how="left"
    )
    clustered_df = clustered_df.withColumn("class", coalesce("class", "key"))
    sizes_df = clustered_df.groupBy("class").agg(
        F.min("id").alias("first"), count("*").alias("size")
    )
    duplicate_clusters_df = scratch.stage(sizes_df.filter("size > 1"))
    return scratch.checkpoint(
        join_lookup(
            clustered_df, duplicate_clusters_df, "class", row_id="id", how="left"
        ).select(
            col("id").alias(doc_id),
            coalesce("first", "id").alias("class_id"),
            coalesce("size", lit(1)).alias("class_size"),
        )
    )


def _find_candidate_groups(banded_df: DataFrame) -> DataFrame:
    """Map each `key` that shares an LSH bucket to its `group`, group `centre` and block count."""
    entries_df = banded_df.select(
        "id", "key", "bytes", explode("buckets").alias("bucket")
    )
    buckets_df = entries_df.groupBy("bucket").agg(
        F.min("key").alias("hub"), F.max("key").alias("last"), count("*").alias("size")
    )
    shared_buckets_df = scratch.stage(buckets_df.filter("hub < last").drop("last"))
    edges_df = scratch.stage(
        join_lookup(entries_df, shared_buckets_df, "bucket", row_id="id")
        .groupBy("key", "hub", "bytes")
        .agg(F.sum("size").alias("company"))
    )
    groups_df = connected_components(edges_df.select("key", "hub")).toDF("key", "group")
    nodes_df = edges_df.groupBy("key", "bytes").agg(F.sum("company").alias("company"))
    members_df = scratch.stage(join_lookup(nodes_df, groups_df, "key", row_id="key"))
    centre = F.max(struct("company", "key"))["key"].alias("centre")
    group_stats_df = scratch.stage(
        members_df.groupBy("group").agg(centre, _block_count().alias("blocks"))
    )
    return join_lookup(
        members_df.select("key", "group"), group_stats_df, "group", row_id="key"
    )


def _build_similarity_edges(
    texts: DataFrame, hasher: MinHasher, min_similarity: float
) -> DataFrame:
    """Build edges (`a`, `b`) with the same connectivity as an all-pairs comparison of each group.

    Each block is first verified together with its group's centre. This fully resolves small groups
    and, in linear time, large groups of variants of one text. Only texts not connected to the
    centre are compared across blocks, and only if they share enough shingles with other texts.
    """
    block_expr = "pmod(xxhash64(key), blocks)"
    block_ids = expr(
        f"explode(IF(key = centre, sequence(0L, blocks - 1), array({block_expr})))"
    )
    tiles_df = texts.select("*", block_ids.alias("block"), lit(0).alias("stray_block"))
    edges_df = scratch.stage(_verify_candidates(tiles_df, hasher, min_similarity))

    large_groups_df = texts.filter("blocks > 1")
    if large_groups_df.isEmpty():
        return edges_df
    candidate_keys_df = _filter_by_shared_shingles(
        large_groups_df, hasher, min_similarity
    )
    large_groups_df = scratch.stage(
        join_lookup(large_groups_df, candidate_keys_df, "key", row_id="key")
    )
    no_centre_edge_df = large_groups_df.join(
        edges_df.toDF("centre", "key"), ["centre", "key"], "left_anti"
    )
    unmatched_df = scratch.stage(no_centre_edge_df.filter("key <> centre"))
    block_counts_df = scratch.stage(
        unmatched_df.groupBy("group").agg(_block_count().alias("stray_blocks"))
    )
    unmatched_tiles_df = join_lookup(
        unmatched_df, block_counts_df, "group", row_id="key"
    ).selectExpr(
        "*",
        "explode(sequence(0L, blocks - 1)) AS block",
        "pmod(key, stray_blocks) AS stray_block",
    )
    member_tiles_df = join_lookup(
        large_groups_df, block_counts_df, "group", row_id="key"
    ).selectExpr(
        "*",
        f"{block_expr} AS block",
        "explode(sequence(0L, stray_blocks - 1)) AS stray_block",
    )
    return edges_df.union(
        _verify_candidates(
            unmatched_tiles_df.unionByName(member_tiles_df), hasher, min_similarity
        )
    )


def _filter_by_shared_shingles(
    texts: DataFrame, hasher: MinHasher, min_similarity: float
) -> DataFrame:
    """Return keys that could reach `min_similarity`, pruning texts that share only boilerplate."""

    def compute_shingle_sets(batch: pa.Array) -> list:
        hashes, counts = hasher.shingle_hashes(batch)
        return [
            [
                np.unique(text_hashes)
                for text_hashes in np.split(hashes.view(np.int64), counts.cumsum()[:-1])
            ]
        ]

    shingles_df = annotate(
        texts, [col("text")], compute_shingle_sets, "shingles array<bigint>", ["key"]
    )
    below_threshold_df = (
        shingles_df.selectExpr(
            "key", "size(shingles) AS size", "explode(shingles) AS shingle"
        )
        .groupBy("shingle")
        .agg(
            count("*").alias("texts"),
            F.min("key").alias("key"),
            F.min("size").alias("size"),
        )
        .filter("texts = 1")
        .groupBy("key", "size")
        .count()
        .filter((col("size") - col("count")) / col("size") < min_similarity)
    )
    return scratch.stage(
        texts.select("key").join(below_threshold_df, "key", "left_anti")
    )


def _verify_candidates(
    tiles_df: DataFrame, hasher: MinHasher, min_similarity: float
) -> DataFrame:
    """Return a spanning forest of each tile's similarity graph. A centre is always a root (`a`)."""

    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            keys = batch["key"].to_numpy()
            roots = np.arange(len(batch))
            _, starts, sizes = np.unique(
                batch["tile"], return_index=True, return_counts=True
            )
            for start, size in zip(starts, sizes):
                similarity = _pairwise_jaccard(
                    *hasher.shingle_hashes(batch["text"].slice(start, size))
                )
                edges = np.array(np.nonzero(np.triu(similarity >= min_similarity, 1)))
                roots[start : start + size] = start + min_connected_node(size, edges)
            is_child = keys[roots] != keys
            yield pa.record_batch({"a": keys[roots][is_child], "b": keys[is_child]})

    return (
        tiles_df.selectExpr(
            "xxhash64(group, block, stray_block) AS tile", "key", "centre", "text"
        )
        .repartition("tile")
        .sortWithinPartitions("tile", expr("key <> centre"), "key")
        .mapInArrow(build_spanning_forests, "a bigint, b bigint")
    )


def _pairwise_jaccard(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity from the text-shingle incidence matrix."""
    num_texts = len(counts)
    flat_indices = np.unique(
        np.unique(hashes, return_inverse=True)[1] * num_texts
        + counts_to_run_ids(counts)
    )
    shingle_ids, text_ids = np.divmod(flat_indices, num_texts)
    set_sizes = np.bincount(text_ids)
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    col_indices = np.unique(shingle_ids[is_shared], return_inverse=True)[1]
    text_ids = text_ids[is_shared]

    intersection = np.zeros((num_texts, num_texts))
    chunk_size = max(_MATRIX_CELLS // num_texts, 1)
    for start in range(0, col_indices.max(initial=-1) + 1, chunk_size):
        chunk = slice(*np.searchsorted(col_indices, [start, start + chunk_size]))
        incidence = np.zeros(
            (num_texts, col_indices[chunk][-1] - start + 1), np.float32
        )
        incidence[text_ids[chunk], col_indices[chunk] - start] = 1
        intersection += incidence @ incidence.T
    return intersection / (set_sizes[:, None] + set_sizes - intersection)


def _block_count() -> Column:
    return ceil(greatest(count("*") / BLOCK_TEXTS, F.sum("bytes") / BLOCK_BYTES))
