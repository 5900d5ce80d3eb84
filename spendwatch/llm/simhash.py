"""Near-duplicate detection using 64-bit SimHash fingerprints of word shingles.

Fingerprints are deduplicated before the search, so exact duplicates cost the same as a single
document. `pigeonhole` then runs an exact Hamming distance search over the distinct fingerprints.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    struct,
    xxhash64,
)

from spendwatch.llm.batches import annotate, counts_to_offsets
from spendwatch.llm.frames import (
    join_lookup,
    column,
    pack_row,
    sanitise_text,
    unpack_row,
)
from spendwatch.llm.pigeonhole import find_hamming_edges
from spendwatch.llm.words import counts_to_run_ids, shingles, split_words
from spendwatch.operators.components import connected_components
from spendwatch.operators.ranking import first_per_group
from spendwatch.sources import scratch

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def fingerprint(
    docs: DataFrame,
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a bigint `fingerprint` column: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. Text with fewer than
    `shingle_words` words forms a single shingle. Null text or text with no words hashes to 0.
    """

    def compute(texts: pa.Array) -> list[np.ndarray]:
        return [_compute_fingerprints(texts, shingle_words)]

    return annotate(docs, [sanitise_text(text)], compute, "fingerprint bigint", keep)


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return only the id, `fingerprint`, `component_id` and `component_size` of each row.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the
    smallest id in the row's connected component, and is null only if all of its ids are null.
    Texts with no words form one group. Duplicate rows are preserved and counted individually.
    """
    rows = docs.select(column(doc_id).alias("id"), column(text).alias("text"))
    grouped = _with_groups(
        fingerprint(rows, "text", shingle_words, keep=["id"]), max_distance
    )
    group_stats = grouped.groupBy("group").agg(
        F.min("id").alias("first"), count("*").alias("size")
    )
    duplicate_groups = scratch.stage(group_stats.filter("size > 1"))
    return join_lookup(
        grouped, duplicate_groups, "group", row_id="id", how="left"
    ).select(
        col("id").alias(doc_id),
        "fingerprint",
        coalesce("first", "id").alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, with null ids ordered last. Ties are broken by a hash
    so that the result is deterministic.
    """
    key = concat_ws(":", column(doc_id).cast("string"), xxhash64(column(text))).alias(
        "key"
    )
    rows = docs.select(key, column(doc_id).alias("id"), column(text).alias("text"))
    fingerprints = fingerprint(rows, "text", shingle_words, keep=["key", "id"])
    first_key = F.min(struct(isnull("id"), "id", "key"))["key"]
    canonical_keys = (
        _with_groups(fingerprints, max_distance)
        .groupBy("group")
        .agg(first_key.alias("key"))
    )
    non_text_values = pack_row([name for name in docs.columns if name != text]).cast(
        "string"
    )
    keyed = docs.select(
        key, xxhash64(non_text_values).alias("tie"), pack_row(docs.columns)
    )
    deduplicated = first_per_group(keyed, ["key"], "tie")
    return unpack_row(
        deduplicated.join(canonical_keys.select("key"), "key", "left_semi"), {}
    )


def _with_groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add a `group` column with the representative fingerprint of the row's connected component."""
    fingerprints = scratch.stage(fingerprints)
    distinct_fingerprints = scratch.stage(fingerprints.select("fingerprint").distinct())
    edges = find_hamming_edges(distinct_fingerprints, max_distance)
    components = connected_components(edges).toDF("fingerprint", "group")
    joined = join_lookup(
        fingerprints, components, "fingerprint", row_id="id", how="left"
    )
    return joined.withColumn("group", coalesce("group", "fingerprint"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    windows = shingles(words.counts, shingle_words)
    # Join all words with single spaces so that each shingle is a contiguous slice of one buffer.
    word_list = pa.ListArray.from_arrays(
        [0, len(words.values)], words.values.cast(pa.binary())
    )
    joined = pc.binary_join(word_list, b" ")[0].as_py()
    offsets = counts_to_offsets(pc.binary_length(words.values).to_numpy() + 1)
    bounds = zip(
        memoryview(offsets[windows.first]), memoryview(offsets[windows.stop] - 1)
    )
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[start:end], HASH_SEED) for start, end in bounds), "<u8"
    )

    # Build a per-text histogram for each hash byte, then convert it to votes for its eight bits.
    byte_to_bits = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)
    bin_offsets = counts_to_run_ids(windows.counts) * 256
    votes = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(votes) > windows.counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
