"""Word tokenization and shingling for batches of texts, using flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count

from spendwatch.llm.batches import counts_to_offsets, concat_ranges
from spendwatch.llm.frames import sanitise_text

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


class Words(NamedTuple):
    """The flattened words of a batch of texts, in order, with the word count per text."""

    values: pa.Array
    counts: np.ndarray


class Shingles(NamedTuple):
    """Shingles as word index ranges [`first`, `stop`), with the shingle count per text."""

    first: np.ndarray
    stop: np.ndarray
    counts: np.ndarray


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return regexp_count(sanitise_text(text), lit(WORD)).cast("bigint")


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return Words(
        tokens.filter(is_word),
        sum_runs(is_word, pc.list_value_length(token_lists).to_numpy()),
    )


def shingles(word_counts: np.ndarray, shingle_size: int) -> Shingles:
    """Build all shingles of `shingle_size` words. Shorter texts yield one and empty texts none."""
    counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = concat_ranges(counts_to_offsets(word_counts)[:-1], counts)
    return Shingles(
        starts,
        starts + np.repeat(np.minimum(word_counts, shingle_size), counts),
        counts,
    )


def hash_shingles(
    word_hashes: np.ndarray, windows: Shingles, shingle_size: int
) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each shingle from its uint64 word hashes."""
    hashes = np.zeros(len(windows.first), np.uint64)
    for offset in range(shingle_size):
        indices = windows.first + offset
        hashes += word_hashes.take(indices, mode="clip") * (indices < windows.stop)
        hashes = splitmix64(hashes)
    return hashes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a permutation of uint64 with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand consecutive run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def sum_runs(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each consecutive run of integers, returning 0 for an empty run."""
    return np.diff(counts_to_offsets(values)[counts_to_offsets(counts)])
