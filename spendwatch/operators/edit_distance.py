"""An exact similarity self-join for edit distances up to 2 that avoids comparing all pairs.

Blocking: each text is split into `SEGMENTS` segments. Two edits affect at most two segments, so
similar texts match once the right two are masked. Each mask produces a blocking key, and texts
are compared only within a block.

Oversized blocks: texts that share most of their characters can fill a block without matching.
Where it is cheaper than pairwise comparison, each member instead generates patterns with up to two
wildcards at the positions where members can differ. Texts that share a pattern are guaranteed to
be within two edits, so the cost grows only with the number of texts and true matches.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    left,
    length,
    levenshtein,
    lit,
    reverse,
    sequence,
)

from spendwatch.operators.frames import ensure_min_partitions
from spendwatch.operators.joins import repartition_with_salt, lookup
from spendwatch.operators.sieve import split_by_bloom_filter
from spendwatch.sources import scratch

MAX_DISTANCE = 2
SEGMENTS = 6
MAX_BLOCK = 32
# Large blocks are split into shards of this many members, each compared in a separate task.
SHARD_MEMBERS = 256
# Each text belongs to dozens of blocks, so partitions are sized by block entries, not by texts.
ENTRIES_PER_TASK = 500_000

# Possible shifts of the substring between two edited segments, keyed by how many characters
# longer a text is than its match (0, 1 or 2).
_SHIFTS = {0: (0, -1, 1), 1: (0, 1), 2: (1,)}
_BLANKINGS = [
    (first, second, length_diff, shift)
    for first, second in combinations(range(SEGMENTS), 2)
    for length_diff, shifts in _SHIFTS.items()
    for shift in (shifts if second > first + 1 else shifts[:1])
]

# `text` with a wildcard (U+0000) in slot `a` and, if `b` is not null, in the later slot `b`.
# Slot 2k is the gap after k characters, and slot 2k + 1 is the character that follows the gap.
_PATTERN = """concat_ws(chr(0),
                        substr(text, 1, a DIV 2),
                        substr(text, 1 + (a + 1) DIV 2, b DIV 2 - (a + 1) DIV 2),
                        substr(text, 1 + (nvl(b, a) + 1) DIV 2))"""


def find_similar_text_pairs(
    texts: DataFrame,
    every_pair: bool = True,
    max_block: int = MAX_BLOCK,
    pattern_cost: float = 1,
) -> DataFrame:
    """Find pairs of texts with a Levenshtein distance of 1 or 2, measured in code points.

    Args:
        texts: A checkpointed DataFrame of `id` and `text`, both unique. Texts must not be empty
            or contain U+0000.
        every_pair: If false, a large cluster of mutually similar texts is linked only through
            its longest member. This preserves the connected components and each text's maximum
            similarity while keeping the number of pairs linear.
        max_block: The largest block size that always uses pairwise comparison.
        pattern_cost: The cost of generating one pattern, relative to one comparison.

    Returns:
        `id_a` and `id_b` (with `id_a` < `id_b`), `distance`, and `similarity`, defined as
        1 - distance / length of the longer text.
    """
    texts = texts.select("id", "text")
    num_partitions = _estimate_num_partitions(texts, lit(len(_BLANKINGS)))
    members = _get_block_members(
        _generate_blocking_keys(ensure_min_partitions(texts, num_partitions)),
        texts,
        num_partitions,
    )
    small_blocks = members.filter(f"size <= {max_block}")
    oversized_blocks = members.filter(f"size > {max_block}")
    candidates = _pair_within_blocks(small_blocks)
    if not oversized_blocks.isEmpty():
        oversized_blocks = _with_wildcard_positions(oversized_blocks)
        use_patterns = expr(f"{pattern_cost} * pow(slot_count, 2) / 2 < size")
        candidates = candidates.union(
            _pair_within_blocks(oversized_blocks.filter(~use_patterns))
        )
        pattern_members = _split_blocks_by_pattern(
            oversized_blocks.filter(use_patterns), texts
        )
        patterns = pattern_members.selectExpr(f"{_PATTERN} AS pattern", "id", "text")
        generate_pairs = _pair_by_pattern if every_pair else _pair_with_longest
        candidates = candidates.unionByName(
            generate_pairs(patterns).select(candidates.columns)
        )

    return (
        candidates.filter("id <> other_id")
        .withColumn("distance", levenshtein("text", "other_text", MAX_DISTANCE))
        .filter("distance > 0")
        .selectExpr(
            "least(id, other_id) AS id_a",
            "greatest(id, other_id) AS id_b",
            "distance",
            "1 - distance / greatest(length(text), length(other_text)) AS similarity",
        )
        .distinct()
    )


def _estimate_num_partitions(rows: DataFrame, entries_per_row: Column) -> int:
    """Estimate the partition count from the approximate number of block entries per row."""
    num_partitions = (
        rows.agg(ceil(F.sum(entries_per_row) / ENTRIES_PER_TASK)).first()[0] or 0
    )
    return max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism)


def _generate_blocking_keys(texts: DataFrame) -> DataFrame:
    """Generate each text's own (`home`) blocking keys and those of same-size or shorter matches."""
    masks_sql = ", ".join(map(str, _BLANKINGS))
    return (
        texts.withColumn("length", length("text"))
        .selectExpr(
            "*", f"inline(array({masks_sql})) AS (first, second, surplus, shift)"
        )
        .withColumn("size", expr("length - surplus"))
        .filter("size > 0")
        .selectExpr("*", *_segment_bounds("size", "first", "second"))
        .selectExpr(
            "id",
            "surplus = 0 AND shift = 0 AS home",
            f"(size * {SEGMENTS} + first) * {SEGMENTS} + second AS blanking",
            """xxhash64(size, first, second,
                        substr(text, 1, head_end),
                        substr(text, 1 + middle_start + shift, middle_end - middle_start),
                        substr(text, 1 + tail_start + surplus)) AS block""",
        )
    )


def _segment_bounds(size: str, first: str, second: str) -> list[str]:
    return [
        f"int({size} * {first} DIV {SEGMENTS}) AS head_end",
        f"int({size} * ({first} + 1) DIV {SEGMENTS}) AS middle_start",
        f"int({size} * {second} DIV {SEGMENTS}) AS middle_end",
        f"int({size} * ({second} + 1) DIV {SEGMENTS}) AS tail_start",
    ]


def _with_wildcard_positions(oversized_blocks: DataFrame) -> DataFrame:
    """Add each member's candidate wildcard `slots` and its block's estimated `slot_count`.

    Edits are never needed outside the two masked segments, or within the block's common prefix and
    suffix. Each bound holds independently, so the tighter one is used for each block.
    """
    mask_exprs = (
        f"(blanking DIV {SEGMENTS**2})",
        f"(blanking DIV {SEGMENTS} % {SEGMENTS})",
        f"(blanking % {SEGMENTS})",
    )
    block_stats = scratch.checkpoint(
        oversized_blocks.groupBy("block")
        .agg(
            count("*").alias("size"),
            F.min("blanking").alias("blanking"),
            _common_prefix_length(col("text")).alias("head"),
            _common_prefix_length(reverse("text")).alias("tail"),
            F.min(length("text")).alias("shortest"),
        )
        .withColumn("tail", expr("least(tail, shortest - head)"))
        .selectExpr("*", *_segment_bounds(*mask_exprs))
        .withColumn("unshared", expr("2 * (shortest - head - tail) + 5"))
        .withColumn(
            "blank",
            expr("2 * (middle_start - head_end + tail_start - middle_end) + 12"),
        )
    )
    # A member can exceed its block's text length by two characters, and its middle can shift by one.
    slots_sql = """IF(unshared <= blank,
        sequence(2 * head, 2 * (length(text) - tail)),
        filter(array_union(sequence(2 * head_end, 2 * middle_start + 4),
                           sequence(2 * middle_end - 2, 2 * tail_start + 4)),
               slot -> slot >= 0 AND slot <= 2 * length(text)))"""
    members = oversized_blocks.drop("size", "blanking")
    joined_df = lookup(
        members, block_stats, "block", row_id="id", measure=True, frequency="size"
    )
    return scratch.checkpoint(joined_df).selectExpr(
        *members.columns,
        "size",
        f"{slots_sql} AS slots",
        "least(unshared, blank) AS slot_count",
    )


def _split_blocks_by_pattern(
    oversized_blocks: DataFrame, texts: DataFrame
) -> DataFrame:
    """Split oversized blocks into one block per wildcard pattern, using `_get_block_members`."""
    slots = expr("array_distinct(flatten(collect_list(slots))) AS slots")
    text_slots = scratch.checkpoint(oversized_blocks.groupBy("id", "text").agg(slots))
    num_partitions = _estimate_num_partitions(
        text_slots, expr("pow(size(slots) + 1, 2) / 2")
    )
    entries = (
        ensure_min_partitions(text_slots, num_partitions)
        .withColumn("a", explode("slots"))
        .withColumn(
            "b", expr("explode(array_append(filter(slots, b -> b >= a + a % 2), NULL))")
        )
        .selectExpr("id", "a", "b", "true AS home", f"xxhash64({_PATTERN}) AS block")
    )
    return _get_block_members(entries, texts, num_partitions)


def _common_prefix_length(text: Column) -> Column:
    """Aggregate a group's common prefix length. Only its min and max texts need comparing."""
    min_text, max_text = F.min(text), F.max(text)
    lengths = sequence(lit(1), length(min_text))
    return F.size(F.filter(lengths, lambda n: left(min_text, n) == left(max_text, n)))


def _get_block_members(
    entries: DataFrame, texts: DataFrame, num_partitions: int
) -> DataFrame:
    """Keep entries of blocks with a `home` text and at least one other; add text and block `size`.

    Nearly all entries are in singleton blocks, so they are shuffled only once, without their text.
    """
    agg_exprs = (
        "count(*) AS n",
        "bool_or(home) AS home",
        "min(id) AS low",
        "max(id) AS high",
    )
    shared_blocks = scratch.checkpoint(
        repartition_with_salt(entries, "block", num_partitions, row_id="id")
        .groupBy("block", "_shard", "_shards")
        .agg(*map(expr, agg_exprs))
        .filter("low < high OR _shards > 1")
        .groupBy("block")
        .agg(
            expr("sum(n) AS size"),
            expr("bool_or(home) AND min(low) < max(high) AS shared"),
        )
        .filter("shared")
        .drop("shared")
    )
    candidates, _ = split_by_bloom_filter(entries, shared_blocks, "block")
    members = lookup(
        candidates, shared_blocks, "block", row_id="id", measure=True, frequency="size"
    )
    return scratch.checkpoint(members.join(texts, "id"))


def _pair_within_blocks(members: DataFrame) -> DataFrame:
    num_shards_sql = f"ceil(size / {SHARD_MEMBERS})"
    salted_members = members.withColumn(
        "shard", expr(f"pmod(xxhash64(id), {num_shards_sql})")
    )
    home_members = members.filter("home").selectExpr(
        "block",
        "id AS other_id",
        "text AS other_text",
        f"explode(sequence(0L, {num_shards_sql} - 1)) AS shard",
    )
    pairs = salted_members.join(home_members, ["block", "shard"]).filter(
        "NOT home OR id < other_id"
    )
    return pairs.select("id", "text", "other_id", "other_text")


def _pair_by_pattern(patterns: DataFrame) -> DataFrame:
    other_patterns = patterns.toDF("pattern", "other_id", "other_text")
    pairs = lookup(
        ensure_min_partitions(patterns),
        other_patterns,
        "pattern",
        row_id="id",
        measure=True,
    )
    return pairs.filter("id < other_id")


def _pair_with_longest(patterns: DataFrame) -> DataFrame:
    longest_texts = scratch.checkpoint(
        patterns.groupBy("pattern")
        .agg(expr("count(*) AS size"), expr("max((length(text), id, text)) AS longest"))
        .selectExpr(
            "pattern", "size", "longest.id AS other_id", "longest.text AS other_text"
        )
    )
    return lookup(
        patterns, longest_texts, "pattern", row_id="id", measure=True, frequency="size"
    )
