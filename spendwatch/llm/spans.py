"""Find and replace text spans using only built-in Spark functions.

A span is a struct of `kind`, `start`, `end` and `value`. Offsets are zero-based, end-exclusive and
measured in code points. Each row stores its spans in a single array, so no shuffle is needed.
"""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_sort,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    repeat,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, value: string>>"
# Appending to an array copies it, so prefix scans are computed in blocks of this size.
_BLOCK_SIZE = 256

Slicer = Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark lambdas lack subexpression elimination."""
    return transform(array(value), lambda bound: body(bound))[0]


def span(kind: Column, start: Column, end: Column, value: Column) -> Column:
    """Build a span struct."""
    fields = {"kind": kind, "start": start, "end": end, "value": value}
    return struct(*(field.alias(name) for name, field in fields.items()))


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast(SPANS_TYPE)


def find(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Find the leftmost non-overlapping Java regex matches, optionally filtered by `predicate`.

    Spark does not return match offsets, so they are derived from the cumulative lengths of the
    matches and the gaps between them. `pattern` must not match the empty string, and `text` should
    be a plain column or bound by `let`.
    """

    def build_spans(matches: Column, gap_lengths: Column) -> Column:
        def build_span(prev_end: Column, i: Column) -> Column:
            start = prev_end + gap_lengths[i]
            return span(lit(kind), start, start + length(matches[i]), matches[i])

        increments = transform(matches, lambda match, i: gap_lengths[i] + length(match))
        return transform(_exclusive_scan(increments, operator.add), build_span)

    def locate_matches(matches: Column) -> Column:
        gap_lengths = transform(split(text, pattern), lambda gap: length(gap))
        match_spans = let(gap_lengths, lambda lengths: build_spans(matches, lengths))
        return when(size(matches) > 0, match_spans).otherwise(empty_spans())

    spans = let(regexp_extract_all(text, lit(pattern), 0), locate_matches)
    return F.filter(spans, lambda s: predicate(s["value"])) if predicate else spans


def sort_by_start(spans: Column) -> Column:
    """Sort spans by start offset. The sort is stable."""
    return array_sort(spans, lambda left, right: left["start"] - right["start"])


def count_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries without exposing their values."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def with_slicer(text: Column, body: Callable[[Slicer], Column]) -> Column:
    """Call `body` with a `slicer(start, end)` function that slices `text` in O(end - start) time.

    `substring` scans a UTF-8 string from the beginning on every call, so the text is converted to
    a fixed-width encoding first.
    """

    def make_slicer(utf32: Column) -> Slicer:
        # Decoding strips a leading byte-order mark, so prepend one to keep the slice intact.
        bom = lit(codecs.BOM_UTF32_BE)
        return lambda start, end: decode(
            concat(bom, substring(utf32, 4 * start + 1, 4 * (end - start))), "UTF-32"
        )

    return let(encode(text, "UTF-32"), lambda utf32: body(make_slicer(utf32)))


def replace(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in `text` with `replacement(span)`.

    Overlapping spans are merged and use the first span's replacement. `text` and `spans` should
    be plain columns or bound by `let`.
    """

    def rebuild_text(sorted_spans: Column, slicer: Slicer) -> Column:
        def build_segment(s: Column, prev_max_end: Column) -> Column:
            segment = concat(slicer(prev_max_end, s["start"]), replacement(s))
            return when(s["start"] >= prev_max_end, segment)

        segments = zip_with(
            sorted_spans, _exclusive_scan(sorted_spans["end"], greatest), build_segment
        )
        return concat(
            array_join(segments, ""),
            slicer(array_max(sorted_spans["end"]), length(text)),
        )

    replaced = let(
        sort_by_start(spans),
        lambda sorted_spans: with_slicer(
            text, lambda slicer: rebuild_text(sorted_spans, slicer)
        ),
    )
    return when(size(spans) > 0, replaced).otherwise(text)


def blank(text: Column, spans: Column) -> Column:
    """Mask every character inside a span with a space, preserving all offsets in `text`."""

    def remove_overlaps(sorted_spans: Column) -> Column:
        def clip_start(s: Column, prev_max_end: Column) -> Column:
            return s.withField("start", greatest(s["start"], prev_max_end))

        clipped = zip_with(
            sorted_spans, _exclusive_scan(sorted_spans["end"], greatest), clip_start
        )
        return F.filter(clipped, lambda s: s["end"] > s["start"])

    def to_spaces(s: Column) -> Column:
        return repeat(lit(" "), s["end"] - s["start"])

    return let(
        let(sort_by_start(spans), remove_overlaps),
        lambda disjoint: replace(text, disjoint, to_spaces),
    )


def _exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of `values` using `combine`, starting from 0."""

    def scan(items: Column, initial: Column) -> Column:
        def step(acc: Column, item: Column) -> Column:
            return array_append(acc, combine(element_at(acc, -1), item))

        return F.slice(aggregate(items, array(initial), step), 1, size(items))

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(lit(1), size(items) + 1, lit(_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, _BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda b: aggregate(b, lit(0), lambda acc, x: combine(acc, x))
        )
        return flatten(zip_with(blocks, scan(totals, lit(0)), scan))

    return let(let(values, split_into_blocks), scan_blocks)
