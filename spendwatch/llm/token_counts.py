"""Token counts per field or section of a document.

Tokens can cross section boundaries, so encoding sections separately gives counts that do not sum
to the document total. Instead, each document is encoded once and its tokens' character spans are
interval-joined to its sections. Both sides are sorted and in the same row, so this is a task-local
merge join that never explodes tokens into rows or shuffles them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    length,
    lit,
    sort_array,
    struct,
    transform,
)

from spendwatch.llm import spans
from spendwatch.llm.batches import (
    WorkerCache,
    annotate,
    counts_to_offsets,
    concat_ranges,
)
from spendwatch.llm.bpe import Vocabulary, text_encoder
from spendwatch.llm.frames import sanitise_text
from spendwatch.llm.words import counts_to_run_ids

ATTRIBUTION_RULES = ("majority", "first", "last", "proportional")
_FIELDS = """n_tokens bigint, outside_tokens double,
    sections array<struct<kind string, start int, end int, tokens double, crossing bigint>>"""


def line_sections(text: str = "text") -> Column:
    """Return one section of kind `line` per line of text, including its line break."""
    return spans.let(
        sanitise_text(text),
        lambda content: spans.find(content, "line", r"[^\n]++\n?|\n"),
    )


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate string columns, returning the text and a section named after each column."""
    texts = [sanitise_text(name) for name in fields]
    starts = accumulate(
        (length(text) + len(separator) for text in texts), initial=lit(0)
    )
    sections = [
        spans.span(lit(name), start, start + length(text), text)
        for name, start, text in zip(fields, starts, texts)
    ]
    return concat_ws(separator, *texts), array(*sections)


def attribute_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sections: Column,
    text: Column | str = "text",
    rule: str = "majority",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `n_tokens`, `outside_tokens` and `sections` with per-section `tokens` and `crossing`.

    `crossing` counts tokens that overlap a section but are not fully contained in it. Each such
    token is allocated among the sections it overlaps according to `rule`:

    - `majority`: to the section with the largest overlap, with ties going to the earlier one;
    - `first` or `last`: to the first or last overlapping section;
    - `proportional`: to all overlapping sections, in proportion to character overlap.

    `outside_tokens` counts tokens that overlap no section. It and the per-section `tokens` always
    sum to `n_tokens`. Null or empty text has no tokens.

    Args:
        sections: An array of structs with `kind`, `start` and `end`, using zero-based,
            end-exclusive code point offsets. Sections are returned sorted, clipped to the text
            and trimmed so they do not overlap earlier ones. A null array is treated as empty,
            and sections with a null bound are dropped.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {ATTRIBUTION_RULES}, not {rule!r}")
    encoder = WorkerCache(
        docs.sparkSession, text_encoder, vocabulary.ranks, vocabulary.pattern
    )
    char_counts = WorkerCache(docs.sparkSession, _token_char_counts, vocabulary.ranks)

    def compute(texts: pa.Array, doc_sections: pa.ListArray) -> list:
        # Use offsets into the chunk's concatenated texts so that one join covers all documents.
        encoded = encoder.get()(texts)
        flat_sections = doc_sections.flatten()
        section_counts = doc_sections.value_lengths().to_numpy()
        doc_idx = counts_to_run_ids(section_counts)
        lengths = pc.utf8_length(texts).to_numpy()
        doc_offset = counts_to_offsets(lengths)[doc_idx]
        start, end = (
            doc_offset + flat_sections.field(i).to_numpy().clip(0, lengths[doc_idx])
            for i in (0, 1)
        )
        end = np.maximum.accumulate(np.maximum(start, end))
        start[1:] = np.maximum(start[1:], end[:-1])

        chars_started, chars_spanned = char_counts.get()
        token_ids = encoded.flatten().to_numpy()
        token_end = np.cumsum(chars_started[token_ids])
        tokens, crossing = _allocate_tokens(
            token_end - chars_spanned[token_ids], token_end, start, end, rule
        )

        n_tokens = encoded.value_lengths().to_numpy()
        outside_tokens = np.abs(
            n_tokens - np.bincount(doc_idx, tokens, len(texts))
        ).round(6)
        section_stats = pa.StructArray.from_arrays(
            [
                flat_sections.field("kind"),
                start - doc_offset,
                end - doc_offset,
                tokens,
                crossing,
            ],
            ["kind", "start", "end", "tokens", "crossing"],
        )
        return [
            n_tokens,
            outside_tokens,
            pa.ListArray.from_arrays(counts_to_offsets(section_counts), section_stats),
        ]

    return annotate(
        docs, [sanitise_text(text), _sort_sections(sections)], compute, _FIELDS, keep
    )


def _sort_sections(sections: Column) -> Column:
    valid_sections = F.filter(
        sections, lambda s: s["start"].isNotNull() & s["end"].isNotNull()
    )
    projected = transform(
        valid_sections, lambda s: struct(s["start"], s["end"], s["kind"])
    )
    typed = projected.cast("array<struct<start: bigint, end: bigint, kind: string>>")
    return coalesce(sort_array(typed), array())


def _token_char_counts(ranks: Mapping[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Count, per token id, the characters starting in the token and those with any byte in it."""
    chars_started, chars_spanned = np.zeros((2, max(ranks.values()) + 1), np.int64)
    for token, rank in ranks.items():
        is_continuation = [byte & 0xC0 == 0x80 for byte in token]
        chars_started[rank] = is_continuation.count(False)
        chars_spanned[rank] = is_continuation.count(False) + is_continuation[0]
    return chars_started, chars_spanned


def _allocate_tokens(
    token_start: np.ndarray,
    token_end: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allocated and boundary-crossing token counts for sorted, disjoint sections."""
    first = np.searchsorted(token_end, start, "right")
    stop = np.where(end > start, np.searchsorted(token_start, end, "left"), first)
    first_inside = np.searchsorted(token_start, start, "left").clip(first, stop)
    stop_inside = np.searchsorted(token_end, end, "right").clip(first_inside, stop)

    n_leading = first_inside - first
    n_trailing = stop - stop_inside
    section_idx = np.r_[counts_to_run_ids(n_leading), counts_to_run_ids(n_trailing)]
    token_idx = np.r_[
        concat_ranges(first, n_leading), concat_ranges(stop_inside, n_trailing)
    ]
    overlap = np.minimum(token_end[token_idx], end[section_idx])
    overlap -= np.maximum(token_start[token_idx], start[section_idx])
    if rule == "proportional":
        weights = overlap / np.bincount(token_idx, overlap)[token_idx]
    else:
        sort_key = {"majority": -overlap, "first": section_idx, "last": -section_idx}[
            rule
        ]
        order = np.lexsort((section_idx, sort_key, token_idx))
        weights = np.zeros(len(token_idx))
        weights[order[np.unique(token_idx[order], return_index=True)[1]]] = 1
    return (
        stop_inside - first_inside + np.bincount(section_idx, weights, len(start)),
        n_leading + n_trailing,
    )
