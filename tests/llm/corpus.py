"""Synthetic test documents: seeded random text and edge-case rows."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df_from_tuples

SYLLABLES = {
    "aa": "ka lo mi nu ta re so vi da pe".split(),
    "bb": "schw ung ach ü tz ein ber ß keit or".split(),
    "cc": "да ну по ст ри ко ла же ты мо".split(),
}
# Names that the operators use for output or intermediate columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row id key size Fingerprint group kept label n_words n_tokens target position score language"
    " toxicity secrets sanitised entities sections token_ids c0 offset a.b`c"
).split()


def generate_text(seed: object, num_words: int = 60, lang: str = "aa") -> str:
    """Generate `num_words` random pseudo-words, deterministically for a given `seed`."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split `text` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edited(text: str, seed: object, num_edits: int = 1) -> str:
    """Return `text` after `num_edits` random word substitutions."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


LONG_TEXT = generate_text("long", 120_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "\N{ZERO WIDTH NO-BREAK SPACE}İstanbul É 𠮷 👩‍👩‍👧 a\xa0b\x1cc\x85d\0e",
    "it's  a\r\n\r\nb \n a\nb \n",
    LONG_TEXT,
]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of `doc_id`, `text`, `lang` and `source`, padding short rows with nulls."""
    return create_df_from_tuples(
        spark, rows, doc_id="bigint", text="string", lang="string", source="string"
    )


def make_edge_case_rows(texts: Iterable[str] = ()) -> list[tuple]:
    """Return `texts` and the edge cases with IDs from 0, plus a duplicate row and a null-ID row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        (9000, generate_text("twice")),
        (9000, generate_text("twice")),
        (None, generate_text("no id")),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a column for each of `CONFLICTING_COLUMN_NAMES` and coalesce to two partitions."""
    return docs.select(
        "*", *(lit("x").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    ).coalesce(2)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of `rows_of`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def compute_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the smallest ID in each node's connected component. `edges` are index pairs."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for member in components[dst]:
                components[member] = components[src]
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
