"""Test pattern-based and randomness-based secret detection. All keys and passwords are fake."""

from __future__ import annotations

import random
import re
from collections import Counter

from spendwatch.llm import secret_scan
from tests.llm import corpus
from tests.support import physical_plan, rows_of

REFERENCE_RULES = {
    "assign": (secret_scan.ASSIGNMENT, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
FAKE_SECRET_KEY = "".join(
    random.Random(0).choices(secret_scan.ENCODINGS["base62"], k=40)
)


def reference_secret_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_secret_spans_match_reference_patterns(spark):
    fragments = "PassWord token ſecret api_key APIKEY = : \" ' AKIA ABCDEFG 0123abcd 𠮷 . x".split()
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*fragments, " ", "01234567"], k=20)) for _ in range(1500)
    ]
    rows = corpus.make_edge_case_rows([*texts, "ab12" * 100_000])
    scanned_df = secret_scan.scan_secrets(
        corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    )
    results = scanned_df.select("text", "secrets").collect()
    assert len(results) == len(rows)
    for text, spans in results:
        assert [
            span[:3] for span in spans if span.kind != "random"
        ] == reference_secret_spans(text)
    assert not re.search("Python|Arrow|Exchange", physical_plan(scanned_df))


def test_flags_random_keys_but_not_structured_tokens(spark):
    rng = random.Random(1)
    words = "get user config manager handler request value index server build test data".split()
    tokens = [
        ("".join(rng.choices(alphabet, k=rng.choice([32, 40, 64, 200]))), encoding)
        for encoding, alphabet in secret_scan.ENCODINGS.items()
        for _ in range(50)
    ]
    for suffix in range(200):
        sampled_words = rng.sample(words, 6)
        identifiers = [
            "".join(map(str.title, sampled_words)),
            "_".join(sampled_words),
            "/".join(sampled_words).upper(),
        ]
        tokens += [
            (f"{identifier}{suffix}", "structured") for identifier in identifiers
        ]
    tokens += [
        (text, "patterned") for text in (*secret_scan.ENCODINGS.values(), "aB3" * 20)
    ]
    docs_df = corpus.create_documents_df(
        spark, [(n, f"see {t}.", kind) for n, (t, kind) in enumerate(tokens)]
    )
    flagged_df = secret_scan.scan_secrets(docs_df).filter(
        "array_contains(secrets.kind, 'random')"
    )
    flagged_counts = Counter(kind for (kind,) in rows_of(flagged_df, "lang"))
    assert all(
        flagged_counts[encoding] >= 44 for encoding in secret_scan.ENCODINGS
    ), flagged_counts
    assert (
        flagged_counts["structured"]
        <= secret_scan.FALSE_DISCOVERY_RATE * flagged_counts.total()
    )
    assert not flagged_counts["patterned"]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    texts = [
        f"{bom}𠮷 token = '0123456789abcdef01' and{bom} {FAKE_SECRET_KEY}{bom}",
        "AKIA" + "A" * 14,
    ]
    rows = corpus.make_edge_case_rows(texts)
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    redacted_df = secret_scan.redact_secrets(docs_df)
    expected_redacted = [
        (0, f"{bom}𠮷 [REDACTED]' and{bom} [REDACTED]{bom}"),
        (1, "[REDACTED]"),
    ]
    assert redacted_df.columns == docs_df.columns
    assert rows_of(redacted_df, "doc_id", "text") == corpus.sort_rows(
        expected_redacted + rows[2:]
    )


def test_handles_empty_input(spark):
    assert secret_scan.scan_secrets(corpus.create_documents_df(spark, [])).isEmpty()
