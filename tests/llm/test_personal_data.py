"""Test redaction of PII and terms that reveal it. All addresses, numbers and names are fake."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import product

import regex
from pyspark.sql.functions import col

from spendwatch.llm import personal_data, spans
from tests.llm import corpus
from tests.support import rows_of, work_done


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_digits = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_entity_spans(text: str) -> str:
    return ",".join(
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


def reference_revealing_spans(texts: list[str]) -> list[set[str]]:
    """Return each text's `start:end` spans for terms that reveal any entity in the corpus."""
    parsed_docs, term_spans = [], []
    for text in texts:
        entities, masked_text = set(), text
        for kind, *bounds in (
            span.split(":") for span in reference_entity_spans(text).split(",") if span
        ):
            start, end = map(int, bounds)
            value = text[start:end].lower()
            entities.add(
                (
                    kind,
                    (
                        tuple(extract_digits(value))
                        if kind in ("card", "phone")
                        else value
                    ),
                )
            )
            masked_text = masked_text[:start] + " " * (end - start) + masked_text[end:]
        terms = regex.finditer(r"[\p{L}\p{M}\p{N}]+", masked_text)
        term_spans.append(
            {"{}:{}".format(*term.span()): term[0].lower() for term in terms}
        )
        parsed_docs.append((entities, set(term_spans[-1].values())))
    doc_freq = Counter(
        item for entities, terms in parsed_docs for item in (*entities, *terms)
    )
    cooccurrences = Counter(pair for doc in parsed_docs for pair in product(*doc))
    revealing_terms = {
        term
        for (entity, term), pair_count in cooccurrences.items()
        if 1
        + math.log(pair_count / doc_freq[term])
        / math.log(len(texts) / doc_freq[entity])
        > 0.9
    }
    return [
        {span for span, term in term_by_span.items() if term in revealing_terms}
        for term_by_span in term_spans
    ]


def collect_entity_spans(spark, texts: list[str]) -> list[str]:
    spans_col = spans.format_spans(personal_data.find_entities(col("text")))
    rows = rows_of(
        corpus.create_documents_df(spark, enumerate(texts)).select(
            "doc_id", spans_col.alias("found")
        )
    )
    return [formatted_spans for _, formatted_spans in rows]


def test_entity_spans_match_reference_patterns(spark):
    fragments = (
        "a@b.c _ @ . - + 1 0 255 256 0007 1.2.3.4 99999999999 ( ) é 𠮷 x".split()
    )
    fragments += [
        " ",
        " ",
        "4111111111111111",
        "4111-1111 1111-1111",
        "+1 (555) 010-0199",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]
    texts.append("é a@b.c 1.2.3.4 " * 700)
    assert collect_entity_spans(spark, texts) == [
        reference_entity_spans(text) for text in texts
    ]


def test_long_runs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = ["1" * 300_000, "a" * 300_000 + " @", "1 " * 150_000, "a@" + "b." * 150_000]
    assert collect_entity_spans(spark, texts) == ["", "", "", "email:0:300001"]


def test_revealing_terms_are_generalised_or_removed(spark):
    texts = [
        "Kalozz Qwertz wrote from ann@example.org today",
        "ask qwertz or kalozz at ANN@example.org " + "later " * 60 + "Qwertz",
        *["unique words beside +1 10.0.0.1 555 0100"] * 3,
        "Lupus needs Zyxol",
        "zyxol for lupus, not lupuses",
        *(
            f"kalo wrote from or at {corpus.generate_text(n, 5)} today"
            for n in range(60)
        ),
    ]
    rows = corpus.make_edge_case_rows(texts)
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    with work_done(spark) as metrics:
        redacted_df = personal_data.redact_personal_data(
            docs_df, protected=["lupus"], min_support=2
        )
        actual = rows_of(redacted_df, "doc_id", "sanitised")
    redacted_texts = [
        "Kal* [REMOVED] wrote from [EMAIL] today",
        "ask [REMOVED] or kal* at [EMAIL] " + "later " * 60 + "[REMOVED]",
        *["unique words beside [PHONE]"] * 3,
        "[PROTECTED] needs [REMOVED]",
        "[REMOVED] for [PROTECTED], not lupuses",
    ]
    unchanged_rows = [
        (doc_id, text or "") for doc_id, text in rows[len(redacted_texts) :]
    ]
    assert actual == corpus.sort_rows([*enumerate(redacted_texts), *unchanged_rows])
    assert not re.search("Python|Pandas|MapInArrow", "".join(metrics.plans))


def test_redacts_single_occurrence_name_that_cooccurs_with_entity(spark):
    texts = [
        "write to Qwertz at q@example.org",
        *["write to us at home"] * 30,
        "Asdfgh wrote",
    ]
    redacted_df = personal_data.redact_personal_data(
        corpus.create_documents_df(spark, enumerate(texts))
    )
    expected = ["write to [REMOVED] at [EMAIL]", *texts[1:]]
    assert rows_of(redacted_df, "doc_id", "sanitised") == list(enumerate(expected))


def test_redacts_name_regardless_of_distance_from_entity(spark):
    texts = [f"Qwertz {'said so ' * 10 * n}at q@example.org" for n in range(10)]
    texts += ["said so at home"] * 90
    redacted_df = personal_data.redact_personal_data(
        corpus.create_documents_df(spark, enumerate(texts))
    )
    expected = [
        t.replace("Qwertz", "[REMOVED]").replace("q@example.org", "[EMAIL]")
        for t in texts
    ]
    assert rows_of(redacted_df, "doc_id", "sanitised") == list(enumerate(expected))


def test_revealing_terms_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    addresses = [f"10.0.0.{n}" for n in range(60)]
    parsed_docs = [
        (
            rng.sample(addresses, rng.choice([0, 0, 1, 4])),
            set(corpus.generate_text(n, 90).split()),
        )
        for n in range(80)
    ]
    parsed_docs += parsed_docs[:10] * 2
    doc_freq = Counter(
        item for entities, terms in parsed_docs for item in (*entities, *terms)
    )
    cooccurrences = Counter(pair for doc in parsed_docs for pair in product(*doc))

    def is_revealing(entity: str, term: str) -> bool:
        information_content = math.log(len(parsed_docs) / doc_freq[entity])
        return (
            1
            + math.log(cooccurrences[entity, term] / doc_freq[term])
            / information_content
            > 0.8
        )

    texts = [" ".join([*entities, *sorted(terms)]) for entities, terms in parsed_docs]
    redacted_df = personal_data.redact_personal_data(
        corpus.create_documents_df(spark, enumerate(texts)), max_disclosure=0.8
    )
    actual = [
        {span.value for span in row.personal_data}
        for row in redacted_df.sort("doc_id").collect()
    ]
    assert actual == [
        {*doc[0], *(t for e, t in product(*doc) if is_revealing(e, t))}
        for doc in parsed_docs
    ]


def test_everywhere_option_redacts_revealing_term_in_documents_without_entity(
    spark, as_if_large
):
    texts = [f"Qwertz at 10.0.0.1 said {n}" for n in range(9)] + ["so said Qwertz"]
    texts += [f"at {n} it said so" for n in range(90)]
    redacted_df = personal_data.redact_personal_data(
        corpus.create_documents_df(spark, enumerate(texts)), everywhere=True
    )
    expected = [
        text.replace("Qwertz", "[REMOVED]").replace("10.0.0.1", "[IP]")
        for text in texts
    ]
    assert rows_of(redacted_df, "doc_id", "sanitised") == list(enumerate(expected))


def test_handles_empty_input(spark):
    assert personal_data.redact_personal_data(
        corpus.create_documents_df(spark, [])
    ).isEmpty()
