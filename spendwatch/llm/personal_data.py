"""Redact personal data (PII) and the terms that could re-identify it, using only Spark SQL.

Masking an address is not enough if a name that only co-occurs with it remains in the text. Following
Sánchez and Batet ("C-sanitized: a privacy model for document redaction and sanitization", 2016),
an entity c has information content IC(c) = -log p(c), of which a term t reveals PMI(c; t) =
log(p(c | t) / p(c)). The ratio PMI / IC is the term's disclosure risk: 0 if it is independent of
the entity, and 1 if it never occurs without it. Probabilities are fractions of all documents.

A term above the risk threshold is generalised to its stem if the stem is safe, and removed otherwise.
Co-occurrence is measured per document, regardless of distance. Two exact optimisations reduce the
number of pairs: entities that occur in the same set of texts are evaluated together, and a pair is
pruned if the term is too common to exceed the threshold even if it is in all the entity's documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_union,
    bit_xor,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    explode,
    first,
    forall,
    length,
    lit,
    ln,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    substring,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from spendwatch.llm import spans
from spendwatch.llm.frames import (
    get_passthrough_columns,
    pack_row,
    sanitise_text,
    unpack_row,
)
from spendwatch.llm.spans import let
from spendwatch.operators.joins import HotKeys, lookup
from spendwatch.operators.sieve import split_by_bloom_filter
from spendwatch.sources import scratch

# Lookbehinds and possessive quantifiers do not affect the matches. They keep matching linear and
# prevent stack overflows on long runs of letters or digits.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
PATTERN_KINDS = ("email", "ip", "card", "phone")
TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
TERM = f"[{TERM_CHARACTERS}]++"

MAX_DISCLOSURE = 0.9
MIN_SUPPORT = 1
STEM_CHARS = 3


def find_entities(text: Column, protected: Sequence[str] = ()) -> Column:
    """Return spans matching PATTERN_KINDS, then `protected` phrases, ordered by kind and offset."""
    span_arrays = [
        when(text.contains("@"), spans.find(text, "email", EMAIL)).otherwise(
            spans.empty_spans()
        ),
        spans.find(text, "ip", IP, _is_ip_address),
        spans.find(
            text,
            "card",
            CARD,
            lambda value: let(_extract_digits(value), _is_card_number),
        ),
        spans.find(
            text,
            "phone",
            PHONE,
            lambda value: length(_extract_digits(value)).between(8, 15),
        ),
    ]
    if phrases := sorted(filter(None, protected), key=len, reverse=True):
        alternation = "|".join(
            "".join(rf"\x{{{ord(c):x}}}" for c in phrase) for phrase in phrases
        )
        whole_word_pattern = (
            f"(?iu)(?<![{TERM_CHARACTERS}])(?:{alternation})(?![{TERM_CHARACTERS}])"
        )
        span_arrays.append(spans.find(text, "protected", whole_word_pattern))
    return concat(*span_arrays)


def redact_personal_data(
    docs_df: DataFrame,
    text_col: str = "text",
    protected: Sequence[str] = (),
    max_disclosure: float = MAX_DISCLOSURE,
    min_support: int = MIN_SUPPORT,
    everywhere: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a `personal_data` column of detected spans and a `sanitised` column of redacted text.

    Spans from `find_entities` come first, followed by those of kind `generalised` and `removed`.
    A term that reveals an entity is redacted in every text containing that entity. Texts with
    nothing to redact are unchanged and usually avoid a shuffle. Null texts become empty strings.

    Args:
        protected: Additional entities, such as names or diagnoses. Matching is whole-word and
            case-insensitive.
        min_support: Minimum number of distinct texts in which a term and an entity must co-occur.
            Duplicates count towards probabilities but not support. The default catches a surname
            that appears only once in the corpus, but also redacts other rare words in that text.
        everywhere: Redact revealing terms in all texts, including those with no entities. This is
            safer, but also alters texts that contain a rare word by coincidence.
    """
    passthrough_cols = get_passthrough_columns(
        docs_df, keep, ["personal_data", "sanitised"]
    )
    keyed_df = docs_df.select(
        pack_row(passthrough_cols), sanitise_text(text_col).alias("text")
    ).withColumn("key", md5("text"))
    entities = let(col("text"), lambda t: find_entities(t, protected))
    annotated_df = keyed_df.withColumn("entities", entities)
    pii_docs_df = scratch.stage(annotated_df.filter("size(entities) > 0"))
    total_docs = docs_df.count()

    def exceeds_max_disclosure(joint_count: Column) -> Column:
        return _disclosure_risk(joint_count, total_docs) > max_disclosure

    pairs_df = _entity_feature_pairs(
        scratch.stage(_distinct_texts(pii_docs_df)), _document_frequencies(annotated_df)
    )
    candidates_df = scratch.stage(
        pairs_df.filter(exceeds_max_disclosure(col("with_entity")))
    )
    cooccurrence_df = candidates_df.groupBy("pair", "with_entity", "with_feature").agg(
        F.sum("copies").alias("together"), count("*").alias("texts")
    )
    revealing_pairs_df = cooccurrence_df.filter(
        (col("texts") >= min_support) & exceeds_max_disclosure(col("together"))
    )

    revealing_terms_df = _find_revealing_terms(
        candidates_df, scratch.stage(revealing_pairs_df.select("pair"))
    )
    if everywhere:
        redactions_df = _plan_redactions(
            _expand_to_all_occurrences(annotated_df, revealing_terms_df)
        )
        affected_df, unaffected_df = split_by_bloom_filter(
            keyed_df,
            redactions_df.select("key").union(pii_docs_df.select("key")),
            "key",
        )
        affected_df = affected_df.withColumn("entities", entities)
    else:
        redactions_df = _plan_redactions(revealing_terms_df)
        affected_df = pii_docs_df
        unaffected_df = annotated_df.filter("size(entities) = 0")
    unredacted_cols = {"personal_data": spans.empty_spans(), "sanitised": col("text")}
    return _apply_redactions(affected_df, redactions_df).union(
        unpack_row(unaffected_df, unredacted_cols)
    )


def _distinct_texts(pii_docs_df: DataFrame) -> DataFrame:
    """Deduplicate texts by `key`, returning a `copies` count and distinct `entities` and `features`."""
    texts_df = pii_docs_df.groupBy("key").agg(
        count("*").alias("copies"),
        *(first(name).alias(name) for name in ("text", "entities")),
    )
    features_df = texts_df.select(
        "key", "copies", "entities", _features().alias("features")
    )
    return features_df.withColumn(
        "entities", array_distinct(transform("entities", _canonical_entity_key))
    )


def _entities_per_text(texts_df: DataFrame) -> DataFrame:
    """Return one row per text `key` and `entity`, with its document frequency (`with_entity`).

    An entity is identified by a hash of the set of texts containing it. Entities with the same set
    have identical co-occurrence counts, so thousands of addresses unique to one list collapse to one row.
    """
    mentions_df = texts_df.select(
        "key", "copies", explode("entities").alias("identity")
    )
    entities_df = mentions_df.groupBy("identity").agg(
        bit_xor(xxhash64("key")).alias("entity"), F.sum("copies").alias("with_entity")
    )
    joined_df = lookup(
        mentions_df, scratch.stage(entities_df), "identity", row_id="key"
    )
    return joined_df.select("key", "entity", "with_entity").distinct()


def _entity_feature_pairs(texts_df: DataFrame, frequencies_df: DataFrame) -> DataFrame:
    """Return each (`entity`, `feature`) `pair` per text `key`, with both document frequencies."""
    features_df = texts_df.select("key", "copies", explode("features").alias("feature"))
    features_df = features_df.withColumn("hash", xxhash64("feature"))
    hot_keys = HotKeys(features_df, "hash", "key")
    feature_counts_df = lookup(
        features_df, frequencies_df, "hash", row_id="key", frequency=hot_keys
    ).drop("hash")
    entities_df = scratch.stage(_entities_per_text(texts_df))
    pairs_df = lookup(
        feature_counts_df, entities_df, "key", row_id="feature", frequency=hot_keys
    )
    return pairs_df.withColumn("pair", xxhash64("entity", "feature"))


def _document_frequencies(docs_df: DataFrame) -> DataFrame:
    """Count the documents containing each feature, keyed by feature hash."""
    features_df = docs_df.select(_explode_features())
    return features_df.groupBy(xxhash64("feature").alias("hash")).agg(
        count("*").alias("with_feature")
    )


def _disclosure_risk(joint_count: Column, total_docs: int) -> Column:
    """Compute PMI / IC for a pair that co-occurs in `joint_count` of `total_docs` documents."""
    information_content = ln(total_docs / col("with_entity"))
    pmi = ln(joint_count / col("with_feature")) + information_content
    return try_divide(pmi, information_content)


def _find_revealing_terms(
    candidates_df: DataFrame, revealing_pairs_df: DataFrame
) -> DataFrame:
    """Return revealing terms (`feature`) per text `key`; `bare` flags those with no safe stem."""
    flagged_pairs_df = revealing_pairs_df.withColumn("reveals", lit(True))
    terms_df = candidates_df.filter("feature <> '' AND NOT endswith(feature, '*')")
    stems_df = lookup(terms_df, revealing_pairs_df, "pair", row_id="key").select(
        "key", "feature", xxhash64("entity", _stem(col("feature"))).alias("pair")
    )
    joined_df = lookup(
        stems_df,
        flagged_pairs_df,
        "pair",
        row_id="key",
        how="left",
        frequency=candidates_df,
    )
    needs_removal_expr = f"reveals OR length(feature) <= {STEM_CHARS} AS bare"
    return joined_df.selectExpr("key", "feature", needs_removal_expr)


def _expand_to_all_occurrences(
    docs_df: DataFrame, revealing_terms_df: DataFrame
) -> DataFrame:
    """Extend `revealing_terms_df` to every text that contains one of its terms."""
    terms_df = scratch.stage(
        revealing_terms_df.groupBy("feature").agg(bool_or("bare").alias("bare"))
    )
    candidates_df, _ = split_by_bloom_filter(
        docs_df.select("key", explode(_terms()).alias("feature")), terms_df, "feature"
    )
    return lookup(
        scratch.stage(candidates_df.distinct()), terms_df, "feature", row_id="key"
    )


def _plan_redactions(revealing_terms_df: DataFrame) -> DataFrame:
    """Collect the `revealing` terms per text `key`, and the subset `to_remove` entirely."""
    redactions_df = revealing_terms_df.groupBy("key").agg(
        collect_set("feature").alias("revealing"),
        collect_set(when(col("bare"), col("feature"))).alias("to_remove"),
    )
    return scratch.stage(redactions_df)


def _apply_redactions(docs_df: DataFrame, redactions_df: DataFrame) -> DataFrame:
    salted_df = docs_df.withColumn("salt", xxhash64(col("row").cast("string")))
    joined_df = lookup(salted_df, redactions_df, "key", row_id="salt", how="left")
    spans_df = joined_df.withColumn("found", concat("entities", _term_spans()))
    redacted_text = spans.replace(col("text"), col("found"), _span_replacement)
    return unpack_row(
        spans_df, {"personal_data": col("found"), "sanitised": redacted_text}
    )


def _term_spans() -> Column:
    def contains_term(terms_col: str, value: Column) -> Column:
        return array_contains(terms_col, lower(value))

    def with_kind(span: Column) -> Column:
        kind = when(contains_term("to_remove", span["value"]), "removed").otherwise(
            "generalised"
        )
        return span.withField("kind", kind)

    def find_revealing_spans(text: Column) -> Column:
        return spans.find(
            text, "term", TERM, lambda value: contains_term("revealing", value)
        )

    sorted_spans = sort_array(
        transform(let(_mask_entities(), find_revealing_spans), with_kind)
    )
    return when(col("revealing").isNotNull(), sorted_spans).otherwise(
        spans.empty_spans()
    )


def _mask_entities() -> Column:
    return spans.blank(col("text"), col("entities"))


def _explode_features() -> Column:
    return explode(_features()).alias("feature")


def _features() -> Column:
    """Return the distinct lowercased terms outside entity spans, plus their stems."""
    return let(_terms(), lambda terms: array_union(terms, transform(terms, _stem)))


def _terms() -> Column:
    terms = regexp_extract_all(_mask_entities(), lit(TERM), 0)
    return transform(array_distinct(terms), lambda term: lower(term))


def _stem(term: Column) -> Column:
    return concat(substring(term, 1, STEM_CHARS), lit("*"))


def _span_replacement(span: Column) -> Column:
    placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
    return when(span["kind"] == "generalised", _stem(span["value"])).otherwise(
        placeholder
    )


def _canonical_entity_key(span: Column) -> Column:
    """Hash the normalised entity so that case and formatting variants share a key."""
    is_number = span["kind"].isin("card", "phone")
    normalised = when(is_number, _extract_digits(span["value"])).otherwise(
        lower(span["value"])
    )
    return xxhash64(span["kind"], normalised)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(digits: Column) -> Column:
    """Check that the number has 16 to 19 digits and a valid Luhn checksum."""

    def luhn_value(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return when(value > 9, value - 9).otherwise(value)

    weighted_digits = transform(split(reverse(digits), ""), luhn_value)
    checksum = aggregate(weighted_digits, lit(0), lambda acc, term: acc + term)
    return length(digits).between(16, 19) & (checksum % 10 == 0)
