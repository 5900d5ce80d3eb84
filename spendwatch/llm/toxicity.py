"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples as evidence.

A few abusive words can make a long text toxic, but over the full vocabulary its nearest neighbours
would simply be texts on the same topic. Feature selection therefore runs first, keeping every term
associated with the toxic label and counting near-duplicate texts once. An exact TF-IDF cosine
search over that vocabulary finds the neighbours. Their votes are weighted by inverse distance and
calibrated to a probability with Platt scaling.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    ln,
    min_by,
    struct,
    when,
    xxhash64,
)

from spendwatch.llm.batches import (
    CHUNK_LENGTH,
    WorkerCache,
    annotate,
    counts_to_offsets,
    concat_ranges,
    slices,
)
from spendwatch.llm.block_max import BlockMaxIndex, Vector
from spendwatch.llm.frames import (
    join_lookup,
    column,
    deduplicate_labels,
    sanitise_text,
    uniform,
)
from spendwatch.llm.minhash import near_duplicate_classes
from spendwatch.llm.words import counts_to_run_ids, split_words
from spendwatch.operators.ranking import first_per_group
from spendwatch.sources import scratch

NEIGHBOURS = 15
EXAMPLES_PER_LABEL = 10_000
# Minimum G-test statistic for selecting a term; 1 in 10,000 terms reaches it by chance.
MIN_ASSOCIATION = 15.1
# With enough labelled data even "to" is significant, so also require a minimum odds ratio.
MIN_ODDS_RATIO = 4
# Word prefixes of these lengths are added as stems so that inflected forms share a term.
STEM_LENGTHS = (4, 5)
# Smoothing added to each cosine distance and each label's vote total to keep ratios finite.
DISTANCE_OFFSET = 0.1
VOTE_OFFSET = 1.0
EVIDENCE_SIZE = 3

_LABEL_COUNTS_SCHEMA = "term string, toxic double, texts double"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: vocabulary, IDF weights, labelled examples and Platt scaling coefficients."""

    terms: Sequence[str]
    idf: np.ndarray
    example_ids: Sequence[str]
    example_labels: np.ndarray
    example_vectors: Sequence[Vector]
    neighbours: int = NEIGHBOURS
    slope: float = 1.0
    intercept: float = 0.0


@scratch.temporary_stages()
def fit(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    terms: Sequence[str] | None = None,
    examples_per_label: int = EXAMPLES_PER_LABEL,
    neighbours: int = NEIGHBOURS,
) -> ToxicityModel:
    """Fit a model on documents labelled 1 (toxic) or 0 (clean). Null labels are ignored.

    Unless `terms` is provided, terms are selected from all labelled texts. Document frequencies
    are computed over all of `docs`. The examples are a stratified sample of about
    `examples_per_label` texts per label, and are broadcast. With no toxic examples, all scores are 0.

    Exact duplicates, including repeated rows, are merged into one example with the smallest id and
    the majority label; ties count as clean. Near-duplicates remain separate examples, but those
    with the same label count as one text during term selection.
    """
    rows = docs.select(column(doc_id).alias("id"), sanitise_text(text).alias("text"))
    labelled = _labelled_texts(rows, deduplicate_labels(labels, doc_id, label))
    label_counts = Counter(dict(labelled.groupBy("label").count().collect()))
    sampling_rates = lit(
        [min(examples_per_label / max(label_counts[value], 1), 1.0) for value in (0, 1)]
    )

    terms = sorted(
        set(select_terms(_with_duplicate_weights(labelled)) if terms is None else terms)
    )
    idf = _inverse_document_frequencies(rows, terms)
    with_rates = labelled.withColumn("rate", sampling_rates[col("label")])
    sample = scratch.stage(with_rates.filter(uniform("id") < col("rate")))
    examples = _vectorise_examples(sample, terms, idf)
    model = ToxicityModel(
        terms,
        idf,
        [str(example.id) for example in examples],
        np.array([example.label for example in examples], np.int64),
        [(np.array(example.terms), np.array(example.weights)) for example in examples],
        neighbours,
    )
    if not label_counts[1]:
        return replace(model, slope=0.0, intercept=-math.inf)
    slope, intercept = _platt_scaling(_leave_one_out_votes(sample, model))
    return replace(model, slope=slope, intercept=intercept)


def score(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `toxicity` in [0, 1], the highest-weighted `toxic_terms`, and the nearest `examples`.

    Each score depends only on the row's text. Ties between examples are broken deterministically.
    Text with no vocabulary terms, including null or empty text, has no evidence and is scored at
    the toxic rate among examples with no vocabulary terms.
    """
    scorer = WorkerCache(docs.sparkSession, _KnnScorer, vars(model))

    def compute(texts: pa.Array) -> list:
        return list(zip(*map(scorer.get().verdict, scorer.get().vectors(texts))))

    fields = """toxicity double, toxic_terms array<string>,
        examples array<struct<id string, label int, similarity double>>"""
    return annotate(docs, [sanitise_text(text)], compute, fields, keep)


def select_terms(labelled: DataFrame) -> list[str]:
    """Return the terms associated with toxicity in (`text`, `label`) rows, sorted alphabetically.

    Rows are weighted by the `weight` column if present, and otherwise have weight 1.
    """
    weight = col("weight") if "weight" in labelled.columns else lit(1.0)
    weighted = labelled.select("text", "label", weight.alias("weight"))
    label_totals = Counter(dict(weighted.groupBy("label").sum("weight").collect()))
    toxic_total = label_totals[1]
    total = label_totals.total()
    if toxic_total in (0, total):
        return []
    partial_counts = weighted.mapInArrow(_count_by_label, _LABEL_COUNTS_SCHEMA)
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("a"), F.sum("texts").alias("n")
    )
    toxic_freq = col("a")
    doc_freq = col("n")
    toxic_rate = toxic_total / total
    contingency = (
        (toxic_freq, doc_freq * toxic_rate),
        (doc_freq - toxic_freq, doc_freq * (1 - toxic_rate)),
        (toxic_total - toxic_freq, (total - doc_freq) * toxic_rate),
        (
            total - doc_freq - toxic_total + toxic_freq,
            (total - doc_freq) * (1 - toxic_rate),
        ),
    )
    g_stat = 2 * sum(
        when(observed > 0, observed * ln(observed / expected)).otherwise(0)
        for observed, expected in contingency
    )
    toxic_with, clean_with, toxic_without, clean_without = (
        observed + 0.5 for observed, _ in contingency
    )
    meets_odds_ratio = (
        toxic_with / clean_with >= MIN_ODDS_RATIO * toxic_without / clean_without
    )
    selected = counts.filter(meets_odds_ratio & (g_stat >= MIN_ASSOCIATION))
    return sorted(term for (term,) in selected.select("term").collect())


class _KnnScorer:
    """Worker-side scorer that holds a model and its nearest-neighbour index."""

    def __init__(self, fields: Mapping[str, object]) -> None:
        self._model = model = ToxicityModel(**fields)
        self._vocabulary = pa.array(model.terms, pa.string())
        self._index = BlockMaxIndex(model.example_vectors, len(model.terms))
        self._numbers = {
            example_id: i for i, example_id in enumerate(model.example_ids)
        }

    def vectors(self, texts: pa.Array) -> list[Vector]:
        return _tfidf_vectors(texts, self._vocabulary, self._model.idf)

    def verdict(self, vector: Vector) -> tuple[float, list[str], list[tuple]]:
        model, (term_ids, weights) = self._model, vector
        if not len(term_ids):
            return _sigmoid(model.intercept), [], []
        indices, similarities = self._index.nearest(vector, model.neighbours)
        top_term_ids = term_ids[np.argsort(-weights, kind="stable")[:EVIDENCE_SIZE]]
        nearest = zip(indices[:EVIDENCE_SIZE], similarities)
        return (
            _sigmoid(model.slope * self._vote(indices, similarities) + model.intercept),
            [model.terms[term_id] for term_id in top_term_ids],
            [
                (model.example_ids[i], model.example_labels[i], similarity)
                for i, similarity in nearest
            ],
        )

    def vote_without(self, vector: Vector, example_id: str) -> float:
        indices, similarities = self._index.nearest(vector, self._model.neighbours + 1)
        others = np.flatnonzero(indices != self._numbers.get(example_id))[
            : self._model.neighbours
        ]
        return self._vote(indices[others], similarities[others])

    def _vote(self, indices: np.ndarray, similarities: np.ndarray) -> float:
        """Return the log ratio of toxic to clean votes. Votes at maximum distance have weight 0."""
        weights = 1 / (1 - similarities + DISTANCE_OFFSET) - 1 / (1 + DISTANCE_OFFSET)
        clean, toxic = (
            np.bincount(self._model.example_labels[indices], weights, 2) + VOTE_OFFSET
        )
        return math.log(toxic / clean)


def _labelled_texts(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate labelled documents, returning each distinct `text` with its `id` and `label`.

    Without this, benign words in a heavily duplicated toxic text would outrank abusive terms.
    Deduplication runs on hashes, so text is only shuffled to pick the first of any repeated rows.
    """
    hashed = rows.withColumn("content", xxhash64("text"))
    row_counts = hashed.groupBy("id", "content").count().join(labels, "id")
    distinct_texts = row_counts.groupBy("content").agg(
        F.min("id").alias("id"),
        (avg("label") > 0.5).cast("int").alias("label"),
        (min_by("count", "id") > 1).alias("repeated"),
    )
    key = xxhash64("id", "content").alias("key")
    canonical_keys = scratch.stage(distinct_texts.select(key, "label", "repeated"))
    matched = scratch.stage(
        join_lookup(
            hashed.select("id", "text", key), canonical_keys, "key", row_id="id"
        )
    )
    deduplicated = first_per_group(matched.filter("repeated"), ["key"], "id")
    return (
        matched.filter("NOT repeated")
        .unionByName(deduplicated)
        .select("id", "text", "label")
    )


def _with_duplicate_weights(labelled: DataFrame) -> DataFrame:
    """Add a `weight` column that sums to 1 over near-duplicates with the same label.

    Without this, benign words in a toxic text with many variants would be selected as toxic. Labels
    are weighted separately because a toxic variant may differ from a clean one by a single insult.
    """
    keyed = labelled.withColumn("key", xxhash64("text"))
    duplicate_classes = (
        near_duplicate_classes(keyed, "key").filter("class_size > 1").drop("class_size")
    )
    labels = keyed.select("key", "label")
    members = scratch.stage(
        join_lookup(labels, scratch.stage(duplicate_classes), "key", row_id="key")
    )
    members = members.select("key", xxhash64("class_id", "label").alias("group"))
    group_weights = members.groupBy("group").agg((1 / count("*")).alias("weight"))
    weights = scratch.stage(
        join_lookup(members, group_weights, "group", row_id="key").drop("group")
    )
    return join_lookup(keyed, weights, "key", row_id="id", how="left").fillna(
        {"weight": 1.0}
    )


def _term_occurrences(
    texts: pa.Array, vocabulary: pa.Array | None
) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary and all term occurrences, packed as text index * 2^32 + term id.

    Terms are lowercased alphanumeric runs and their stems. If `vocabulary` is None, all terms are
    used. Each distinct word in the chunk is tokenised only once.
    """
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+", " "
    )
    tokens = split_words(normalised)
    terms = [tokens.values]
    word_ids = [counts_to_run_ids(tokens.counts)]
    for length in STEM_LENGTHS:
        is_longer = pc.utf8_length(tokens.values).to_numpy() > length
        terms.append(
            pc.utf8_replace_slice(
                tokens.values.filter(is_longer), length, 2**31 - 1, "*"
            )
        )
        word_ids.append(word_ids[0][is_longer])
    terms = pa.concat_arrays(terms)
    word_ids = np.concatenate(word_ids)

    vocabulary = pc.unique(terms) if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    word_ids = word_ids[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]
    term_ids = term_ids[np.argsort(word_ids, kind="stable")]
    terms_per_word = np.bincount(word_ids, None, len(normalised))
    codes = encoded.indices.to_numpy()
    occurrence_term_ids = term_ids[
        concat_ranges(counts_to_offsets(terms_per_word)[codes], terms_per_word[codes])
    ]
    return (
        vocabulary,
        (np.repeat(counts_to_run_ids(words.counts), terms_per_word[codes]) << 32)
        + occurrence_term_ids,
    )


def _term_counts(
    texts: pa.Array, vocabulary: pa.Array
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the sorted term ids and their frequencies for each text."""
    packed_keys, counts = np.unique(
        _term_occurrences(texts, vocabulary)[1], return_counts=True
    )
    split_points = np.searchsorted(packed_keys >> 32, np.arange(1, len(texts)))
    return list(
        zip(
            np.split(packed_keys & 0xFFFFFFFF, split_points),
            np.split(counts, split_points),
        )
    )


def _tfidf_vectors(
    texts: pa.Array, vocabulary: pa.Array, idf: np.ndarray
) -> list[Vector]:
    def to_unit_vector(term_ids: np.ndarray, counts: np.ndarray) -> Vector:
        weights = (1 + np.log(counts)) * idf[term_ids]
        return term_ids, weights / math.sqrt(weights @ weights)

    return [
        to_unit_vector(*term_counts) for term_counts in _term_counts(texts, vocabulary)
    ]


def _count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slices(
            pc.binary_length(batch["text"]).to_numpy(), 4 * CHUNK_LENGTH
        ):
            terms, packed_keys = _term_occurrences(batch["text"][chunk], None)
            doc_idx, term_ids = np.divmod(
                np.unique(packed_keys, return_counts=True)[0], 1 << 32
            )
            weights = batch["weight"][chunk].to_numpy()
            toxic_weights = weights * (batch["label"][chunk].to_numpy() == 1)
            sums = (
                np.bincount(term_ids, w[doc_idx], len(terms))
                for w in (toxic_weights, weights)
            )
            counts = (pa.array(values, pa.float64()) for values in sums)
            yield pa.record_batch([terms, *counts], ["term", "toxic", "texts"])


def _inverse_document_frequencies(rows: DataFrame, terms: Sequence[str]) -> np.ndarray:
    vocabulary = WorkerCache(rows.sparkSession, pa.array, terms, pa.string())

    def compute(texts: pa.Array) -> list:
        return [[term_ids for term_ids, _ in _term_counts(texts, vocabulary.get())]]

    doc_terms = annotate(rows, [col("text")], compute, "terms array<int>", [])
    doc_counts = doc_terms.select(explode("terms")).groupBy("col").count().toArrow()
    frequencies = np.bincount(*(c.to_numpy() for c in doc_counts.columns), len(terms))
    return 1 + np.log((1 + rows.count()) / (1 + frequencies))


def _vectorise_examples(
    sample: DataFrame, terms: Sequence[str], idf: np.ndarray
) -> list:
    """Collect one non-empty vector per id, sorted by top term to tighten block-max bounds."""
    vocabulary = WorkerCache(sample.sparkSession, pa.array, terms, pa.string())

    def compute(texts: pa.Array) -> list:
        return list(zip(*_tfidf_vectors(texts, vocabulary.get(), idf)))

    fields = "terms array<int>, weights array<double>"
    vectors = annotate(sample, [col("text")], compute, fields, ["id", "label"])
    deduplicated = vectors.groupBy("id", "label").agg(
        F.max(struct("terms", "weights")).alias("v")
    )
    rows = deduplicated.select("id", "label", "v.*").filter("size(terms) > 0").collect()
    return sorted(
        rows, key=lambda row: (max(zip(row.weights, row.terms))[::-1], row.id)
    )


def _leave_one_out_votes(sample: DataFrame, model: ToxicityModel) -> pa.Table:
    """Return each example's `label`, sampling `rate` and leave-one-out `vote`."""
    scorer = WorkerCache(sample.sparkSession, _KnnScorer, vars(model))

    def compute(texts: pa.Array, ids: pa.Array) -> list:
        return [
            list(
                map(
                    scorer.get().vote_without,
                    scorer.get().vectors(texts),
                    ids.to_pylist(),
                )
            )
        ]

    inputs = [col("text"), col("id").cast("string")]
    votes = annotate(sample, inputs, compute, "vote double", ["id", "label", "rate"])
    deduplicated = votes.groupBy("id", "label", "rate").agg(F.max("vote").alias("vote"))
    return deduplicated.toArrow().sort_by("id")


def _platt_scaling(votes: pa.Table) -> tuple[float, float]:
    """Fit a logistic regression to Platt's smoothed targets and return its slope and intercept."""
    is_toxic = votes["label"].to_numpy() == 1
    weights = 1 / votes["rate"].to_numpy()
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    design = np.column_stack([votes["vote"].to_numpy(), np.ones(len(votes))])
    coefficients, ridge = np.zeros(2), 1e-3
    for _ in range(100):
        predicted = _sigmoid(design @ coefficients)
        gradient = design.T @ (weights * (predicted - targets)) + ridge * coefficients
        hessian = (
            design.T * weights * predicted * (1 - predicted)
        ) @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(np.abs(design @ step).max(initial=0), 1)
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(logit: float | np.ndarray) -> float | np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))
