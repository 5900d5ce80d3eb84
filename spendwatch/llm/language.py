"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are hashed 1- to 3-grams of the whole lower-cased text, weighted by TF-IDF and
L2-normalised. The weights are learned by FTRL-Proximal with an elastic-net penalty (McMahan et al.,
"Ad Click Prediction: a View from the Trenches", 2013): in each epoch, shards of the examples train
in parallel from the same state, and Spark averages their updates. The predicted probabilities are
then calibrated by temperature scaling on a holdout set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    least,
    lit,
    pmod,
    xxhash64,
)

from spendwatch.llm.batches import annotate
from spendwatch.llm.frames import column, sanitise_text, uniform
from spendwatch.operators.ranking import first_per_group
from spendwatch.sources import scratch

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
# Bounds the broadcast model size: one weight per feature and language, or 1 MB per language.
MAX_LANGUAGES = 128
EXAMPLES_PER_LANGUAGE = 3000
CALIBRATION_FRACTION = 0.2
EXAMPLES_PER_SHARD = 1000

_NUM_FEATURES = 1 << FEATURE_BITS
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with learning rate `alpha / (beta + sqrt(sum(gradient**2)))`."""

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.1
    epochs: int = 3

    def weights(self, linear: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute regularised weights from the accumulated linear terms and squared gradients."""
        thresholded = linear - linear.clip(-self.l1, self.l1)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update `state` (linear terms and squared gradient sums) in place with one example."""
        linear, grad_sq_sum = state[:, features]
        weights = self.weights(linear, grad_sq_sum)
        error = _softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        new_grad_sq_sum = grad_sq_sum + gradient**2
        proximal_term = (
            (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / self.alpha * weights
        )
        state[:, features] = linear + gradient - proximal_term, new_grad_sq_sum


@dataclass(frozen=True)
class LanguageModel:
    """Classifier with per-feature `idf`, `weights` (features x languages) and a `temperature`."""

    languages: Sequence[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0


@scratch.temporary_stages()
def fit(
    docs: DataFrame,
    label: str = "lang",
    text: str = "text",
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    learner: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train on the rows with a non-null `label`, returning an empty model if there are none.

    Document frequencies use all labelled rows. The weights and temperature are fitted on about
    `examples_per_language` distinct texts per language. Sampling is hash-based, so the model is
    independent of partitioning, and duplicates neither gain weight nor displace other texts.
    """
    df = docs.select(
        column(label).cast("string").alias("label"), sanitise_text(text).alias("text")
    )
    df = df.filter("label IS NOT NULL")
    label_stats_df = df.groupBy("label").agg(
        F.count("*").alias("rows"), approx_count_distinct("text").alias("texts")
    )
    label_stats = label_stats_df.orderBy("label").take(MAX_LANGUAGES + 1)
    if len(label_stats) > MAX_LANGUAGES:
        raise ValueError(f"{label} has over {MAX_LANGUAGES} values")
    counts = {row.label: row.texts for row in label_stats}
    state = np.zeros((2, _NUM_FEATURES, len(counts)), np.float32)
    if not counts:
        return LanguageModel((), np.zeros(_NUM_FEATURES, np.float32), state[0])

    idf = _inverse_document_frequencies(df, sum(row.rows for row in label_stats))
    sampled_df = scratch.stage(_sample_per_language(df, counts, examples_per_language))
    train_df = sampled_df.filter("NOT set_aside")
    num_shards = max(math.ceil(train_df.count() / EXAMPLES_PER_SHARD), 1)
    for epoch in range(learner.epochs):
        state = state + _mean_update(train_df, idf, state, learner, num_shards, epoch)
    model = LanguageModel(tuple(counts), idf, learner.weights(*state))
    return replace(
        model, temperature=_fit_temperature(sampled_df.filter("set_aside"), model)
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the predicted `language` of each document and its calibrated `probability`.

    Ties are broken by language sort order. Null texts and texts with no letters are labelled
    UNDETERMINED with probability 0, as are all texts if the model has no languages.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast((model.idf, model.weights))
    languages = model.languages
    temperature = model.temperature

    def predict(document: str) -> tuple[str, float]:
        if not languages or not _LETTER.search(document):
            return UNDETERMINED, 0.0
        probabilities = _softmax(_logits(document, *broadcast.value) / temperature)
        return languages[probabilities.argmax()], float(probabilities.max())

    def predict_batch(texts: pa.Array) -> list:
        return list(zip(*map(predict, texts.to_pylist())))

    return annotate(
        docs,
        [sanitise_text(text)],
        predict_batch,
        "language string, probability double",
        keep,
    )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed character n-grams of `text` and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    hashes = [code_points * _GOLDEN_RATIO]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] ^ code_points[offset:]) * _GOLDEN_RATIO)
    return np.unique(np.concatenate(hashes) >> (32 - FEATURE_BITS), return_counts=True)


def _vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features, counts = _count_ngrams(text)
    values = (1 + np.log(counts)) * idf[features]
    return features, values / (math.sqrt(values @ values) or 1.0)


def _logits(text: str, idf: np.ndarray, weights: np.ndarray) -> np.ndarray:
    features, values = _vector(text, idf)
    return values @ weights.take(features, axis=0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _inverse_document_frequencies(df: DataFrame, num_docs: int) -> np.ndarray:
    def count_docs_per_feature(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts[_count_ngrams(text.as_py())[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_df = df.select("text").mapInArrow(
        count_docs_per_feature, "feature bigint, texts bigint"
    )
    features, counts = (
        c.to_numpy() for c in partial_df.groupBy("feature").sum("texts").toArrow()
    )
    frequencies = np.bincount(features, counts, _NUM_FEATURES)
    return (1 + np.log((1 + num_docs) / (1 + frequencies))).astype(np.float32)


def _sample_per_language(
    df: DataFrame, counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Return a deduplicated stratified sample with the language index `number` and sampling `rate`.

    `counts` maps each language to its number of distinct texts.
    """
    label_index = array_position(lit(list(counts)), col("label")).cast("int") - 1
    num_texts = lit([float(count) for count in counts.values()])[col("number")]
    # Languages with too few examples for a holdout split are used only for training.
    can_split = num_texts * CALIBRATION_FRACTION > 2
    is_holdout = can_split & (uniform(lit("aside"), "key") < CALIBRATION_FRACTION)
    sampled_df = (
        df.select("text", xxhash64("text").alias("key"), label_index.alias("number"))
        .withColumns(
            {"rate": least(sample_size / num_texts, lit(1.0)), "set_aside": is_holdout}
        )
        .filter((uniform("key") < col("rate")) & col("text").rlike(_LETTER.pattern))
    )
    return first_per_group(sampled_df, ["key", "number"], "key")


def _mean_update(
    df: DataFrame,
    idf: np.ndarray,
    state: np.ndarray,
    learner: Ftrl,
    num_shards: int,
    epoch: int,
) -> np.ndarray:
    """Train each shard for one epoch and return the state update averaged over all shards."""
    broadcast = df.sparkSession.sparkContext.broadcast((idf, state))

    def train_shard(shard: pa.Table) -> pa.Table:
        broadcast_idf, initial_state = broadcast.value
        local_state = initial_state.copy()
        sorted_shard = shard.sort_by("turn")
        for text, label_index in zip(
            sorted_shard["text"], sorted_shard["number"].to_pylist()
        ):
            learner.learn(
                local_state, *_vector(text.as_py(), broadcast_idf), label_index
            )
        indices = np.flatnonzero(local_state != initial_state)
        return pa.table(
            {
                "cell": indices,
                "change": local_state.flat[indices] - initial_state.flat[indices],
            }
        )

    sharded_df = df.withColumn("turn", xxhash64(lit(epoch), "key", "number"))
    sharded_df = sharded_df.withColumn(
        "shard", pmod("turn", lit(num_shards))
    ).repartition(num_shards, "shard")
    deltas_df = sharded_df.groupBy("shard").applyInArrow(
        train_shard, "cell bigint, change float"
    )
    # Sum as decimals so the result does not depend on aggregation order.
    total_delta = F.sum(col("change").cast("decimal(18,8)")).cast("double")
    indices, sums = (
        c.to_numpy() for c in deltas_df.groupBy("cell").agg(total_delta).toArrow()
    )
    broadcast.unpersist()
    update = np.zeros_like(state)
    update.flat[indices] = sums / num_shards
    return update


def _fit_temperature(holdout_df: DataFrame, model: LanguageModel) -> float:
    """Find the temperature that minimises cross-entropy on a holdout set of bounded size."""
    broadcast = holdout_df.sparkSession.sparkContext.broadcast(
        (model.idf, model.weights)
    )

    def compute_logits(texts: pa.Array) -> list:
        return [[_logits(text, *broadcast.value) for text in texts.to_pylist()]]

    keep_columns = ["number", "rate"]
    scored_df = annotate(
        holdout_df, [col("text")], compute_logits, "logits array<double>", keep_columns
    )
    table = scored_df.toArrow()
    num_classes = len(model.languages)
    if not len(table):
        return 1.0
    logits = np.array(table["logits"].to_pylist())
    # Without label smoothing, a perfectly accurate model would drive the temperature to 0.
    smoothing = 1 / (len(table) + 1)
    targets = (
        np.eye(num_classes)[table["number"].to_numpy()] * (1 - smoothing)
        + smoothing / num_classes
    )
    weights = 1 / table["rate"].to_numpy()

    # The loss is convex in the inverse temperature, so bisect on the sign of its gradient.
    low, high = 1e-2, 1e2
    for _ in range(30):
        mid = math.sqrt(low * high)
        is_overconfident = (
            weights @ ((_softmax(logits / mid) - targets) * logits).sum(axis=1) > 0
        )
        low, high = (mid, high) if is_overconfident else (low, mid)
    return math.sqrt(low * high)
