"""Quality filters with cutoffs calibrated to bound the false rejection rate on good documents.

Uses Learn then Test (Angelopoulos et al., 2021). Labelled documents are split into two sets:

1. The design set gives each rule's mean and standard deviation among good documents. A document's
   severity is its maximum z-score across all rules, so each step in a grid of severity
   thresholds defines a cutoff for every rule.
2. On the holdout set, each stratum lowers its threshold while an exact binomial test shows that
   the false rejection rate is within the limit. Fixed-sequence testing needs no correction
   across thresholds; a Bonferroni correction is applied across strata.

The guarantee holds for all passing thresholds at once, so the one with the fewest holdout errors
can be selected.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    least,
    lit,
    log2,
    struct,
    xxhash64,
)

from spendwatch.llm.batches import annotate
from spendwatch.llm.frames import (
    column,
    deduplicate_labels,
    pack_row,
    sanitise_text,
    uniform,
    unpack_row,
)
from spendwatch.llm.words import (
    WORD,
    hash_shingles,
    counts_to_run_ids,
    shingles,
    split_words,
    sum_runs,
)
from spendwatch.operators.joins import lookup
from spendwatch.sources import scratch

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 5
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letterless_words",
    "n_doubled_words",
)
# Documents matching this predicate are always rejected, regardless of the labels.
BASE_RULE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
# Calibrated rules, as SQL expressions over COUNTS. Higher is worse, and null passes.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_passages": "try_divide(n_repeat_words, n_words)",
    "doubled_words": "try_divide(n_doubled_words, n_words)",
    "upper_case": "try_divide(n_upper_words, n_words)",
    "letterless_words": "try_divide(n_letterless_words, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
    "long_words": "try_divide(word_chars, n_words)",
}
MAX_FALSE_REJECTION = 0.05
CONFIDENCE = 0.95
DESIGN_FRACTION = 0.25
# Standard deviation floor, so a rule that good documents never trigger does not fire on one character.
MIN_SPREAD = 0.01
# Step k of the threshold grid rejects severities above 2^(k / STEPS_PER_DOUBLING).
STEPS_PER_DOUBLING = 4
STEPS = 40


@dataclass(frozen=True)
class Thresholds:
    """Calibrated cutoffs. A rule's cutoff in a stratum is mean + `max_severity` * stddev.

    Attributes:
        scales: Each rule's mean and standard deviation.
        strata: One row per `stratum`, with `max_severity` (null if none could be certified), the
            number of `good` holdout documents and how many of them are `rejected`.
    """

    scales: Mapping[str, tuple[float, float]]
    strata: DataFrame


def compute_quality_metrics(
    docs_df: DataFrame, text_col: str = "text", keep: Sequence[str] | None = None
) -> DataFrame:
    """Add the COUNTS columns, computed over each full text. All are 0 for null or empty text.

    `n_dup_lines` counts lines that contain a word and duplicate an earlier line, `n_repeat_words`
    counts words in repeated 5-grams, and `n_doubled_words` counts words equal to the previous word.
    """
    schema = ", ".join(f"{name} bigint" for name in COUNTS)
    return annotate(docs_df, [sanitise_text(text_col)], _count, schema, keep)


def calibrate_thresholds(
    metrics_df: DataFrame,
    labels_df: DataFrame,
    stratum_col: str = "lang",
    id_col: str = "doc_id",
    label_col: str = "quality",
    max_false_rejection: float = MAX_FALSE_REJECTION,
    confidence: float = CONFIDENCE,
) -> Thresholds:
    """Calibrate cutoffs on the rows of `metrics_df` labelled good (1) or bad (0) in `labels_df`.

    If the labelled rows are a random sample, then with probability `confidence` no stratum rejects
    more than `max_false_rejection` of its good documents that pass BASE_RULE. Null is its own stratum.
    A stratum gets no cutoff if it has too few labels for this guarantee or no bad documents to reject.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    key_cols = column(id_col).alias("id"), column(stratum_col).cast("string").alias(
        "stratum"
    )
    eligible_df = metrics_df.select(*key_cols, *COUNTS).filter(
        f"NOT ({BASE_RULE}) AND id IS NOT NULL"
    )
    labelled_df = scratch.stage(
        eligible_df.distinct().join(
            deduplicate_labels(labels_df, id_col, label_col), "id"
        )
    )
    in_design_set = uniform(lit("design"), "id") < DESIGN_FRACTION
    scales = _compute_rule_scales(
        labelled_df.filter(in_design_set & (col("label") == 1))
    )

    # Number of threshold steps at which the document is rejected.
    failed_steps = ceil(
        log2(greatest(_most_severe_rule(scales)["severity"], lit(1.0)))
        * STEPS_PER_DOUBLING
    )
    holdout_df = labelled_df.filter(~in_design_set).withColumn(
        "failed", least(failed_steps, lit(STEPS))
    )
    histogram_df = scratch.stage(
        holdout_df.groupBy("stratum", "label", "failed").count()
    )
    alpha = (1 - confidence) / max(histogram_df.select("stratum").distinct().count(), 1)

    def choose_stratum_cutoff(histogram: pa.Table) -> pa.Table:
        return _choose_cutoff(histogram, max_false_rejection, alpha)

    schema = "stratum string, max_severity double, good bigint, rejected bigint"
    strata_df = histogram_df.groupBy("stratum").applyInArrow(
        choose_stratum_cutoff, schema
    )
    return Thresholds(scales, scratch.stage(strata_df))


def apply_quality_rules(
    metrics_df: DataFrame, thresholds: Thresholds, stratum_col: str = "lang"
) -> DataFrame:
    """Add `base_failed`, `kept` and `rejected_by` (`base`, the most severe rule, or null).

    Documents exactly at a cutoff are kept. Documents in a stratum with no cutoff are also kept
    unless they fail BASE_RULE, which null and empty texts always do.
    """
    scored_df = metrics_df.select(
        pack_row(metrics_df.columns),
        column(stratum_col).cast("string").alias("stratum"),
        F.expr(BASE_RULE).alias("base_failed"),
        _most_severe_rule(thresholds.scales).alias("worst"),
        xxhash64(*COUNTS).alias("salt"),
    )
    cutoffs_df = thresholds.strata.select("stratum", "max_severity")
    joined_df = lookup(
        scored_df, cutoffs_df, "stratum", row_id="salt", how="left", null_safe=True
    )
    rejection_reason = F.expr(
        "CASE WHEN base_failed THEN 'base' WHEN worst.severity > max_severity THEN worst.rule END"
    )
    output_cols = {
        "base_failed": col("base_failed"),
        "kept": rejection_reason.isNull(),
        "rejected_by": rejection_reason,
    }
    return unpack_row(joined_df, output_cols)


def max_allowed_rejections(trials: int, max_rate: float, alpha: float) -> int:
    """Return the most rejections in `trials` that still certify a rate below `max_rate`, or -1 if none.

    This is the largest k with P(Binomial(trials, max_rate) <= k) <= alpha, or equivalently the largest
    whose Clopper-Pearson upper bound at confidence 1 - alpha is at most `max_rate`.
    """
    k = np.arange(min(trials, math.ceil(trials * max_rate)))
    log_ratios = np.log((trials - k) / (k + 1) * max_rate / (1 - max_rate))
    log_pmf = trials * math.log1p(-max_rate) + np.r_[0, log_ratios.cumsum()]
    return int((np.logaddexp.accumulate(log_pmf) <= math.log(alpha)).sum()) - 1


def _compute_rule_scales(good_docs_df: DataFrame) -> dict[str, tuple[float, float]]:
    # Round so that results are reproducible regardless of floating-point summation order.
    stat_exprs = (
        f"array(round(avg({expr}), 6), round(stddev_pop({expr}), 6))"
        for expr in RULES.values()
    )
    return {
        rule: (mean or 0.0, max(stddev or 0.0, MIN_SPREAD))
        for rule, (mean, stddev) in zip(
            RULES, good_docs_df.selectExpr(*stat_exprs).first()
        )
    }


def _most_severe_rule(scales: Mapping[str, tuple[float, float]]) -> Column:
    """Return a struct of the row's highest z-score (`severity`) and the `rule` that produced it."""

    def score_rule(rule: str, mean: float, stddev: float) -> Column:
        severity = (F.expr(RULES[rule]) - mean) / stddev
        return struct(severity.alias("severity"), lit(rule).alias("rule"))

    return greatest(*(score_rule(rule, *scale) for rule, scale in scales.items()))


def _choose_cutoff(histogram: pa.Table, max_rate: float, alpha: float) -> pa.Table:
    counts = np.zeros((2, STEPS + 1), np.int64)
    counts[histogram["label"].to_numpy(), histogram["failed"].to_numpy()] = histogram[
        "count"
    ].to_numpy()
    false_accepts, true_accepts = counts.cumsum(axis=1)
    false_rejects = true_accepts[-1] - true_accepts
    # The step past the end of the grid rejects nothing, so it needs no test.
    is_certified = false_rejects <= max_allowed_rejections(
        int(true_accepts[-1]), max_rate, alpha
    )
    is_certified[STEPS] = True
    error_counts = np.where(is_certified, false_rejects + false_accepts, np.inf)
    best_steps = np.flatnonzero(error_counts == error_counts.min())
    step = STEPS if best_steps[-1] == STEPS else best_steps[len(best_steps) // 2]
    max_severity = None if step == STEPS else 2 ** (step / STEPS_PER_DOUBLING)
    return pa.table(
        {
            "stratum": histogram["stratum"][:1],
            "max_severity": pa.array([max_severity], pa.float64()),
            "good": true_accepts[-1:],
            "rejected": false_rejects[step : step + 1],
        }
    )


def _count(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary
    # Composite key that is equal only for the same word in the same text.
    doc_word_keys = ((counts_to_run_ids(words.counts) << 32) + codes + 1).astype(
        np.uint64
    )

    def sum_per_text(vocabulary_metric: pa.Array) -> np.ndarray:
        return sum_runs(
            vocabulary_metric.to_numpy(zero_copy_only=False)[codes], words.counts
        )

    line_counts, distinct_line_counts = _count_lines(texts)
    return [
        words.counts,
        sum_per_text(pc.utf8_length(vocabulary)),
        sum_per_text(pc.count_substring_regex(vocabulary, SYMBOLS)),
        line_counts - distinct_line_counts,
        sum_runs(_in_repeated_window(doc_word_keys, words.counts), words.counts),
        line_counts,
        sum_per_text(
            pc.and_(
                pc.utf8_is_upper(vocabulary), pc.greater(pc.utf8_length(vocabulary), 1)
            )
        ),
        words.counts - sum_per_text(pc.match_substring_regex(vocabulary, r"\pL")),
        sum_runs(np.diff(doc_word_keys, prepend=np.uint64(0)) == 0, words.counts),
    ]


def _in_repeated_window(
    doc_word_keys: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    windows = shingles(word_counts, REPEAT_WINDOW)
    hashes = hash_shingles(doc_word_keys, windows, REPEAT_WINDOW)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_repeated = np.zeros(len(doc_word_keys), bool)
    is_repeated[windows.first[counts[inverse] > 1, None] + np.arange(REPEAT_WINDOW)] = (
        True
    )
    return is_repeated


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct line counts per text, ignoring lines with no words."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD)
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    distinct_line_text_indices = np.unique((text_indices << 32) + codes) >> 32
    return np.bincount(text_indices, None, len(texts)), np.bincount(
        distinct_line_text_indices, None, len(texts)
    )
