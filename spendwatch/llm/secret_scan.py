"""Secret scanning with regex patterns and statistical randomness tests, all in Spark SQL.

A generated key is drawn uniformly from the alphabet of its encoding; names, paths and words are
not. Each long token is tested against the smallest alphabet that contains all of its symbols:

- chi-squared uniformity tests over individual symbols and over symbol classes (the latter has
  power even when the token is shorter than its alphabet);
- a runs test above and below the alphabet's midpoint;
- a serial correlation test on adjacent symbols.

Passing these tests is weak evidence for a short token, so the null hypothesis is instead that the
token is structured. Its combined statistic then follows a non-central chi-squared distribution
whose non-centrality grows by STRUCTURE_PER_SYMBOL per symbol. A small p-value means the token is
more random than expected for structured text of that length. The Benjamini-Hochberg procedure is
applied over the whole corpus to control the false discovery rate per encoding and length bucket.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    floor,
    inline,
    instr,
    least,
    lit,
    ln,
    map_from_arrays,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from spendwatch.llm import spans
from spendwatch.llm.frames import get_passthrough_columns, column, sanitise_text
from spendwatch.llm.spans import let

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX_RUN = "[0-9a-f]{16,}"
PATTERN_KINDS = ("assign", "access", "hex")

# A maximal run of 20 or more symbols, excluding plain lowercase, capitalised or uppercase words.
CANDIDATE = (
    "(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{20})"
    "(?!(?:[A-Z]?[a-z]++|[A-Z]++)(?![A-Za-z0-9+/_-]))[A-Za-z0-9+/_-]++"
)
# Smallest alphabet first. Within each alphabet, symbols are ordered by their encoded value.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
# Letters most frequent in European languages, other letters, both in uppercase, and non-letters.
SYMBOL_CLASSES = (
    "[etaoinsrhl]",
    "[a-z&&[^etaoinsrhl]]",
    "[ETAOINSRHL]",
    "[A-Z&&[^ETAOINSRHL]]",
    "[^A-Za-z]",
)
STRUCTURE_PER_SYMBOL = 1.0
FALSE_DISCOVERY_RATE = 0.02
PLACEHOLDER = "[REDACTED]"

# Round p-values up to 10^(-level / 20) so Benjamini-Hochberg can use counts instead of a sort.
_LEVELS_PER_DECADE = 20
_MAX_LEVEL = 600
# Correlation between the runs and serial correlation statistics for a uniform sequence.
_RUNS_SERIAL_CORRELATION = -0.75


def scan_secrets(
    docs: DataFrame,
    text: str = "text",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a `secrets` column with spans of kind `assign`, `access`, `hex` or `random`.

    Spans are sorted by start offset, then by kind in the order above. Spans of different kinds may
    overlap. Null or empty text yields no spans. The corpus is scanned twice; no text is shuffled.
    """
    find_secrets = _build_secret_finder(docs, text, false_discovery_rate)
    passthrough_cols = map(column, get_passthrough_columns(docs, keep, ["secrets"]))
    return docs.select(
        *passthrough_cols, let(sanitise_text(text), find_secrets).alias("secrets")
    )


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace every secret detected by `scan_secrets` with PLACEHOLDER. Null text stays null."""
    find_secrets = _build_secret_finder(docs, text, false_discovery_rate)

    def redact(content: Column) -> Column:
        return let(
            find_secrets(content),
            lambda matches: spans.replace(content, matches, _placeholder),
        )

    return docs.withColumn(
        text, when(column(text).isNotNull(), let(sanitise_text(text), redact))
    )


def compute_discovery_thresholds(
    docs: DataFrame, text: str, fdr: float
) -> dict[str, int]:
    """Return the minimum level Benjamini-Hochberg accepts in each stratum that has a discovery.

    Tokens are deduplicated, so each counts as one hypothesis. There are at most 8 x 31 strata.
    """
    tokens = explode(regexp_extract_all(sanitise_text(text), lit(CANDIDATE), 0))
    distinct_tokens = docs.select(tokens.alias("token")).distinct()
    scores = distinct_tokens.select(inline(array(score_randomness(col("token")))))
    stratum_window = Window.partitionBy("stratum")
    rank = F.sum("count").over(stratum_window.orderBy(desc("level")))
    critical_value = fdr * rank / F.sum("count").over(stratum_window)
    counts = (
        scores.groupBy("stratum", "level").count().withColumn("allowed", critical_value)
    )
    significant = counts.filter(
        F.pow(10.0, -col("level") / _LEVELS_PER_DECADE) <= col("allowed")
    )
    return dict(significant.groupBy("stratum").agg(F.min("level")).collect())


def score_randomness(token: Column) -> Column:
    """Return a candidate's `stratum` (encoding and log2 length bucket) and p-value `level`."""
    length = F.length(token)

    def score_for_encoding(encoding: Column) -> Column:
        alphabet = encoding["alphabet"]
        n_classes = sum(
            alphabet.rlike(pattern).cast("int") for pattern in SYMBOL_CLASSES
        )
        statistic = (
            _symbol_uniformity(token, alphabet)
            + _class_uniformity(token, alphabet)
            + _runs_and_serial_correlation(token, alphabet)
        )
        # The square root of a non-central chi-squared variable is roughly normal with variance 1.
        dof = 1 + (n_classes - 1) + 2
        z_score = sqrt(STRUCTURE_PER_SYMBOL * length + dof - 1) - sqrt(statistic)
        stratum = concat_ws(":", encoding["name"], F.length(F.bin(length)))
        return struct(
            stratum.alias("stratum"), let(z_score, _tail_level).alias("level")
        )

    return let(infer_encoding(token), score_for_encoding)


def infer_encoding(token: Column) -> Column:
    """Return the `name` and `alphabet` of the first ENCODINGS entry matching the whole token."""
    candidates = (
        when(
            token.rlike(f"^[{re.escape(alphabet)}]++$"),
            struct(lit(name).alias("name"), lit(alphabet).alias("alphabet")),
        )
        for name, alphabet in ENCODINGS.items()
    )
    return coalesce(*candidates)


def _build_secret_finder(
    docs: DataFrame, text: str, fdr: float
) -> Callable[[Column], Column]:
    thresholds = compute_discovery_thresholds(docs, text, fdr)
    return lambda content: spans.sort_by_start(
        concat(_find_by_pattern(content), _find_by_randomness(content, thresholds))
    )


def _find_by_pattern(text: Column) -> Column:
    def meets_min_length(match: Column) -> Column:
        return F.length(regexp_extract(match, ASSIGNMENT, 2)) >= MIN_ASSIGNED_LENGTH

    return concat(
        spans.find(text, "assign", ASSIGNMENT, meets_min_length),
        spans.find(text, "access", ACCESS_KEY),
        spans.find(text, "hex", HEX_RUN),
    )


def _find_by_randomness(text: Column, thresholds: Mapping[str, int]) -> Column:
    if not thresholds:
        return spans.empty_spans()
    min_levels = map_from_arrays(lit(list(thresholds)), lit(list(thresholds.values())))

    def is_significant(token: Column) -> Column:
        return let(
            score_randomness(token),
            lambda score: score["level"]
            >= try_element_at(min_levels, score["stratum"]),
        )

    return spans.find(text, "random", CANDIDATE, is_significant)


def _symbol_uniformity(token: Column, alphabet: Column) -> Column:
    """Return the squared z-score of Pearson's chi-squared statistic over symbol counts."""
    length = F.length(token)
    alphabet_size = F.length(alphabet)
    sum_of_squares = aggregate(
        split(alphabet, ""),
        lit(0.0),
        lambda acc, symbol: acc + (length - octet_length(replace(token, symbol))) ** 2,
    )
    statistic = sum_of_squares * alphabet_size / length - length
    return (statistic - (alphabet_size - 1)) ** 2 / (
        2 * (alphabet_size - 1) * (1 - 1 / length)
    )


def _class_uniformity(token: Column, alphabet: Column) -> Column:
    """Return Pearson's chi-squared statistic over the SYMBOL_CLASSES present in the alphabet."""

    def chi_squared_term(pattern: str) -> Column:
        probability = regexp_count(alphabet, lit(pattern)) / F.length(alphabet)
        observed = regexp_count(token, lit(pattern))
        return let(
            probability * F.length(token),
            lambda expected: try_divide((observed - expected) ** 2, expected),
        )

    return sum(
        coalesce(chi_squared_term(pattern), lit(0.0)) for pattern in SYMBOL_CLASSES
    )


def _runs_and_serial_correlation(token: Column, alphabet: Column) -> Column:
    """Return the joint runs and serial correlation statistic, with two degrees of freedom."""

    def standardise(alphabet_size: Column) -> Column:
        mean = (alphabet_size + 1) / 2
        stddev = sqrt((alphabet_size * alphabet_size - 1) / 12)
        return transform(
            split(token, ""), lambda s: (instr(alphabet, s) - mean) / stddev
        )

    def multiply_adjacent(values: Column) -> Column:
        return transform(
            F.slice(values, 2, size(values)), lambda value, i: value * values[i]
        )

    def compute_statistic(products: Column) -> Column:
        n_pairs = size(products)
        correlation = _RUNS_SERIAL_CORRELATION
        runs_z = (2 * size(F.filter(products, lambda p: p < 0)) - n_pairs) / sqrt(
            n_pairs
        )
        serial_z = aggregate(products, lit(0.0), lambda acc, p: acc + p) / sqrt(n_pairs)
        return runs_z**2 + (serial_z - correlation * runs_z) ** 2 / (1 - correlation**2)

    return let(
        let(let(F.length(alphabet), standardise), multiply_adjacent), compute_statistic
    )


def _tail_level(z: Column) -> Column:
    """Return the level of the normal upper-tail p-value for `z` (Börjesson-Sundberg, 0.3% error)."""
    scale = math.sqrt(2 * math.pi) * (0.661 * z + 0.339 * sqrt(z * z + 5.51))
    level = floor((z * z / 2 + ln(scale)) / math.log(10) * _LEVELS_PER_DECADE)
    return when(z > 0, least(level, lit(_MAX_LEVEL))).otherwise(0).cast("int")


def _placeholder(_: Column) -> Column:
    return lit(PLACEHOLDER)
