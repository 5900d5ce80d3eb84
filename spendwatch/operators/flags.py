"""Convert detector predictions into flags with a type and an explanation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    col,
    count,
    expr,
    format_number,
    format_string,
    get,
    size,
    struct,
    when,
)

from spendwatch import rules
from spendwatch.functions.formatting import format_fixed_point
from spendwatch.functions.predicates import is_outlier, is_yearend
from spendwatch.operators.star import StarSchema
from spendwatch.schema import MAX_TEXT_LENGTH, ZSCORE

# Columns that `StarSchema.details` must add to a record to classify and explain its flag.
EXPLANATION_INPUTS = (
    ZSCORE,
    "category_mean",
    "naics_description",
    "award_day_of_year",
    "vendor_frequency",
)

FREQUENT_VENDOR_RECORDS = 50
STRONG_SIGNAL_SCORE = -0.5
MAX_FACTORS = 3

# Risk factor messages in order of precedence, followed by the fallback used when none apply.
PRICE_TEMPLATE = (
    "Contract value is %s standard deviations %s the %s category mean (mean: $%s)"
)
YEAREND_TEMPLATE = (
    "Contract awarded %s days before fiscal year-end (Sep 30) — "
    "year-end clustering pattern detected"
)
FREQUENCY_TEMPLATE = "Vendor appears in %s contracts — unusually high award frequency"
SCORE_TEMPLATE = "Isolation Forest anomaly score: %s (strong anomaly signal)"
DUPLICATE_TEXT = (
    "Vendor name matches another vendor with slight variations — "
    "possible duplicate registration pattern"
)
NO_FACTOR_TEMPLATE = "Flagged by Isolation Forest algorithm (score: %s)"


def classify_records(
    predictions: DataFrame, threshold: float = rules.ZSCORE_THRESHOLD
) -> DataFrame:
    """Add `zscore_flagged` and `flag_type` to a DataFrame with an `if_flagged` column.

    The type is null unless one of the detectors flags the row. `vendor_duplicate` is only copied
    from the injected label; `spendwatch.operators.vendor_names` detects duplicates by name.
    """
    outlier = is_outlier(ZSCORE, threshold)
    yearend = is_yearend()
    flag_type = (
        when(_is_injected_duplicate(), "vendor_duplicate")
        .when(outlier & yearend, "price_outlier_yearend")
        .when(outlier, "price_outlier")
        .when(yearend, "yearend_cluster")
        .otherwise("isolation_forest")
    )
    return predictions.withColumns(
        {
            "zscore_flagged": outlier,
            "flag_type": when(outlier | col("if_flagged"), flag_type),
        }
    )


def with_explanations(
    scored: DataFrame, threshold: float = rules.ZSCORE_THRESHOLD
) -> DataFrame:
    """Add `risk_factor_1` to `risk_factor_3` and concatenate them into a readable `explanation`."""
    factors = F.slice(array_compact(array(*_risk_factors(threshold))), 1, MAX_FACTORS)
    score = col("if_score")
    explanation = when(size("factors") > 0, array_join("factors", " | ")).when(
        score.isNotNull(),
        format_string(NO_FACTOR_TEMPLATE, format_fixed_point(score, 3)),
    )
    return (
        scored.withColumn("factors", factors)
        .withColumns(
            {
                "explanation": explanation.substr(1, MAX_TEXT_LENGTH),
                **{
                    f"risk_factor_{n + 1}": get("factors", n)
                    for n in range(MAX_FACTORS)
                },
            }
        )
        .drop("factors")
    )


def reclassify_records(
    star: StarSchema, flags: DataFrame, version: str = rules.CURRENT_VERSION
) -> DataFrame:
    """Return records flagged by a version's stored forest predictions or by current z-scores."""
    stored_predictions = (
        filter_by_version(flags, version)
        .groupBy("record_id")
        .agg(
            bool_or("isolation_forest_flagged").alias("if_flagged"),
            F.min("isolation_forest_score").alias("if_score"),
        )
    )
    predictions = star.usable(*EXPLANATION_INPUTS).join(
        stored_predictions, "record_id", "left"
    )
    predictions = predictions.withColumn("if_flagged", expr("if_flagged IS TRUE"))
    return filter_flagged(classify_records(predictions))


def filter_flagged(classified: DataFrame) -> DataFrame:
    """Return the rows flagged by at least one detector."""
    return classified.filter("if_flagged OR zscore_flagged")


def filter_by_version(flags: DataFrame, version: str) -> DataFrame:
    """Return the stored flags for one model version."""
    return flags.filter(col("model_version") == version)


def aggregate_flags_by_record(
    flags: DataFrame, version: str = rules.CURRENT_VERSION
) -> DataFrame:
    """Aggregate a version's flags to one row per record to avoid fan-out in joins to records."""
    return (
        filter_by_version(flags, version)
        .groupBy("record_id")
        .agg(
            count("*").alias("flags"),
            F.min("isolation_forest_score").alias("lowest_score"),
            bool_or(col("analyst_feedback") == rules.PENDING).alias("is_pending"),
        )
    )


def compare_versions(
    flags: DataFrame,
    old: str = rules.PREVIOUS_VERSION,
    new: str = rules.CURRENT_VERSION,
) -> DataFrame:
    """Mark each record flagged by either version as added, kept or dropped in the new version.

    If a record has several flags in a version, the latest is used. `lost_actionable` marks dropped
    records that an analyst had reviewed as actionable.
    """
    version = col("model_version")
    flag = struct("flag_id", "flag_type", "isolation_forest_score", "analyst_feedback")
    return (
        flags.filter(version.isin(old, new))
        .groupBy("record_id")
        .agg(
            F.max(when(version == old, flag)).alias("old"),
            F.max(when(version == new, flag)).alias("new"),
        )
        .selectExpr(
            "record_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'dropped' ELSE 'kept' END"
            " AS change",
            "old.flag_type AS old_type",
            "new.flag_type AS new_type",
            "old.isolation_forest_score AS old_score",
            "new.isolation_forest_score AS new_score",
            f"new IS NULL AND old.analyst_feedback <=> '{rules.ACTIONABLE}' AS lost_actionable",
        )
    )


def _risk_factors(threshold: float) -> list[Column]:
    """Return one message column per risk factor, null where the factor does not apply."""
    zscore = col(ZSCORE)
    score = col("if_score")
    frequency = col("vendor_frequency")
    price_message = format_string(
        PRICE_TEMPLATE,
        format_fixed_point(F.abs(zscore), 1),
        when(zscore > 0, "above").otherwise("below"),
        expr("nvl(left(naics_description, 30), 'category')"),
        format_number("category_mean", 0),
    )
    days_to_yearend = rules.YEAREND_DAYS[1] - col("award_day_of_year")
    return [
        when(is_outlier(ZSCORE, threshold), price_message),
        when(is_yearend(), format_string(YEAREND_TEMPLATE, days_to_yearend)),
        when(
            frequency > FREQUENT_VENDOR_RECORDS,
            format_string(FREQUENCY_TEMPLATE, format_number(frequency, 0)),
        ),
        when(
            score < STRONG_SIGNAL_SCORE,
            format_string(SCORE_TEMPLATE, format_fixed_point(score, 3)),
        ),
        when(_is_injected_duplicate(), DUPLICATE_TEXT),
    ]


def _is_injected_duplicate() -> Column:
    return col("synthetic_anomaly_type") == rules.VENDOR_DUPLICATE
