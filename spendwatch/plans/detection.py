"""Queries for feature engineering, model training and scoring, and anomaly flag analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendwatch import rules
from spendwatch.functions.predicates import is_outlier
from spendwatch.jobs import detect, end_to_end, load
from spendwatch.operators import evaluation, flags, tuning
from spendwatch.operators.features import (
    FEATURES,
    Scaler,
    compute_median_day,
    build_model_input,
    with_features,
)
from spendwatch.operators.model import (
    fit_and_score,
    flag_below_cutoff,
    compute_score_cutoff,
)
from spendwatch.operators.review import get_flag_details
from spendwatch.operators.star import StarSchema
from spendwatch.operators.vendor_names import with_name_similarity
from spendwatch.plans.inputs import (
    read_star_and_flags,
    read_star,
    read_table,
    create_scratch_branch,
    create_scratch_store,
)
from spendwatch.schema import (
    AMOUNT,
    AWARD_ACTIONS,
    FEEDBACK_EVENTS,
    FLAGS,
    REVIEW_VERDICTS,
    ZSCORE,
)
from spendwatch.sources import scratch
from spendwatch.sources.store import Store

_RECORD = ("record_id", "labelled")


def engineer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the five model features for each usable record, imputing missing values."""
    return _build_features(read_star(spark, folder)).selectExpr(*_RECORD, *FEATURES)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Scale features to zero mean and unit variance, fitting the scaler on real records only."""
    features_df = _build_features(read_star(spark, folder))
    scaler = Scaler.fit(features_df.filter("NOT labelled"))
    return features_df.filter(lit(scaler.rows > 0)).selectExpr(
        *_RECORD, *scaler.expressions()
    )


def forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Train an Isolation Forest on the real records, save it, and return its reloaded nodes."""
    model_store = create_scratch_store(spark)
    detect.train(read_star(spark, folder), model_store)
    return detect.load_model(model_store).nodes


def forest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score usable records and flag those below the 5th percentile of real record scores."""
    return _predict_with_forest(read_star(spark, folder), exact=True)


def approx_contamination_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Score and flag records as in `forest_scores`, using a single-pass approximate cutoff."""
    return _predict_with_forest(read_star(spark, folder), exact=False)


def detect_with_name_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Return Isolation Forest predictions using vendor name similarity as a sixth feature."""
    star = read_star(spark, folder)
    input_df = with_name_similarity(build_model_input(star, "vendor_id"), star.vendors)
    _, scored_df = fit_and_score(input_df, (*FEATURES, "name_similarity"))
    predictions_df = flag_below_cutoff(scored_df, compute_score_cutoff(scored_df))
    return predictions_df.selectExpr(
        *_RECORD, "name_similarity", "if_score", "if_flagged"
    )


def tune_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Compare 15 contamination levels by F1 on the injected anomalies and mark the best."""
    _, scored_df = fit_and_score(build_model_input(read_star(spark, folder)))
    return tuning.tune_contamination(scored_df)[1]


def tune_on_false_positives(spark: SparkSession, folder: str) -> DataFrame:
    """Tighten both detectors using stored and new analyst feedback, targeting 85% actionability."""
    store = Store.open(spark, folder)
    return detect.retune(store, store.read(FEEDBACK_EVENTS))


def tune_on_review_drive(spark: SparkSession, folder: str) -> DataFrame:
    """Retune the detectors using review verdicts and the stored scores shown to the analysts."""
    store = Store.open(spark, folder)
    return detect.retune(store, store.read(REVIEW_VERDICTS), rules.CURRENT_VERSION)


def run_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Run the detection job and return both predictions, flag type and explanation per record."""
    predictions_df = detect.detect(create_scratch_branch(spark, folder)).verdicts
    return flags.with_explanations(predictions_df).selectExpr(
        *_RECORD,
        f"{ZSCORE} AS zscore",
        "zscore_flagged",
        "if_score",
        "if_flagged",
        "flag_type",
        "IF(flag_type IS NULL, NULL, explanation) AS explanation",
    )


def run_detection_tuned(spark: SparkSession, folder: str) -> DataFrame:
    """Run the detection job with contamination tuned on the injected anomalies."""
    detection = detect.detect(create_scratch_branch(spark, folder), tune=True)
    return detection.verdicts.selectExpr(
        *_RECORD,
        "zscore_flagged",
        "if_score",
        f"CAST({detection.contamination} AS decimal(5,3)) AS contamination",
        "if_flagged",
        "flag_type",
    )


def awards_to_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Load award actions into an empty store, run detection, and return predictions per award."""
    store = create_scratch_store(spark)
    load.load_delivery(store, read_table(spark, folder, AWARD_ACTIONS), "delivery")
    return end_to_end.get_award_verdicts(store, end_to_end.flag_and_publish(store))


def classify_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Classify records flagged by stored Isolation Forest predictions or recomputed z-scores."""
    return flags.reclassify_records(*read_star_and_flags(spark, folder)).selectExpr(
        "record_id", "if_flagged", f"{ZSCORE} AS zscore", "zscore_flagged", "flag_type"
    )


def explain_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Regenerate explanations, with up to three risk factors, for scored current-version flags."""
    star, flags_df = read_star_and_flags(spark, folder)
    current_flags_df = flags.filter_by_version(
        flags_df, rules.CURRENT_VERSION
    ).selectExpr("flag_id", "record_id", "isolation_forest_score AS if_score")
    input_cols = (
        AMOUNT,
        "if_score",
        "synthetic_anomaly_type",
        *flags.EXPLANATION_INPUTS,
    )
    details_df = get_flag_details(
        star, current_flags_df, "flag_id", "record_id", *input_cols
    )
    return flags.with_explanations(
        details_df.filter(f"{AMOUNT} > 0 AND if_score IS NOT NULL")
    ).drop(*input_cols)


def replace_version_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite current-version flags with the `classify_flags` result and return the flag table."""
    store = create_scratch_branch(spark, folder)
    detect.reclassify(store)
    is_new = f"model_version <=> '{rules.CURRENT_VERSION}'"
    return store.read(FLAGS).selectExpr(
        f"{is_new} AS is_new",
        f"IF({is_new}, record_id, flag_id) AS source_id",
        "flag_id",
        "record_id",
        "model_version",
        "isolation_forest_score",
        "isolation_forest_flagged",
        "zscore_deviation",
        "zscore_flagged",
        "flag_type",
        "contamination_threshold",
        "is_synthetic_anomaly",
        "analyst_feedback",
    )


def evaluate_detectors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 against injected labels per stored version and detector."""
    star, flags_df = read_star_and_flags(spark, folder)
    return evaluation.evaluate_versions(star.usable(), flags_df)


def detector_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 for a new run that includes z-scores for injected records."""
    _, scored_df = fit_and_score(
        build_model_input(read_star(spark, folder), score_labelled=True)
    )
    predictions_df = flag_below_cutoff(scored_df, compute_score_cutoff(scored_df))
    return evaluation.evaluate_run(
        predictions_df.withColumn("zscore_flagged", is_outlier(ZSCORE))
    )


def detection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the real and injected records flagged by each detector in the current version."""
    star, flags_df = read_star_and_flags(spark, folder)
    return evaluation.summarize_detection(star.usable(), flags_df)


def compare_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """List flagged records added, kept or dropped between the previous and current versions."""
    return flags.compare_versions(read_table(spark, folder, FLAGS))


def _build_features(star: StarSchema) -> DataFrame:
    input_df = scratch.checkpoint(build_model_input(star))
    return with_features(input_df, compute_median_day(input_df.filter("NOT labelled")))


def _predict_with_forest(star: StarSchema, exact: bool) -> DataFrame:
    _, scored_df = fit_and_score(build_model_input(star))
    predictions_df = flag_below_cutoff(
        scored_df, compute_score_cutoff(scored_df, exact=exact)
    )
    return predictions_df.selectExpr(*_RECORD, "if_score", "cutoff", "if_flagged")
