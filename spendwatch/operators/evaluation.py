"""Evaluate the detectors against the injected anomalies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, expr, inline

from spendwatch import rules
from spendwatch.functions.arithmetic import percent, ratio_or_zero
from spendwatch.operators.flags import filter_by_version
from spendwatch.operators.frames import with_totals
from spendwatch.sources import scratch

DETECTORS = {
    "forest": "if_flagged",
    "zscore": "zscore_flagged",
    "either": "if_flagged OR zscore_flagged",
}


def f1_score(
    true_positives: Column, flag_count: Column, labelled_count: Column
) -> Column:
    """Return the harmonic mean of precision and recall, or 0 if there are no flags or labels."""
    return ratio_or_zero(2 * true_positives, flag_count + labelled_count)


def evaluate_run(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per detector from one row of predictions per record."""
    return _with_metrics(
        with_totals(_count_detections(predictions), _totals(predictions))
    )


def evaluate_versions(population: DataFrame, flags: DataFrame) -> DataFrame:
    """Compute `evaluate_run` metrics per stored version, ignoring flags outside `population`."""
    population = scratch.checkpoint(population.select("record_id", "labelled"))
    predictions = _get_stored_predictions(
        population, flags.filter("model_version IS NOT NULL")
    )
    counts = with_totals(
        _count_detections(predictions, ["model_version"]), _totals(population)
    )
    return _with_metrics(counts, ["model_version"])


def summarize_detection(
    population: DataFrame, flags: DataFrame, version: str = rules.CURRENT_VERSION
) -> DataFrame:
    """Count the real and injected records each individual detector flagged in a stored version."""
    population = scratch.checkpoint(population.select("record_id", "labelled"))
    counts = _count_detections(
        _get_stored_predictions(population, filter_by_version(flags, version))
    )
    real_records = expr("total_records - total_labelled")
    real_flagged = expr("flags - true_positives")
    return (
        with_totals(counts, _totals(population))
        .filter("detector <> 'either'")
        .select(
            "detector",
            real_records.alias("real_records"),
            real_flagged.alias("real_flagged"),
            percent(real_flagged, real_records).alias("real_flagged_pct"),
            col("total_labelled").alias("labelled_records"),
            col("true_positives").alias("labelled_found"),
        )
    )


def _get_stored_predictions(population: DataFrame, flags: DataFrame) -> DataFrame:
    """Return one row per version and flagged record. `labelled` is null outside the population."""
    predictions = flags.groupBy("model_version", "record_id").agg(
        bool_or("isolation_forest_flagged").alias("if_flagged"),
        bool_or("zscore_flagged").alias("zscore_flagged"),
    )
    return predictions.join(population, "record_id", "left")


def _totals(population: DataFrame) -> DataFrame:
    return population.selectExpr(
        "count(*) AS total_records", "count_if(labelled) AS total_labelled"
    )


def _count_detections(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    counts_sql = ", ".join(
        f"struct('{name}' AS detector,"
        f" count_if(({condition}) AND labelled IS NOT NULL) AS flags,"
        f" count_if(({condition}) AND labelled) AS true_positives)"
        for name, condition in DETECTORS.items()
    )
    counts = predictions.groupBy(*group_cols).agg(
        expr(f"array({counts_sql}) AS counts")
    )
    return counts.select(*group_cols, inline("counts"))


def _with_metrics(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    tp = col("true_positives")
    flagged = col("flags")
    labelled = col("total_labelled")
    return counts.select(
        *group_cols,
        "detector",
        "total_records",
        labelled,
        flagged,
        tp,
        ratio_or_zero(tp, flagged).alias("precision"),
        ratio_or_zero(tp, labelled).alias("recall"),
        f1_score(tp, flagged, labelled).alias("f1"),
    )
