"""Run isolation forest and z-score detection on a store and save the flags by model version."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from spendwatch import rules
from spendwatch.jobs import versions
from spendwatch.jobs.ids import FLAG_ID_SEQUENCE, reserve_id_offset
from spendwatch.operators import evaluation, feedback, flags, summaries, tuning
from spendwatch.operators.features import FEATURES, Scaler, build_model_input
from spendwatch.operators.model import (
    Model,
    validate_contamination,
    fit_and_score,
    flag_below_cutoff,
    compute_score_cutoff,
)
from spendwatch.operators.star import StarSchema
from spendwatch.operators.vendor_names import with_name_similarity
from spendwatch.schema import FLAGS, ZSCORE, Table
from spendwatch.sources import scratch
from spendwatch.sources.store import Transaction, Snapshot, Store

log = logging.getLogger(__name__)

# Each table holds one set of rows per `model_version`.
FOREST_NODES = Table("forest_nodes")
METRICS = Table("detection_metrics")
TUNING = Table("detection_tuning")
TYPE_COUNTS = Table("detection_flag_types")
ACTIONABILITY = Table("detection_actionability")


@dataclass(frozen=True)
class DetectionResult:
    """Result of a `detect` run.

    Attributes:
        contamination: The contamination used, either supplied or tuned.
        verdicts: All eligible records with both detectors' scores and predictions, and `flag_type`.
        reports: The run's persisted report tables, keyed by name.
    """

    contamination: float
    verdicts: DataFrame
    reports: dict[str, DataFrame]


def detect(
    store: Store,
    version: str = rules.CURRENT_VERSION,
    contamination: float = rules.DEFAULT_CONTAMINATION,
    *,
    tune: bool = False,
    zscore_threshold: float = rules.ZSCORE_THRESHOLD,
    compare_names: bool = False,
    score_labelled: bool = False,
    seed: int = rules.SEED,
) -> DetectionResult:
    """Score records, evaluate and explain the predictions, and overwrite the flags for `version`.

    Flags, model and reports are committed atomically, so an interrupted run changes nothing.

    Args:
        contamination: Fraction of real records that the isolation forest flags.
        tune: Override `contamination` with the value that best detects the injected anomalies.
        compare_names: Add vendor name similarity as a sixth isolation forest feature.
        score_labelled: Compute z-scores for injected records using real-record statistics. By
            default they have none, so the z-score detector misses them and both recall metrics
            are understated.
    """
    validate_contamination(contamination)
    star = StarSchema.read(store)
    passthrough_cols = (
        "vendor_id",
        "contract_id",
        "synthetic_anomaly_type",
        *flags.EXPLANATION_INPUTS,
    )
    input_df = build_model_input(star, *passthrough_cols, score_labelled=score_labelled)
    feature_cols = FEATURES
    if compare_names:
        input_df = with_name_similarity(input_df, star.vendors)
        feature_cols = (*FEATURES, "name_similarity")
    model, scored_df = fit_and_score(input_df, feature_cols, seed)

    reports = {}
    if tune:
        contamination, reports[TUNING] = tuning.tune_contamination(scored_df)
    cutoff = compute_score_cutoff(scored_df, contamination)
    log.info(
        "Version %s: contamination %s, cut-off %.6f", version, contamination, cutoff
    )
    predictions_df = flags.classify_records(
        flag_below_cutoff(scored_df, cutoff), zscore_threshold
    )
    reports[METRICS] = evaluation.evaluate_run(predictions_df)

    with store.change() as txn:
        save_model(txn, model, version)
        flagged_df = flags.with_explanations(
            flags.filter_flagged(predictions_df), zscore_threshold
        )
        replace_flags(txn, flagged_df, version, contamination)
        version_flags_df = flags.filter_by_version(txn.read(FLAGS), version)
        type_summary_df = summaries.flags_by_type(version_flags_df, version)
        reports[TYPE_COUNTS] = type_summary_df.select(
            "flag_type", "flags", "avg_if_score", "avg_zscore"
        )
        reports[ACTIONABILITY] = feedback.actionability(version_flags_df)
        for table, report_df in reports.items():
            _write_for_version(txn, table, report_df, version)
    stored_reports = {
        t.name: flags.filter_by_version(store.read(t), version) for t in reports
    }
    return DetectionResult(contamination, predictions_df, stored_reports)


@scratch.temporary_stages()
def retune(
    store: Snapshot, events: DataFrame | None = None, stored_version: str | None = None
) -> DataFrame:
    """Search for settings that reach the actionability target; see `tuning.tune_on_verdicts`.

    Uses the analyst verdicts stored with the flags, plus any unapplied feedback in `events`.

    Args:
        stored_version: Tune on the stored scores that analysts reviewed for this version's flags,
            instead of fitting a new isolation forest on the current records.
    """
    flags_df = store.read(FLAGS)
    if events is not None:
        flags_df = feedback.apply_verdicts(
            flags_df, feedback.get_latest_verdicts(events)
        )
    if stored_version is None:
        _, scored_df = fit_and_score(
            build_model_input(StarSchema.read(store)).filter("NOT labelled")
        )
    else:
        flags_df = flags.filter_by_version(flags_df, stored_version)
        scored_df = scratch.stage(
            tuning.with_stored_scores(StarSchema.read(store).real_spending(), flags_df)
        )
    return tuning.tune_on_verdicts(scored_df, flags_df)


@scratch.temporary_stages()
def train(
    star: StarSchema, models: Store, version: str = rules.CURRENT_VERSION
) -> None:
    """Fit a model on the real records and save it to `models` without scoring."""
    model = Model.fit(scratch.stage(build_model_input(star).filter("NOT labelled")))
    with models.change() as txn:
        save_model(txn, model, version)


def save_model(
    txn: Transaction, model: Model, version: str = rules.CURRENT_VERSION
) -> None:
    """Save the forest nodes, scaler parameters and day imputation value under `version`."""
    _write_for_version(txn, FOREST_NODES, model.nodes, version)
    model_params = {"fill_day": model.fill_day, "scaler": asdict(model.scaler)}
    txn.notes.setdefault("models", {})[version] = model_params


def load_model(store: Snapshot, version: str = rules.CURRENT_VERSION) -> Model:
    """Load a saved model. It produces the same scores as the original."""
    model_params = store.notes.get("models", {}).get(version)
    if model_params is None:
        raise FileNotFoundError(f"{store.folder} has no model {version}")
    nodes_df = flags.filter_by_version(store.read(FOREST_NODES), version).drop(
        "model_version"
    )
    return Model(model_params["fill_day"], Scaler(**model_params["scaler"]), nodes_df)


def replace_flags(
    txn: Transaction,
    flagged_df: DataFrame,
    version: str = rules.CURRENT_VERSION,
    contamination: float = rules.DEFAULT_CONTAMINATION,
) -> None:
    """Overwrite the flags for `version` with classified, explained records, all pending review.

    Records previously flagged by this version keep their `flag_id`, so existing feedback events
    still apply. Verdicts on the replaced flags are saved for `review.reapply_verdicts`. Flags for
    other versions are unchanged.
    """
    existing_df = txn.read(FLAGS)
    id_offset = reserve_id_offset(txn, FLAG_ID_SEQUENCE, flagged_df, "record_id")
    partition = versions.version_partition_name(version)
    if unversioned_partitions := versions.list_unversioned_partitions(txn):
        other_versions_df = existing_df.filter(
            ~col("model_version").eqNullSafe(version)
        )
        txn.regroup(
            FLAGS,
            unversioned_partitions,
            other_versions_df,
            versions.version_partition_column(),
        )

    previous_flags_df = flags.filter_by_version(existing_df, version)
    saved_verdicts_df = flags.filter_by_version(
        txn.read(versions.SAVED_VERDICTS), version
    )
    txn.append(
        versions.SAVED_VERDICTS,
        feedback.merge_record_verdicts(previous_flags_df, saved_verdicts_df),
        partition,
    )
    previous_ids_df = previous_flags_df.groupBy("record_id").agg(
        F.max("flag_id").alias("earlier_id")
    )
    new_flags_df = flagged_df.join(previous_ids_df, "record_id", "left").withColumns(
        {
            "flag_id": expr(f"nvl(earlier_id, record_id + {id_offset})"),
            "isolation_forest_score": col("if_score"),
            "isolation_forest_flagged": col("if_flagged"),
            "zscore_deviation": col(ZSCORE).try_cast(FLAGS.columns["zscore_deviation"]),
            "risk_factor_explanation": col("explanation"),
            "contamination_threshold": lit(contamination),
            "model_version": lit(version),
        }
    )
    txn.append(FLAGS, FLAGS.conform(new_flags_df), partition)


def reclassify(store: Store) -> None:
    """Rebuild current flags from stored forest predictions and new z-scores, without retraining."""
    flagged_df = scratch.checkpoint(
        flags.reclassify_records(StarSchema.read(store), store.read(FLAGS))
    )
    with store.change() as txn:
        replace_flags(txn, flags.with_explanations(flagged_df))


def _write_for_version(
    txn: Transaction, table: Table, df: DataFrame, version: str
) -> None:
    versioned_df = df.select(lit(version).alias("model_version"), "*")
    txn.append(table, versioned_df, part=f"version {version}")
