"""Test Isolation Forest queries and jobs against a reference forest and pandas."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import numpy as np
import pytest

from spendwatch.jobs import detect, review
from spendwatch.operators import flags, tuning
from spendwatch.operators.features import FEATURES, build_model_input
from spendwatch.operators.star import StarSchema
from spendwatch.plans import (
    detection,
    detection_sql,
    enrichment_sql,
    review_sql,
    streams,
    streams_sql,
    vendors_sql,
)
from spendwatch.schema import FEEDBACK_EVENTS, FLAGS, ZSCORE
from spendwatch.sources.store import Store
from tests.plain_forest import assert_close_to_reference_forest
from tests.support import (
    assert_same_rows,
    create_table_df,
    get_test_data_dir,
    rows_of,
    run_sql,
    settings,
    create_df_from_tuples,
)

COLUMNS = list(FEATURES)
FOREST_QUERIES = (
    detection.awards_to_flags,
    detection.run_detection_tuned,
    detection.run_detection,
    detection.detect_with_name_similarity,
    detection.tune_on_false_positives,
    detection.tune_contamination,
    detection.detector_metrics,
    detection.forest_scores,
    detection.approx_contamination_flags,
    detection.forest_fit,
    streams.stream_forest_scoring,
)


def to_indexed_pandas(table, key="record_id"):
    return table.to_pandas().set_index(key).sort_index()


def assert_flags_below_quantile(predictions, contamination=0.05):
    cutoff = np.quantile(predictions.if_score[~predictions.labelled], contamination)
    assert predictions.if_flagged.equals(predictions.if_score < cutoff)


@pytest.fixture(scope="module", params=["given", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def features(folder):
    return to_indexed_pandas(run_sql(folder, detection_sql.ENGINEER_FEATURES))


@pytest.fixture(scope="module")
def result(spark, folder):
    """Run `FOREST_QUERIES` concurrently and return a function that looks up a query's result."""
    with ThreadPoolExecutor(6) as pool:
        futures = {query: pool.submit(query, spark, folder) for query in FOREST_QUERIES}
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def scores(result):
    return to_indexed_pandas(result(detection.forest_scores).toArrow())


def test_scores_match_reference_forest(features, scores):
    assert scores.labelled.equals(features.labelled)
    unlabelled = features[~features.labelled]
    assert_close_to_reference_forest(
        scores.if_score, unlabelled[COLUMNS], features[COLUMNS]
    )
    assert_flags_below_quantile(scores)


def test_scores_do_not_depend_on_partitioning(spark, folder, scores, as_if_large):
    with settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        assert to_indexed_pandas(
            detection.forest_scores(spark, folder).toArrow()
        ).equals(scores)


def test_reloaded_model_produces_same_scores(spark, result, folder, scores, tmp_path):
    star = StarSchema.read(Store.open(spark, folder))
    detect.train(star, Store(spark, tmp_path))
    reloaded_model = detect.load_model(Store.open(spark, tmp_path))
    rescored = to_indexed_pandas(
        reloaded_model.score(build_model_input(star)).toArrow()
    )
    assert rescored.if_score.equals(scores.if_score)
    assert rows_of(result(detection.forest_fit)) == rows_of(reloaded_model.nodes)


def test_approximate_cutoff_is_within_rank_error(result, scores):
    estimated = to_indexed_pandas(
        result(detection.approx_contamination_flags).toArrow()
    )
    (cutoff,) = estimated.cutoff.unique()
    unlabelled_scores = scores.if_score[~scores.labelled]
    assert (unlabelled_scores < cutoff).sum() <= 0.051 * len(unlabelled_scores) + 1
    assert (unlabelled_scores <= cutoff).sum() >= 0.049 * len(unlabelled_scores) - 1
    assert estimated.if_flagged.equals(scores.if_score < cutoff)


def test_name_similarity_is_used_as_additional_feature(result, folder, features):
    predictions = result(detection.detect_with_name_similarity).toArrow()
    similarity = run_sql(folder, vendors_sql.RECORD_NAME_SIMILARITY)
    assert_same_rows(predictions.select(similarity.column_names), similarity)
    predictions = to_indexed_pandas(predictions)
    extended_features = features[COLUMNS].join(predictions.name_similarity)
    assert_close_to_reference_forest(
        predictions.if_score,
        extended_features[~predictions.labelled],
        extended_features,
    )
    assert_flags_below_quantile(predictions)


def test_streaming_actions_are_scored_with_batch_model(
    result, folder, features, scores
):
    scored = result(streams.stream_forest_scoring).toArrow()
    expected_features = run_sql(folder, streams_sql.ARRIVAL_FEATURES)
    assert_same_rows(scored.select(expected_features.column_names), expected_features)
    scored = to_indexed_pandas(scored, "row_seq")
    unlabelled = features[~features.labelled]
    assert_close_to_reference_forest(
        scored.if_score, unlabelled[COLUMNS], scored[COLUMNS]
    )
    assert set(scored.cutoff) == set(scores.cutoff)
    assert scored.if_flagged.equals(scored.if_score < scored.cutoff)


def test_tuning_selects_best_eligible_candidate(result, scores):
    candidates = []
    for percent in range(1, 16):
        flagged = scores.if_score < np.quantile(
            scores.if_score[~scores.labelled], percent / 100
        )
        true_positives = (flagged & scores.labelled).sum()
        f1 = 2 * true_positives / (flagged.sum() + scores.labelled.sum())
        candidates.append(
            (Decimal(percent) / 100, flagged.sum(), true_positives, f1, flagged.mean())
        )
    best = max((row for row in candidates if row[4] < 0.10), key=lambda row: row[3])[0]

    report_df = result(detection.tune_contamination)
    columns = ("contamination", "flags", "true_positives", "f1", "flag_rate", "is_best")
    assert rows_of(report_df, *columns) == [
        (*row, row[0] == best) for row in candidates
    ]
    tuned = to_indexed_pandas(result(detection.run_detection_tuned).toArrow())
    assert set(tuned.contamination) == {best}
    assert_flags_below_quantile(tuned, float(best))


def test_only_flagged_records_have_flag_type_and_explanation(result, features, scores):
    predictions = to_indexed_pandas(result(detection.run_detection).toArrow())
    assert predictions[["if_score", "if_flagged"]].equals(
        scores[["if_score", "if_flagged"]]
    )
    assert predictions.zscore.equals(features.zscore.mask(features.labelled))
    assert predictions.zscore_flagged.equals(features.zscore.abs() > 3)
    flagged = predictions.if_flagged | predictions.zscore_flagged
    assert predictions.flag_type.notna().equals(flagged)
    assert predictions.explanation.notna().equals(flagged)
    assert (
        predictions.explanation[predictions.zscore_flagged]
        .str.startswith("Contract value")
        .all()
    )


def test_detector_metrics_count_injected_outliers_by_zscore(result, folder, features):
    labelled_records = to_indexed_pandas(
        run_sql(folder, enrichment_sql.ZSCORE_LABELLED_RECORDS)
    )
    true_positives = labelled_records.detected[
        labelled_records.index.isin(features.index)
    ].sum()
    metrics = result(detection.detector_metrics).toPandas().set_index("detector")
    assert (
        metrics.loc["zscore", "flags"]
        == true_positives + (features.zscore.abs() > 3).sum()
    )
    assert metrics.loc["zscore", "recall"] == true_positives / features.labelled.sum()
    false_positives = (
        metrics.loc["forest", "flags"] - metrics.loc["forest", "true_positives"]
    )
    assert false_positives == pytest.approx(0.05 * (~features.labelled).sum(), abs=2)


def test_raw_awards_are_scored_and_flagged_end_to_end(result, folder):
    awards = to_indexed_pandas(
        run_sql(folder, detection_sql.DELIVERY_FEATURES), "award_id"
    )
    predictions = to_indexed_pandas(
        result(detection.awards_to_flags).toArrow(), "award_id"
    )
    exact_columns = ["recipient_name", "amount", "zscore", "yearend"]
    assert predictions[exact_columns].equals(awards[exact_columns])
    assert_close_to_reference_forest(
        predictions.if_score, awards[COLUMNS], awards[COLUMNS]
    )
    assert_flags_below_quantile(predictions.assign(labelled=False))
    flag_types = {
        (True, True): "price_outlier_yearend",
        (True, False): "price_outlier",
        (False, True): "yearend_cluster",
        (False, False): "isolation_forest",
    }
    for row in predictions.itertuples():
        expected_type = flag_types[abs(row.zscore) > 3, row.yearend]
        assert row.flag_type == (
            expected_type if row.if_flagged or row.zscore_flagged else None
        )


def test_each_retuning_step_counts_feedback_on_its_flags(
    result, folder, features, scores
):
    flags_with_feedback = run_sql(folder, review_sql.APPLY_FEEDBACK).to_pandas()
    reviewed = flags_with_feedback[
        flags_with_feedback.analyst_feedback.isin(["actionable", "not_actionable"])
    ]
    sorted_reviews = reviewed.sort_values(
        ["feedback_timestamp", "flag_id"], na_position="first"
    )
    latest_feedback = sorted_reviews.groupby("record_id").analyst_feedback.last()
    unlabelled = (
        features[~features.labelled].join(scores.if_score).join(latest_feedback)
    )

    steps = result(detection.tune_on_false_positives).collect()
    for step in steps:
        cutoff = np.quantile(unlabelled.if_score, float(step.contamination))
        flagged = unlabelled[
            (unlabelled.if_score < cutoff)
            | (unlabelled.zscore.abs() > step.zscore_threshold)
        ]
        feedback = flagged.analyst_feedback
        expected_counts = (
            len(flagged),
            feedback.count(),
            (feedback == "not_actionable").sum(),
        )
        assert (step.flags, step.reviewed, step.false_positives) == expected_counts
    # This feedback is independent of the scores, so no step can be a real improvement.
    assert [step.step for step in steps if step.is_chosen] == [0]


def test_retuning_on_score_dependent_feedback_meets_holdout_target(spark):
    steps = detection.tune_on_review_drive(spark, get_test_data_dir("sf0.1")).collect()
    (chosen_step,) = (step for step in steps if step.is_chosen)
    assert steps[0].held_out_rate_pct < 85 <= chosen_step.held_out_rate_pct


class TestDetectionJob:
    @pytest.fixture
    def store(self, spark, awkward, tmp_path):
        return Store.open(spark, awkward).branch(tmp_path)

    def test_overwrites_only_target_version_with_flagged_records(self, store):
        other_version_rows = rows_of(
            store.read(FLAGS).where("model_version IS DISTINCT FROM 'v1.0'")
        )
        run = detect.detect(store, contamination=0.02)
        stored_df = flags.filter_by_version(store.read(FLAGS), "v1.0")
        expected_df = flags.with_explanations(flags.filter_flagged(run.verdicts))

        assert rows_of(
            stored_df, "record_id", "flag_type", "risk_factor_explanation"
        ) == rows_of(expected_df, "record_id", "flag_type", "explanation")
        metadata_df = stored_df.select(
            "analyst_feedback", "contamination_threshold"
        ).distinct()
        assert rows_of(metadata_df) == [("pending", Decimal("0.02"))]
        assert (
            rows_of(store.read(FLAGS).where("model_version IS DISTINCT FROM 'v1.0'"))
            == other_version_rows
        )

        predictions = run.verdicts.toPandas()
        true_positives = (predictions.if_flagged & predictions.labelled).sum()
        metrics = run.reports["detection_metrics"].toPandas().set_index("detector")
        assert (
            metrics.loc["forest", "precision"]
            == true_positives / predictions.if_flagged.sum()
        )
        assert (
            metrics.loc["forest", "recall"]
            == true_positives / predictions.labelled.sum()
        )
        assert metrics.loc["either", "flags"] == stored_df.count()
        assert (
            run.reports["detection_actionability"].first().pending == stored_df.count()
        )
        type_counts_df = run.reports["detection_flag_types"].select(
            "flag_type", "flags"
        )
        assert rows_of(type_counts_df) == rows_of(
            stored_df.groupBy("flag_type").count()
        )

    def test_rerun_preserves_flag_ids_so_feedback_can_be_reapplied(self, spark, store):
        detect.detect(store, "v2")
        first_run_rows = rows_of(
            flags.filter_by_version(store.read(FLAGS), "v2"), "flag_id", "record_id"
        )
        flag_id, record_id = first_run_rows[0]
        feedback_event = {"event_id": 1, "flag_id": flag_id, "feedback": "actionable"}
        events_df = create_table_df(spark, FEEDBACK_EVENTS, [feedback_event])
        review.apply_feedback(store, events_df)

        detect.detect(store, "v2")
        pending_df = flags.filter_by_version(store.read(FLAGS), "v2").where(
            "analyst_feedback = 'pending'"
        )
        assert rows_of(pending_df, "flag_id", "record_id") == first_run_rows
        review.apply_feedback(store, events_df)
        actionable_df = flags.filter_by_version(store.read(FLAGS), "v2").where(
            "analyst_feedback = 'actionable'"
        )
        assert rows_of(actionable_df, "record_id") == [(record_id,)]

    def test_empty_input_clears_version_and_flag_ids_are_not_reused(self, store):
        flagged_df = flags.with_explanations(
            flags.reclassify_records(StarSchema.read(store), store.read(FLAGS))
        )
        ids_by_run = []
        for df in (flagged_df, flagged_df.limit(0), flagged_df):
            with store.change() as transaction:
                detect.replace_flags(transaction, df, "v2")
            ids_by_run.append(
                rows_of(flags.filter_by_version(store.read(FLAGS), "v2"), "flag_id")
            )
        assert ids_by_run[1] == []
        assert max(ids_by_run[0]) < min(ids_by_run[2])

    def test_compare_names_adds_similarity_feature_to_saved_model(self, store):
        detect.detect(store, compare_names=True)
        assert detect.load_model(store).scaler.features == [
            *FEATURES,
            "name_similarity",
        ]


class TestTuningRules:
    @staticmethod
    def scored(spark, unlabelled_scores, labelled_scores=(), zscore=lambda n: 0.0):
        rows = [
            (n, False, score, zscore(n)) for n, score in enumerate(unlabelled_scores)
        ]
        rows += [(-n, True, score, None) for n, score in enumerate(labelled_scores, 1)]
        column_types = {
            "record_id": "bigint",
            "labelled": "boolean",
            "if_score": "double",
        }
        return create_df_from_tuples(spark, rows, **column_types, **{ZSCORE: "double"})

    @pytest.mark.parametrize(
        ("labelled", "best"),
        [
            pytest.param([], 0.05, id="no labels"),
            pytest.param([-0.1], 0.05, id="nothing found"),
            pytest.param([-0.9] * 9, 0.01, id="ties take the smallest"),
            pytest.param(
                [-0.9] * 10, 0.05, id="a rate of exactly a tenth is not eligible"
            ),
        ],
    )
    def test_selects_expected_contamination(self, spark, labelled, best):
        contamination, report_df = tuning.tune_contamination(
            self.scored(spark, [-0.5] * 90, labelled)
        )
        assert contamination == best
        assert rows_of(report_df.where("is_best"), "contamination") == [
            (Decimal(str(best)),)
        ]

    def retune(self, spark, is_actionable, **options):
        """Retune on data where records 0-499 score lowest and 1000-1199 have a z-score of 3.2 or 7."""
        scores = [-1 + n / 20_000 for n in range(10_001)]
        outlier_zscores = {n: 3.2 if n < 1100 else 7.0 for n in range(1000, 1200)}
        scored_df = self.scored(
            spark, scores, zscore=lambda n: outlier_zscores.get(n, 0.0)
        )
        feedback_labels = {True: "actionable", False: "not_actionable", None: "pending"}
        flag_rows = [
            {
                "flag_id": n,
                "record_id": n,
                "analyst_feedback": feedback_labels[is_actionable(n)],
            }
            for n in (*range(500), *outlier_zscores)
        ]
        steps_df = tuning.tune_on_verdicts(
            scored_df, create_table_df(spark, FLAGS, flag_rows), **options
        )
        columns = ("zscore_threshold", "false_positives", "target_met", "is_chosen")
        return [
            tuple(row)
            for row in steps_df.selectExpr("double(contamination)", *columns).collect()
        ]

    def test_retuning_tightens_detector_causing_false_positives(self, spark):
        assert self.retune(spark, lambda n: n < 300 or n >= 1000) == [
            (0.05, 3.0, 200, False, False),
            (0.04, 3.0, 100, False, False),
            (0.03, 3.0, 0, True, True),
        ]
        assert self.retune(spark, lambda n: not 490 <= n < 1100) == [
            (0.05, 3.0, 110, False, False),
            (0.05, 3.5, 10, True, True),
        ]

    def test_retuning_on_random_feedback_keeps_default_settings(self, spark):
        steps = self.retune(spark, lambda n: random.Random(n).random() < 0.8)
        assert (
            len(steps) > 1 and [is_chosen for *_, is_chosen in steps].index(True) == 0
        )

    def test_retuning_uses_custom_parameter_grid(self, spark):
        param_grid = {"contaminations": (0.05, 0.025), "thresholds": (3.0,)}
        steps = self.retune(spark, lambda n: n < 300 or n >= 1000, **param_grid)
        assert steps == [(0.05, 3.0, 200, False, False), (0.025, 3.0, 0, True, True)]

    def test_retuning_stops_when_too_few_reviewed_flags_would_remain(self, spark):
        assert self.retune(spark, lambda n: None) == [(0.05, 3.0, 0, False, True)]
        assert self.retune(spark, lambda n: n < 300, min_reviewed=650) == [
            (0.05, 3.0, 400, False, True)
        ]
