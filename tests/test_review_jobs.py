"""Test the output and rerun behavior of the feedback, audit, publishing and report jobs."""

from __future__ import annotations

import csv

import pytest

from spendwatch.jobs import detect, enrich, publish, reports, review, versions
from spendwatch.operators import audit, flags
from spendwatch.operators.quality import check_constraints, find_orphan_keys
from spendwatch.operators.review import review_queue
from spendwatch.operators.star import StarSchema
from spendwatch.plans import profiling_sql, review_sql
from spendwatch.plans import review as review_queries
from spendwatch.schema import (
    ACCESS_EVENTS,
    AUDIT_LOG,
    FEEDBACK_EVENTS,
    FLAGS,
    RECORDS,
    STORED_TABLES,
    VENDORS,
    Table,
)
from spendwatch.sources import scratch
from spendwatch.sources.store import Store
from tests.support import (
    assert_same_rows,
    create_table_df,
    rows_of,
    run_sql,
    write_table,
)


@pytest.fixture
def store(spark, awkward, tmp_path):
    return Store.open(spark, awkward).branch(tmp_path / "store")


@pytest.fixture
def output(spark, tmp_path):
    return Store(spark, tmp_path / "output")


def test_feedback_and_audit_jobs_never_log_an_event_twice(store, awkward):
    feedback_df = store.read(FEEDBACK_EVENTS)
    access_df = store.read(ACCESS_EVENTS)
    initial_log = rows_of(store.read(AUDIT_LOG))
    snapshots = []
    for _ in range(2):
        review.apply_feedback(store, feedback_df)
        review.append_audit(store, feedback_df, access_df)
        snapshots.append(
            [
                rows_of(store.read(t))
                for t in (AUDIT_LOG, FLAGS, review.REFUSED_FEEDBACK)
            ]
        )
    audit_log, _, rejected_rows = snapshots[0]

    assert snapshots[0] == snapshots[1]
    assert audit_log[: len(initial_log)] == initial_log
    assert (
        len({row[0] for row in audit_log})
        == run_sql(awkward, review_sql.APPEND_AUDIT).num_rows
    )
    audit_count = store.read(AUDIT_LOG).filter("event_feed = 'feedback'").count()
    assert audit_count + len(rejected_rows) == feedback_df.distinct().count()


def test_late_arriving_event_does_not_overwrite_newer_verdict(store, awkward):
    feedback_df = store.read(FEEDBACK_EVENTS)
    for batch_filter in ("event_id > 200", "event_id <= 200"):
        review.apply_feedback(store, feedback_df.filter(batch_filter))
    expected = run_sql(awkward, review_sql.APPLY_FEEDBACK).drop_columns("updated")
    assert_same_rows(
        store.read(FLAGS).select(expected.column_names).toArrow(), expected
    )


def test_verdict_rewrites_only_its_model_version_partition(spark, store):
    review.apply_feedback(store, store.read(FEEDBACK_EVENTS))
    before = store.parts(FLAGS)
    flag = (
        store.read(FLAGS)
        .filter("model_version = 'v1.0' AND feedback_event_id IS NULL")
        .first()
    )
    feedback_event = {
        "event_id": 9000,
        "flag_id": flag.flag_id,
        "feedback": "actionable",
    }
    review.apply_feedback(
        store, create_table_df(spark, FEEDBACK_EVENTS, [feedback_event])
    )
    rewritten = dict(store.parts(FLAGS).items() - before.items())
    assert len(before) > 1 and list(rewritten) == [
        versions.version_partition_name("v1.0")
    ]


def test_updated_column_reflects_current_run_only(spark, store):
    review.apply_feedback(store, store.read(FEEDBACK_EVENTS))
    with store.change() as txn:
        txn.replace(FEEDBACK_EVENTS, create_table_df(spark, FEEDBACK_EVENTS, []))
    assert (
        review_queries.apply_feedback(spark, str(store.folder))
        .filter("updated")
        .isEmpty()
    )


def test_verdicts_persist_when_record_is_temporarily_unflagged(spark, store):
    review.apply_feedback(store, store.read(FEEDBACK_EVENTS))
    classified_df = flags.reclassify_records(StarSchema.read(store), store.read(FLAGS))
    flagged_df = flags.with_explanations(scratch.checkpoint(classified_df))
    audit_count = store.read(AUDIT_LOG).count()
    outcomes = []
    for result_df in (flagged_df, flagged_df.limit(0), flagged_df):
        with store.change() as txn:
            detect.replace_flags(txn, result_df)
        store = Store.open(spark, store.folder)
        outcomes.append(rows_of(review.reapply_verdicts(store).drop("old_flag_id")))
    assert {row[1] for row in outcomes[0]} == {"new", "restored", "dormant"}
    assert {row[1] for row in outcomes[1]} == {"dormant"}
    assert (
        outcomes[2]
        == outcomes[0]
        == rows_of(review.reapply_verdicts(store).drop("old_flag_id"))
    )
    assert store.read(AUDIT_LOG).count() == audit_count


def test_remove_injected_preserves_referential_integrity_and_is_idempotent(store):
    initial_orphans = set(
        rows_of(find_orphan_keys(StarSchema.read(store), store.read(FLAGS)))
    )
    outcomes_df, report_df = enrich.remove_injected(store)
    removed_counts = dict(
        rows_of(outcomes_df.filter("outcome <> 'kept'").groupBy("table_name").count())
    )
    assert (
        {
            name: before - after
            for name, before, after in rows_of(report_df)
            if before != after
        }
        == removed_counts
        != {}
    )
    assert (
        set(rows_of(find_orphan_keys(StarSchema.read(store), store.read(FLAGS))))
        <= initial_orphans
    )
    assert enrich.remove_injected(store)[0].filter("outcome <> 'kept'").isEmpty()


def test_failure_before_audit_write_leaves_flags_unchanged(spark, store, monkeypatch):
    review.apply_feedback(store, create_table_df(spark, FEEDBACK_EVENTS, []))
    before = rows_of(store.read(FLAGS))
    monkeypatch.setattr(audit, "unlogged", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        review.apply_feedback(store, store.read(FEEDBACK_EVENTS))
    assert rows_of(Store.open(spark, store.folder).read(FLAGS)) == before


def test_audited_config_change_updates_current_contamination(spark, store):
    latest_ts = store.read(AUDIT_LOG).selectExpr("max(logged_at)").first()[0]
    base_event = {
        "event_kind": "config_change",
        "old_value": "0.05",
        "occurred_at": latest_ts,
    }
    config_events = [
        {
            **base_event,
            "event_id": 1,
            "user_role": "admin",
            "new_value": "0.03",
            "reason": "too many",
        },
        {
            **base_event,
            "event_id": 2,
            "user_role": "admin",
            "new_value": "0.04",
            "reason": " \n",
        },
        {
            **base_event,
            "event_id": 3,
            "user_role": "analyst",
            "new_value": "0.06",
            "reason": "mine",
        },
    ]
    empty_feedback_df = create_table_df(spark, FEEDBACK_EVENTS, [])
    review.append_audit(
        store, empty_feedback_df, create_table_df(spark, ACCESS_EVENTS, config_events)
    )
    assert audit.get_current_contamination(store.read(AUDIT_LOG)) == 0.03


@pytest.mark.parametrize(
    ("filters", "condition"),
    [
        ({"agency": "All Agencies", "flag_type": ""}, "true"),
        (
            {"agency": "Navy", "flag_type": "new"},
            "awarding_agency = 'Navy' AND flag_type = 'new'",
        ),
        ({"max_score": -0.6}, "isolation_forest_score <= -0.6"),
        ({"agency": "x' OR '1' = '1"}, "false"),
    ],
)
def test_queue_filters(store, awkward, as_if_large, filters, condition):
    queue_df = review_queue(
        StarSchema.read(store), store.read(FLAGS), **filters
    ).select("flag_id")
    reference_sql = f"""SELECT flag_id FROM ({review_sql.FLAGGED_CONTRACTS}) WHERE {condition}
                 ORDER BY flag_id DESC LIMIT 100"""
    assert_same_rows(queue_df.toArrow(), run_sql(awkward, reference_sql), ordered=True)


def test_queue_fills_to_limit_when_latest_flags_are_orphans(spark, store, as_if_large):
    star = StarSchema.read(store)
    valid_id = star.details().first().record_id
    missing_id = store.read(RECORDS).selectExpr("max(record_id) + 1").first()[0]
    rows = [
        {"flag_id": n, "record_id": valid_id if n < 150 else missing_id}
        for n in range(400)
    ]
    queue_df = review_queue(star, create_table_df(spark, FLAGS, rows))
    assert [row.flag_id for row in queue_df.collect()] == list(range(149, 49, -1))


def test_publish_is_idempotent(spark, store):
    first_report = rows_of(publish.publish(store))
    assert rows_of(publish.publish(store)) == [(*row[:3], 0) for row in first_report]
    assert [spark.table(name).count() for name, *_ in first_report] == [
        row[2] for row in first_report
    ]


def test_registered_views_match_reference_sql(spark, store, awkward):
    publish.register_views(store)
    metric_cols = (
        "total_flags AS real_flags, pending_count AS pending, actionability_rate_pct"
    )
    for query, reference_sql in {
        "FROM v_flagged_contracts": review_sql.FLAGGED_CONTRACTS,
        "FROM v_agency_summary": review_sql.AGENCY_SUMMARY,
        f"SELECT {metric_cols} FROM v_actionability_rate": review_sql.DASHBOARD_OVERVIEW,
    }.items():
        actual = spark.sql(query).toArrow()
        assert_same_rows(
            actual, run_sql(awkward, reference_sql).select(actual.column_names)
        )


def test_published_views_reflect_writes_from_any_store_instance(spark, store):
    publish.publish(store)
    before = spark.table("v_actionability_rate").first()
    review.apply_feedback(Store.open(spark, store.folder), store.read(FEEDBACK_EVENTS))
    assert spark.table("v_actionability_rate").first() != before
    assert not spark.table(FLAGS.name).filter("feedback_event_id IS NOT NULL").isEmpty()


def test_publish_initializes_empty_store(output):
    publish.publish(output)
    for table in STORED_TABLES:
        assert set(table.columns) <= set(output.columns_on_disk(table))


def test_validation_reports_missing_tables_and_columns(spark, tmp_path, output):
    columns = {
        name: data_type
        for name, data_type in VENDORS.columns.items()
        if name != "state"
    }
    write_table(tmp_path / "partial", Table(VENDORS.name, columns), [{"vendor_id": 1}])
    report_df = publish.validate(Store.open(spark, tmp_path / "partial"), output)
    missing = [
        "anomaly_flags",
        "contract_dim",
        "procurement_records",
        "vendor_dim.state",
    ]
    schema_checks_df = report_df.filter("startswith(check_name, 'has_')")
    assert rows_of(schema_checks_df) == [
        (f"has_{name}", 0.0, False) for name in missing
    ]
    assert report_df.count() == 13 + len(missing)


def test_detects_constraint_violations(spark):
    rows = [
        {"vendor_id": 1},
        {"vendor_id": 1, "recipient_name": "𠮷" * 500},
        {"vendor_id": 1},
    ]
    rows += [{"vendor_id": None, "recipient_name": "X" * 501}]
    vendors_df = create_table_df(spark, VENDORS, rows).selectExpr(
        "*", "-vendor_id AS vendor_frequency"
    )
    violations_df = check_constraints(VENDORS, vendors_df).filter("violations > 0")
    assert rows_of(violations_df, "column_name", "rule", "violations") == [
        ("recipient_name", "max_length", 1),
        ("vendor_frequency", "not_negative", 3),
        ("vendor_id", "not_null", 1),
        ("vendor_id", "unique", 2),
    ]


def test_dashboard_refresh_is_idempotent(store, output, awkward):
    for _ in range(2):
        reports.refresh_dashboard(store, output)
    sql_by_table = {
        "overview": review_sql.DASHBOARD_OVERVIEW,
        "flags_by_type": review_sql.FLAGS_BY_TYPE,
        "agency_summary": review_sql.AGENCY_SUMMARY,
        "review_queue": review_sql.REVIEW_QUEUE,
        "recent_audit": review_sql.RECENT_AUDIT,
        "agencies": review_sql.DISTINCT_AGENCIES,
    }
    for name, sql in sql_by_table.items():
        assert_same_rows(output.read(Table(name)).toArrow(), run_sql(awkward, sql))


def test_profile_job_writes_every_table(store, output, awkward):
    reports.profile_spending(store, output)
    query_name_by_table = {
        "key_findings": "profile_spending",
        "label_counts": "synthetic_type_counts",
        "vendor_frequencies": "vendor_frequency_profile",
        "amount_densities": "real_vs_synthetic_density",
    }
    assert len(output.written_tables()) == 13
    for table in output.written_tables():
        sql = getattr(
            profiling_sql, query_name_by_table.get(table.name, table.name).upper()
        )
        assert_same_rows(output.read(table).toArrow(), run_sql(awkward, sql))


def test_export_round_trips_and_includes_notice(store, tmp_path):
    report_df = reports.export_flags(store, tmp_path / "export")
    exported = []
    for part_file in (tmp_path / "export" / "flags").glob("*.csv"):
        with open(part_file, newline="", encoding="utf-8") as file:
            reader = csv.DictReader(file)
            exported += [
                (int(row["flag_id"]), row["agency"], row["summary"]) for row in reader
            ]
    assert sorted(exported) == rows_of(report_df, "flag_id", "agency", "summary")
    assert "not evidence of fraud" in (tmp_path / "export" / "NOTICE.txt").read_text()
    with pytest.raises(FileExistsError):
        reports.export_flags(store, tmp_path / "export")
