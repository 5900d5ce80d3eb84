"""End-to-end CLI tests, from raw file ingestion to flag review."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from spendwatch import cli
from spendwatch.operators import quality
from spendwatch.schema import ACCESS_EVENTS, AUDIT_LOG, FEEDBACK_EVENTS, FLAGS
from spendwatch.sources.store import Store
from tests.support import make_award_action, write_csv, write_table

# Independent commands, each mapped to the directory it must create under {out}.
STANDALONE_COMMANDS = {
    "publish {out}": "audit_log",
    "check-files {files}": "",
    "load {out} {files} --batch first": "procurement_records",
    "load-sample {out} {files}/a.csv --rows 2": "procurement_records",
    "load-files {out} {files}": "file_ledger",
    "merge {store} october {files} --into {out}": "contract_dim",
    "quarantine {out} {files}": "rejected_actions",
    "inject {out} trial": "vendor_dim",
    "remove-injected {out}": "_manifests",
    "reapply {out}": "anomaly_flags",
    "retune {store}": "",
    "search {store} marine": "",
    "query top_vendors {store} --save {out}/rows": "rows",
    "dashboard {store} {out}": "review_queue",
    "profile {store} {out}": "key_findings",
    "export {store} {out}": "flags",
    "cards {store} {out} --agency Navy": "cards",
    "land {out}/landing {files}": "landing",
    "stream-load {store}/award_actions.parquet {out} --files-per-batch 1": "procurement_records",
    "stream-categories {store}/award_actions.parquet {out}": "category_moments",
    "stream-alerts {store}/award_actions.parquet {store} {out}": "price_alerts.parquet",
    "stream-scores {store}/award_actions.parquet {store} {out}": "action_scores",
    "stream-actionability {store}/feedback_events.parquet {store} {out}": "live_actionability",
    "stream-denials {store}/access_events.parquet {out} --files-per-batch 1": "hourly_denials",
}


def run(*arguments) -> int:
    return cli.main([str(argument) for argument in arguments])


@pytest.fixture(scope="module")
def work(spark, tmp_path_factory):
    """Return a directory with a synthetic CSV large enough for acceptance checks and its store."""
    work_dir = tmp_path_factory.mktemp("work")
    rng = random.Random(0)
    actions = (
        make_award_action(
            n,
            f"K{n}",
            f"{rng.lognormvariate(10, 1.5):.2f}",
            recipient_name=f"Vendor {int(2000 * rng.random() ** 2)} LLC",
            naics_code=f"5413{rng.randrange(20):02d}",
            action_date=f"2023-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}",
            awarding_agency_name=rng.choice(["Navy", "Army"]),
        )
        for n in range(48_000)
    )
    assert (
        run("run", work_dir / "store", write_csv(work_dir / "awards.csv", actions)) == 0
    )
    return work_dir


def test_new_store_passes_all_acceptance_checks(work, capsys):
    assert run("validate", work / "store", work / "report") == 0
    assert capsys.readouterr().out.count("true") == len(quality.ACCEPTANCE_CRITERIA)


def test_exit_code_reports_failed_checks_and_bad_input(spark, awkward, tmp_path):
    assert run("validate", awkward, tmp_path) == cli.EXIT_CHECKS_FAILED
    assert run("detect", tmp_path / "mistyped") == cli.EXIT_BAD_INPUT


def test_all_detectors_find_injected_outliers_with_score_labelled(work, capsys):
    assert run("detect", work / "store", "--version", "fair", "--score-labelled") == 0
    capsys.readouterr()
    recall_sql = "SELECT min(recall) > 0.3 AS found FROM detection_metrics WHERE model_version = 'fair'"
    assert run("sql", work / "store", recall_sql) == 0
    assert "true" in capsys.readouterr().out


def test_feedback_updates_actionability_rate(spark, work, capsys):
    flags = Store.open(spark, work / "store").read(FLAGS).take(4)
    feedback_events = [
        {"event_id": n, "flag_id": flags[n].flag_id, "feedback": feedback}
        for n, feedback in enumerate(["not_actionable", *["actionable"] * 3])
    ]
    event_paths = (
        write_table(work, FEEDBACK_EVENTS, feedback_events),
        write_table(work, ACCESS_EVENTS, []),
    )
    assert run("feedback", work / "store", event_paths[0]) == 0
    assert run("audit", work / "store", *event_paths) == 0
    rate_sql = "SELECT actionability_rate_pct FROM v_actionability_rate"
    assert run("sql", work / "store", rate_sql) == 0
    assert "75.0" in capsys.readouterr().out
    assert Store.open(spark, work / "store").read(AUDIT_LOG).count() == 4


def test_queue_applies_filters_and_prints_disclaimer(work, capsys):
    assert (
        run("queue", work / "store", "--agency", "Navy", "--flag-type", "price_outlier")
        == 0
    )
    output = capsys.readouterr().out
    assert (output.count("Navy"), output.count("Army")) == (100, 0)
    assert "not evidence of fraud" in output


@pytest.fixture(scope="module")
def standalone_runs(spark, awkward, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("files")
    write_csv(
        input_dir / "a.csv", [make_award_action(n, f"K{n % 3}") for n in range(5)]
    )
    runs = {}
    with ThreadPoolExecutor(6) as pool:
        for line in STANDALONE_COMMANDS:
            output_dir = tmp_path_factory.mktemp("out")
            args = (
                arg.format(store=awkward, files=input_dir, out=output_dir)
                for arg in line.split()
            )
            runs[line] = output_dir, pool.submit(run, *args)
    return runs


@pytest.mark.parametrize("line", STANDALONE_COMMANDS, ids=lambda line: line.split()[0])
def test_standalone_command_succeeds(standalone_runs, line):
    output_dir, future = standalone_runs[line]
    assert future.result() == 0
    assert (output_dir / STANDALONE_COMMANDS[line]).is_dir()
