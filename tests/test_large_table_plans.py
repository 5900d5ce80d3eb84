"""Check scan and join counts for expensive jobs when tables are too large to broadcast."""

from __future__ import annotations

import os
import re

import pytest

from spendwatch.jobs import load
from spendwatch.operators import cleaning
from spendwatch.plans import detection, enrichment
from spendwatch.schema import (
    AMOUNT,
    AWARD_ACTIONS,
    CATEGORY,
    CONTRACTS,
    RECORDS,
    ZSCORE,
)
from spendwatch.sources import scratch
from spendwatch.sources.store import Store
from spendwatch.streaming.awards import load_stream
from spendwatch.streaming.landing import read_landing_stream
from tests.support import (
    ExecutionStats,
    make_award_action,
    rows_of,
    settings,
    work_done,
    write_table,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}
# Only the tables of an empty store fall within this broadcast threshold.
BROADCAST_EMPTY_ONLY_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.autoBroadcastJoinThreshold": "1",
}


def find_file_scans(stats: ExecutionStats, path: str) -> list[str]:
    """Return the executed FileScan nodes whose location contains `path`."""
    plan_lines = "\n".join(stats.plans).splitlines()
    return [line for line in plan_lines if line.startswith("FileScan") and path in line]


def get_staged_actions_dir(stats: ExecutionStats) -> str:
    """Return the staging directory that holds a load's cleaned actions."""
    scan = next(
        scan for scan in find_file_scans(stats, "/stage-") if "opens_contract" in scan
    )
    return re.search(r"/stage-\w+", scan)[0]


@pytest.mark.parametrize(
    "query",
    [enrichment.zscore_outliers, enrichment.category_zscores, detection.run_detection],
)
def test_records_are_joined_to_contracts_once(spark, given, query):
    with settings(spark, NO_BROADCAST_CONF), work_done(spark) as stats:
        query(spark, given).toArrow()
    plans = "\n".join(stats.plans)
    assert len(re.findall(r"Join(?:\(skew=true\))? \[contract_id", plans)) == 1
    assert 0 < plans.count("procurement_records.parquet") <= 3


def test_merge_scans_delivery_at_most_three_times(spark, given, tmp_path):
    store = Store.open(spark, given).branch(tmp_path)
    with settings(spark, NO_BROADCAST_CONF), work_done(spark) as stats:
        load.merge_delivery(store, store.read(AWARD_ACTIONS), "october")
    assert 0 < "\n".join(stats.plans).count("award_actions.parquet") <= 3


@pytest.fixture(scope="module")
def few_repeats(spark):
    """Stage 5,000 actions, of which the last 100 duplicate the award keys of the first 100."""
    actions_df = spark.range(5000).selectExpr(
        "id AS row_seq",
        "'a.csv' AS source_file",
        f"concat('K', id % 4900) AS {cleaning.AWARD_KEY}",
        "concat('Vendor ', id % 7) AS recipient_name",
        f"'10' AS {AMOUNT}",
    )
    return scratch.stage(AWARD_ACTIONS.conform(actions_df))


def spy_on_input_row_counts(monkeypatch, func_name: str) -> list[int]:
    """Patch a shuffle step in `cleaning` and return a list that records input rows per call."""
    original_func = getattr(cleaning, func_name)
    row_counts = []

    def spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_func(df, *args, **kwargs)

    monkeypatch.setattr(cleaning, func_name, spy)
    return row_counts


def test_initial_load_ranks_only_duplicate_awards(
    spark, few_repeats, monkeypatch, tmp_path
):
    store = Store(spark, tmp_path)
    ranked_counts = spy_on_input_row_counts(monkeypatch, "first_per_group")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        load.merge_delivery(store, few_repeats, "october")
    assert rows_of(store.read(RECORDS), "row_seq") == [(n,) for n in range(4900)]
    assert 200 <= sum(ranked_counts) < 400


def test_load_does_not_stage_records(spark, few_repeats, tmp_path):
    with settings(spark, BROADCAST_EMPTY_ONLY_CONF), work_done(spark) as stats:
        load.load_delivery(Store(spark, tmp_path), few_repeats, "october")
    assert not [
        scan for scan in find_file_scans(stats, "/stage-") if "record_id" in scan
    ]
    # One scan each for vendor names, baselines, contracts and records.
    assert len(find_file_scans(stats, get_staged_actions_dir(stats))) == 4
    report_plan = next(plan for plan in stats.plans if "value_outliers" in plan)
    assert sum(f"/{RECORDS.name}/" in line for line in report_plan.splitlines()) == 1


def test_stream_scores_records_without_staging_or_rejoining(spark, tmp_path):
    for i, name in enumerate(("a.csv", "b.csv")):
        actions = [
            make_award_action(10 * i + n, f"K{i + n}", source_file=name)
            for n in range(3)
        ]
        os.utime(
            write_table(tmp_path / "in", AWARD_ACTIONS, actions, name), (i + 1, i + 1)
        )
    store = Store(spark, tmp_path / "store")
    with settings(spark, BROADCAST_EMPTY_ONLY_CONF), work_done(spark) as stats:
        load_stream(
            read_landing_stream(
                spark, tmp_path / "in", AWARD_ACTIONS, files_per_batch=1
            ),
            store,
        )
    assert rows_of(store.read(RECORDS), CATEGORY, ZSCORE) == [("541330", 0)] * 6
    assert not [
        scan for scan in find_file_scans(stats, "/stage-") if "record_id" in scan
    ]
    # Only the second micro-batch's award lookup needs to scan the contracts table.
    assert len(find_file_scans(stats, f"/{CONTRACTS.name}/")) == 1


def test_quarantine_joins_only_duplicate_awards(
    spark, few_repeats, monkeypatch, tmp_path
):
    joined_counts = spy_on_input_row_counts(monkeypatch, "lookup")
    with settings(spark, NO_BROADCAST_CONF):
        rejected_df = load.quarantine(few_repeats, Store(spark, tmp_path))
    assert rejected_df.columns == [*few_repeats.columns, "reason", "kept_row_seq"]
    assert rows_of(rejected_df, "row_seq", "kept_row_seq") == [
        (4900 + n, n) for n in range(100)
    ]
    assert 200 <= sum(joined_counts) < 400
