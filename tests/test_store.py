"""Tests for the table store and the scratch directory."""

from __future__ import annotations

import shutil
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from spendwatch.schema import VENDORS, Table
from spendwatch.sources import scratch
from spendwatch.sources.files import HadoopPath
from spendwatch.sources.store import MAX_PARTS, Store
from tests.support import rows_of, write_table

NUMBERS = Table("numbers", {"id": "bigint"})
OTHERS = Table("others", {"id": "bigint"})


def ids(store, table=NUMBERS):
    return [row_id for (row_id,) in rows_of(store.read(table), "id")]


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, tmp_path / "a store [1] 100%")
    with store.change() as txn:
        txn.replace(NUMBERS, spark.range(2))
        txn.notes["owner"] = "first"
    return store


def test_committed_changes_persist_after_reopening(spark, store):
    with store.change() as txn:
        txn.append(NUMBERS, spark.range(5, 6))
        assert (ids(txn), ids(store)) == ([0, 1, 5], [0, 1])
    reopened_store = Store.open(spark, store.folder)
    assert (ids(reopened_store), reopened_store.notes) == (
        [0, 1, 5],
        {"owner": "first"},
    )


def test_named_part_overwrites_only_its_previous_version(spark, store):
    for start in (5, 7):
        with store.change() as txn:
            txn.append(NUMBERS, spark.range(start, start + 1), part="extra")
    assert ids(store) == [0, 1, 7]


def test_table_can_be_read_and_overwritten_in_one_transaction(store):
    with store.change() as txn:
        txn.replace(NUMBERS, store.read(NUMBERS).selectExpr("id + 10 AS id"))
    assert ids(store) == [10, 11]


def test_failed_write_rolls_back_transaction(spark, store):
    with pytest.raises(PySparkException, match="disk on fire"), store.change() as txn:
        txn.notes["owner"] = "second"
        txn.replace(NUMBERS, spark.range(9))
        txn.replace(
            OTHERS, spark.range(1).selectExpr("bigint(raise_error('disk on fire')) id")
        )
    for view in (store, Store.open(spark, store.folder)):
        assert (ids(view), ids(view, OTHERS), view.notes) == (
            [0, 1],
            [],
            {"owner": "first"},
        )


def test_rejects_commit_from_stale_writer(spark, store):
    stale_store = Store.open(spark, store.folder)
    with store.change() as txn:
        txn.replace(NUMBERS, spark.range(1))
    with pytest.raises(FileExistsError), stale_store.change() as txn:
        txn.replace(NUMBERS, spark.range(3))
    assert ids(Store.open(spark, store.folder)) == [0]


def test_append_drops_columns_missing_from_new_part(spark, store):
    with store.change() as txn:
        txn.replace(NUMBERS, spark.range(2).selectExpr("id", "id * 2 AS doubled"))
        assert txn.read(NUMBERS).columns == ["id", "doubled"]
        txn.append(NUMBERS, spark.range(1))
    assert store.read(NUMBERS).columns == ["id"]


def test_branch_does_not_modify_source_store(spark, store, tmp_path):
    source_dir = tmp_path / store.folder.name
    write_table(source_dir, OTHERS, [{"id": 7}])
    original_files = set(source_dir.rglob("*"))
    with store.branch(tmp_path / "branch").change() as txn:
        txn.append(OTHERS, spark.range(1))
    reopened_branch = store.branch(tmp_path / "branch")
    assert (ids(reopened_branch), ids(reopened_branch, OTHERS)) == ([0, 1], [0, 7])
    assert set(source_dir.rglob("*")) == original_files


def test_copied_store_reads_from_new_location(spark, store, tmp_path):
    copied_store = Store.open(
        spark, shutil.copytree(tmp_path / store.folder.name, tmp_path / "copy")
    )
    assert ids(copied_store) == [0, 1]
    assert all("/copy/" in file for file in copied_store.read(NUMBERS).inputFiles())


def test_missing_stores_and_tables(spark, store, tmp_path):
    assert store.read(VENDORS).isEmpty()
    with pytest.raises(FileNotFoundError):
        store.read(Table("undeclared"))
    with pytest.raises(FileNotFoundError):
        Store.open(spark, tmp_path / "mistyped")


def test_staging_uses_configured_scratch_directory(spark):
    expected_path_fragment = (
        spark.conf.get("spark.checkpoint.dir", None) or "spendwatch-"
    )
    assert all(
        expected_path_fragment in file
        for file in scratch.stage(spark.range(3)).inputFiles()
    )


def test_temporary_stages_cleans_up_only_its_own_files(spark):
    outer_df = scratch.stage(spark.range(3))
    with scratch.temporary_stages():
        temp_files = scratch.stage(outer_df).inputFiles()
    assert not any(HadoopPath(spark, file).exists() for file in temp_files)
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_directory(master):
    stub_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=stub_context, conf={}))


def test_compaction_bounds_part_count_across_repeated_appends(spark, tmp_path):
    store = Store(spark, tmp_path)
    log_table = Table("log")
    for row_id in range(50):
        with store.change() as txn:
            txn.append(log_table, spark.range(row_id, row_id + 1, numPartitions=1))
            txn.compact(log_table)
        assert len(store.parts(log_table)) <= MAX_PARTS
    assert rows_of(store.read(log_table)) == [(row_id,) for row_id in range(50)]
